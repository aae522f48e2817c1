"""Checks on the landed dumps: files, months, copies, late records and unmatched comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.periods import (MANIFEST_PATTERN, dump_kind, dump_month, dump_year, month_index,
                                          utc_date)
from threadloom.functions.text import DELETED_AUTHOR
from threadloom.operators.clean import CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL
from threadloom.schemas import PERIOD

PERIOD_SQL = ("TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 1), '') AS INTEGER) AS year, "
              "TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 2), '') AS INTEGER) AS month")


def _tagged(raw_posts: DataFrame, raw_comments: DataFrame, *cols: str) -> DataFrame:
    return (raw_posts.select(F.lit("post").alias("kind"), *cols)
            .unionByName(raw_comments.select(F.lit("comment").alias("kind"), *cols)))


def period_of_dump_files(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Each dump file name with its kind, period and number of records."""
    files = _tagged(raw_posts, raw_comments, "dump").groupBy("dump").agg(F.count(F.lit(1)).alias("records"))
    return files.select(F.col("dump").alias("file"), dump_kind("dump").alias("kind"),
                        dump_year("dump").alias("year"), dump_month("dump").alias("month"), "records")


PERIOD_OF_DUMP_FILES_SQL = f"""
SELECT dump AS file,
       CASE WHEN starts_with(dump, 'RS_') THEN 'post' WHEN starts_with(dump, 'RC_') THEN 'comment' END AS kind,
       {PERIOD_SQL}, CAST(count(*) AS BIGINT) AS records
FROM (SELECT dump FROM raw_posts UNION ALL SELECT dump FROM raw_comments) AS d
GROUP BY dump
"""


def manifest_coverage(manifest: DataFrame, raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Months in the manifest or with dumps, whether listed, and their post and comment records."""
    months = (manifest.select(F.regexp_replace("value", r"^\s+|\s+$", "").alias("v"))
              .where(F.col("v").rlike(MANIFEST_PATTERN))
              .select(F.regexp_extract("v", MANIFEST_PATTERN, 1).cast("int").alias("year"),
                      F.regexp_extract("v", MANIFEST_PATTERN, 2).cast("int").alias("month"))
              .distinct().withColumn("listed", F.lit(True)))
    rows = _tagged(raw_posts, raw_comments, "dump").select(
        "kind", dump_year("dump").alias("year"), dump_month("dump").alias("month")).where(F.col("year").isNotNull())
    counts = rows.groupBy(*PERIOD).agg(
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.count_if(F.col("kind") == "comment").alias("comments"))
    return (months.join(counts, PERIOD, "full")
            .select(*PERIOD, F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))


MANIFEST_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(substring(trim(value), 2, 4) AS INTEGER) AS year,
                           CAST(substring(trim(value), 7, 2) AS INTEGER) AS month
           FROM dump_manifest WHERE regexp_full_match(trim(value), '_\\d{{4}}-\\d{{2}}')),
d AS (SELECT {PERIOD_SQL}, kind FROM (SELECT dump, 'post' AS kind FROM raw_posts
                                   UNION ALL SELECT dump, 'comment' FROM raw_comments) AS x),
c AS (SELECT year, month, CAST(sum(CASE WHEN kind = 'post' THEN 1 ELSE 0 END) AS BIGINT) AS posts,
             CAST(sum(CASE WHEN kind = 'comment' THEN 1 ELSE 0 END) AS BIGINT) AS comments
      FROM d WHERE year IS NOT NULL GROUP BY year, month)
SELECT coalesce(m.year, c.year) AS year, coalesce(m.month, c.month) AS month, m.year IS NOT NULL AS listed,
       CAST(coalesce(c.posts, 0) AS BIGINT) AS posts, CAST(coalesce(c.comments, 0) AS BIGINT) AS comments
FROM m FULL OUTER JOIN c ON m.year = c.year AND m.month = c.month
"""


def duplicate_records(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Ids present in two or more records, with the number of records and of distinct retrievals."""
    return (_tagged(raw_posts, raw_comments, "id", "retrieved_on")
            .groupBy("kind", "id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("retrieved_on").alias("versions"))
            .where(F.col("records") >= 2))


DUPLICATE_RECORDS_SQL = """
SELECT kind, id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT retrieved_on) AS BIGINT) AS versions
FROM (SELECT 'post' AS kind, id, retrieved_on FROM raw_posts
      UNION ALL SELECT 'comment', id, retrieved_on FROM raw_comments) AS r
GROUP BY kind, id HAVING count(*) >= 2
"""


def late_records(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Per kind and dump period: records, those written in an earlier month, those in a later one."""
    rows = _tagged(raw_posts, raw_comments, "dump", "created_utc").select(
        "kind", dump_year("dump").alias("year"), dump_month("dump").alias("month"),
        utc_date("created_utc").alias("day"))
    written = month_index(F.year("day"), F.month("day"))
    period = month_index("year", "month")
    return rows.groupBy("kind", *PERIOD).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(written < period).alias("late"),
        F.count_if(written > period).alias("early"))


LATE_RECORDS_SQL = f"""
SELECT kind, year, month, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(CASE WHEN w < year * 12 + month - 1 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN w > year * 12 + month - 1 THEN 1 ELSE 0 END) AS BIGINT) AS early
FROM (SELECT kind, {PERIOD_SQL},
             year(created_utc AT TIME ZONE 'UTC') * 12 + month(created_utc AT TIME ZONE 'UTC') - 1 AS w
      FROM (SELECT 'post' AS kind, dump, created_utc FROM raw_posts
            UNION ALL SELECT 'comment', dump, created_utc FROM raw_comments) AS r) AS t
GROUP BY kind, year, month
"""


def deleted_share(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Per dump period and community: records, '[deleted]' authors and missing authors."""
    rows = _tagged(raw_posts, raw_comments, "dump", "community", "author")
    return (rows.select(dump_year("dump").alias("year"), dump_month("dump").alias("month"), "community", "author")
            .groupBy(*PERIOD, "community")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("author") == F.lit(DELETED_AUTHOR)).alias("deleted"),
                 F.count_if(F.col("author").isNull()).alias("null_author")))


DELETED_SHARE_SQL = f"""
SELECT year, month, community, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(CASE WHEN author = '[deleted]' THEN 1 ELSE 0 END) AS BIGINT) AS deleted,
       CAST(sum(CASE WHEN author IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_author
FROM (SELECT {PERIOD_SQL}, community, author
      FROM (SELECT dump, community, author FROM raw_posts
            UNION ALL SELECT dump, community, author FROM raw_comments) AS r) AS t
GROUP BY year, month, community
"""


def cross_month_comments(clean_posts_df: DataFrame, clean_comments_df: DataFrame) -> DataFrame:
    """Per comment period: comments matched to same-period posts, to earlier posts only, or to none."""
    same = clean_posts_df.select(*PERIOD, "id").distinct().withColumn("same", F.lit(1))
    first = (clean_posts_df.groupBy("id").agg(F.min(month_index("year", "month")).alias("first_idx")))
    c = (clean_comments_df.select(*PERIOD, "id")
         .join(same, [*PERIOD, "id"], "left")
         .join(first, "id", "left"))
    matched = F.col("same").isNotNull()
    earlier = ~matched & (F.col("first_idx") < month_index("year", "month"))
    return c.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(matched).alias("matched"),
        F.count_if(earlier).alias("earlier_post"),
        F.count_if(~matched & ~F.coalesce(earlier, F.lit(False))).alias("unmatched"))


CROSS_MONTH_COMMENTS_SQL = f"""
WITH p AS ({CLEAN_POSTS_SQL}), c AS ({CLEAN_COMMENTS_SQL}),
s AS (SELECT DISTINCT year, month, id FROM p),
f AS (SELECT id, min(year * 12 + month - 1) AS first_idx FROM p GROUP BY id),
t AS (SELECT c.year, c.month, s.id IS NOT NULL AS matched,
             s.id IS NULL AND coalesce(f.first_idx < c.year * 12 + c.month - 1, false) AS earlier
      FROM c LEFT JOIN s ON c.year = s.year AND c.month = s.month AND c.id = s.id
             LEFT JOIN f ON c.id = f.id)
SELECT year, month, CAST(count(*) AS BIGINT) AS comments,
       CAST(sum(CASE WHEN matched THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN earlier THEN 1 ELSE 0 END) AS BIGINT) AS earlier_post,
       CAST(sum(CASE WHEN NOT matched AND NOT earlier THEN 1 ELSE 0 END) AS BIGINT) AS unmatched
FROM t GROUP BY year, month
"""


def comments_per_post(clean_posts_df: DataFrame, clean_comments_df: DataFrame) -> DataFrame:
    """Per post and its own period: comments received and distinct commenters."""
    posts = clean_posts_df.select(*PERIOD, "id").distinct()
    stats = (clean_comments_df.groupBy(*PERIOD, "id")
             .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("author").alias("commenters")))
    return (posts.join(stats, [*PERIOD, "id"], "left")
            .select(*PERIOD, "id", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
                    F.coalesce("commenters", F.lit(0)).cast("bigint").alias("commenters")))


COMMENTS_PER_POST_SQL = f"""
WITH p AS (SELECT DISTINCT year, month, id FROM ({CLEAN_POSTS_SQL}) AS x),
s AS (SELECT year, month, id, count(*) AS comments, count(DISTINCT author) AS commenters
      FROM ({CLEAN_COMMENTS_SQL}) AS y GROUP BY year, month, id)
SELECT p.year, p.month, p.id, CAST(coalesce(s.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(s.commenters, 0) AS BIGINT) AS commenters
FROM p LEFT JOIN s ON p.year = s.year AND p.month = s.month AND p.id = s.id
"""
