"""Cleaning of landed post and comment records into (period, author, community, id).

A record's period is the YYYY-MM of the dump file it came in, never its
creation time. Records whose author is NULL or exactly '[deleted]' are
dropped; nothing else is filtered, trimmed or folded, and repeats stay.
For comments, ``id`` is the id of the post commented on (link_id without
't3_'), so a reply to a comment is credited to the post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from threadloom.functions.periods import dump_month, dump_year
from threadloom.functions.text import kept_author, post_id_of_link

CLEAN_COLUMNS = ["year", "month", "author", "community", "id"]


def with_period(raw: DataFrame) -> DataFrame:
    """Add year and month from the dump file name."""
    return raw.withColumn("year", dump_year("dump")).withColumn("month", dump_month("dump"))


def clean_posts(raw_posts: DataFrame, *more: Column) -> DataFrame:
    """Posts that keep their author, as (year, month, author, community, id) and ``more`` columns of the record."""
    return (raw_posts.where(kept_author("author"))
            .select(dump_year("dump").alias("year"), dump_month("dump").alias("month"),
                    "author", "community", "id", *more))


def clean_comments(raw_comments: DataFrame, *more: Column) -> DataFrame:
    """Comments that keep their author, with ``id`` the post commented on."""
    return (raw_comments.where(kept_author("author"))
            .select(dump_year("dump").alias("year"), dump_month("dump").alias("month"),
                    "author", "community", post_id_of_link("link_id").alias("id"), *more))


# DuckDB statement of the same cleaning, over the landed tables.
CLEAN_POSTS_SQL = """
SELECT TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 1), '') AS INTEGER) AS year,
       TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 2), '') AS INTEGER) AS month,
       author, community, id
FROM raw_posts
WHERE author IS NOT NULL AND author <> '[deleted]'
"""

CLEAN_COMMENTS_SQL = """
SELECT TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 1), '') AS INTEGER) AS year,
       TRY_CAST(NULLIF(regexp_extract(dump, '_(\\d{4})-(\\d{2})', 2), '') AS INTEGER) AS month,
       author, community, replace(link_id, 't3_', '') AS id
FROM raw_comments
WHERE author IS NOT NULL AND author <> '[deleted]'
"""


def distinct_comments(clean_comments_df: DataFrame) -> DataFrame:
    """One row per distinct (period, author, community, post id): the unit of one reply edge."""
    return clean_comments_df.dropDuplicates(CLEAN_COLUMNS)


DISTINCT_COMMENTS_SQL = f"""
SELECT DISTINCT year, month, author, community, id
FROM ({CLEAN_COMMENTS_SQL}) AS c
"""


def activity(clean_posts_df: DataFrame, clean_comments_df: DataFrame) -> DataFrame:
    """Bag union of posts and comments as (year, month, author, community)."""
    cols = ["year", "month", "author", "community"]
    return clean_posts_df.select(*cols).unionByName(clean_comments_df.select(*cols))


ACTIVITY_SQL = f"""
SELECT year, month, author, community FROM ({CLEAN_POSTS_SQL}) AS p
UNION ALL
SELECT year, month, author, community FROM ({CLEAN_COMMENTS_SQL}) AS c
"""
