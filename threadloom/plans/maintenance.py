"""Keeping stored tables current: keyed upserts of comment versions and refreshes of chosen months."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.periods import MANIFEST_PATTERN, dump_month, dump_year, utc_date
from threadloom.functions.text import DELETED_AUTHOR, kept_author
from threadloom.operators import clean
from threadloom.schemas import PERIOD, RAW_COMMENTS
from threadloom.session import COMPRESSION, saved_table, staging_folder
from threadloom.sources import sinks

VERSION_COLUMNS = [f.name for f in RAW_COMMENTS.fields]
# The versions table is partitioned by the month a comment was written: every
# revision of a comment carries the same creation time, so all versions of an
# id meet in one partition, and a monthly batch touches few partitions.
VERSION_PARTITIONS = ["written_year", "written_month"]


def latest_versions(records: DataFrame, key: str = "id", order: str = "retrieved_on") -> DataFrame:
    """The record with the greatest ``order`` per ``key``, all columns kept.

    An aggregate rather than a window: max_by combines on the map side, so an
    id delivered in a great many copies never moves whole to one task.
    """
    cols = [c for c in records.columns if c != key]
    best = F.max_by(F.struct(*cols), F.col(order))
    return records.groupBy(key).agg(best.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def _with_written_month(df: DataFrame) -> DataFrame:
    day = utc_date("created_utc")
    return df.withColumn("written_year", F.year(day)).withColumn("written_month", F.month(day))


def merge_comment_versions(spark: SparkSession, batch: DataFrame, table_path: str, touched: Iterable[Sequence] | None = None) -> None:
    """Upsert one batch of comment records into the versions table keyed by id.

    For each id the version with the latest retrieval wins, so an older
    retrieval never replaces a newer one and merging a batch twice changes
    nothing; the order in which batches are merged does not matter. Only the
    partitions the batch touches are read and rewritten. Where some of them
    are stored, the merged rows are saved first, because Spark cannot
    overwrite the files it reads. ``touched`` lists these partitions where
    they are known; else the batch is read once more for them.
    """
    batch = _with_written_month(batch.select(*VERSION_COLUMNS))
    if touched is None:
        touched = [tuple(r) for r in batch.select(*VERSION_PARTITIONS).distinct().collect()]
    if not touched:
        return
    if not sinks.path_exists(spark, table_path):
        sinks.write_periods(_with_written_month(latest_versions(batch.select(*VERSION_COLUMNS))), table_path, VERSION_PARTITIONS)
        return
    current = sinks.read_stored(spark, table_path, batch.schema)
    batch = batch.unionByName(sinks.in_periods(current, VERSION_PARTITIONS, touched))
    merged = _with_written_month(latest_versions(batch.select(*VERSION_COLUMNS)))
    with staging_folder(spark, "merged_versions") as path:
        merged.write.parquet(path)
        sinks.write_periods(spark.read.schema(merged.schema).parquet(path), table_path, VERSION_PARTITIONS)


def merge_monthly_dumps(raw_comments: DataFrame, table_path: str, months: Iterable[Sequence[int]] | None = None) -> None:
    """Upsert the dump files of each month as a batch of its own, oldest first; by default those of all months.

    A batch reads only its own files. Files whose names hold no month come
    last, in one batch, unless ``months`` are chosen. The months in which each
    file's comments were written are found for all batches at once.
    """
    spark = raw_comments.sparkSession
    written = saved_table(_with_written_month(raw_comments).select("dump", *VERSION_PARTITIONS).distinct(), "written_months")
    periods, months_of = dump_periods(written), {}
    for dump, *month in written.collect():
        months_of.setdefault(dump, set()).add(tuple(month))
    wanted = sorted(set(periods.values()) if months is None else {(int(y), int(m)) for y, m in months})
    for month in wanted:
        names = [name for name, period in periods.items() if period == month]
        touched = set().union(*(months_of[name] for name in names))
        merge_comment_versions(spark, raw_comments.where(F.col("dump").isin(names)), table_path, touched)
    if months is None:
        unnamed = F.col("dump").isNull() | ~F.col("dump").isin(list(periods))
        touched = set().union(*(found for name, found in months_of.items() if name not in periods))
        merge_comment_versions(spark, raw_comments.where(unnamed), table_path, touched)


def read_comment_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The versions table without its partition columns; empty before the first merge."""
    if not sinks.path_exists(spark, table_path):
        return spark.createDataFrame([], RAW_COMMENTS)
    return sinks.read_stored(spark, table_path, RAW_COMMENTS)


def dump_periods(*raw: DataFrame, file: str = "dump") -> dict[str, tuple[int, int]]:
    """The period of every dump file named in the tables; at most one row for each file reaches the driver."""
    names = reduce(DataFrame.unionByName, [r.select(F.col(file).alias("f")) for r in raw]).distinct()
    rows = names.select("f", dump_year("f").alias("y"), dump_month("f").alias("m")).where("y IS NOT NULL AND m IS NOT NULL")
    return {r.f: (r.y, r.m) for r in rows.collect()}


def of_months(raw: DataFrame, months: Iterable[Sequence[int]], file: str = "dump") -> DataFrame:
    """The records of some months' dump files, by a filter on file names that reaches the scan."""
    wanted = {tuple(m) for m in months}
    return raw.where(F.col(file).isin([f for f, period in dump_periods(raw, file=file).items() if period in wanted]))


def refresh_clean_comments(raw_comments: DataFrame, table_path: str, months: Iterable[Sequence[int]],
                           stale_path: str | None = None) -> list[tuple[int, int]]:
    """Rebuild the listed months of the clean comment table from the raw records.

    Each listed month is replaced by its new rows, so a month with no rows
    ends empty; unlisted months are not touched. Running the same refresh
    twice gives the same table. The years touched are recorded in
    ``stale_path`` (when given) so their yearly outputs can be rebuilt.
    """
    months = sorted({(int(y), int(m)) for y, m in months})
    fresh = clean.clean_comments(of_months(raw_comments, months))
    sinks.write_periods(fresh, table_path, PERIOD, periods=months)
    if stale_path and months:
        spark = raw_comments.sparkSession
        years = sorted({y for y, _ in months})
        (spark.createDataFrame([(y, "clean_comments") for y in years], "year int, source string")
         .withColumn("marked_at", F.current_timestamp())
         .write.mode("append").parquet(stale_path))
    return months


def _equal_rows(one: str, other: str) -> Column:
    """Whether two clean rows are equal, where null equals null."""
    return reduce(and_, [F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in clean.CLEAN_COLUMNS])


def surviving_rows(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """How many rows stay of each clean row that a withdrawn record has, as its columns and ``stay``.

    ``cleaned`` are the clean rows of ``raw``, with the record's id as
    ``record``. A record is withdrawn if its most recently retrieved version
    has no author any more. Few clean rows belong to such records, so these
    are found first and only their equals are counted.
    """
    columns = clean.CLEAN_COLUMNS
    suspects = raw.where(~kept_author("author")).select("id").distinct()
    withdrawn = (raw.join(suspects, "id", "left_semi").groupBy("id").agg(F.max_by(F.struct("author"), "retrieved_on").alias("latest"))
                 .where(~kept_author("latest.author")).select(F.col("id").alias("record")))
    gone = saved_table(cleaned.join(withdrawn, "record").groupBy(*columns).agg(F.count(F.lit(1)).alias("gone")), "gone_rows")
    return (cleaned.alias("c").join(gone.alias("g"), _equal_rows("c", "g")).groupBy(*[f"g.{c}" for c in columns], "gone")
            .agg(F.count(F.lit(1)).alias("copies")).select(*columns, (F.col("copies") - F.col("gone")).alias("stay")))


def apply_deletions(surviving: DataFrame, table_path: str) -> None:
    """Remove rows of withdrawn records from a written clean table, whose rows do not name their record.

    Equal rows of other records stay: each clean row keeps as many copies as
    ``surviving`` says. Only periods with such rows are rewritten, and all
    other rows in them go from file to file without a shuffle. A table
    without these rows is left alone, so a second run changes nothing, and a
    run that was stopped can be repeated.
    """
    spark, columns = surviving.sparkSession, clean.CLEAN_COLUMNS
    surviving = saved_table(surviving, "surviving_rows")
    stored = sinks.read_stored(spark, table_path, surviving.select(*columns).schema)
    months = [tuple(r) for r in surviving.select(*PERIOD).distinct().collect()]
    found = (sinks.in_periods(stored, PERIOD, months).alias("t").join(surviving.alias("s"), _equal_rows("t", "s"))
             .groupBy(*[f"s.{c}" for c in columns], "stay").agg(F.count(F.lit(1)).alias("copies")))
    fewer = saved_table(found.where("stay < copies"), "fewer_copies")
    changed = [tuple(r) for r in fewer.select(*PERIOD).distinct().collect()]
    if changed:
        others = sinks.in_periods(stored, PERIOD, changed).alias("t").join(fewer.alias("f"), _equal_rows("t", "f"), "left_anti")
        copies = fewer.where("stay > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("stay"))))
        with staging_folder(spark, "kept_rows") as path:
            others.unionByName(copies.select(*columns)).write.options(**COMPRESSION).parquet(path)
            sinks.write_periods(spark.read.schema(others.schema).parquet(path), table_path, PERIOD, changed)


def _without_withdrawn(statement: str, table: str) -> str:
    latest = f"SELECT id, author, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS place FROM {table}"
    gone = f"SELECT id FROM ({latest}) AS l WHERE place = 1 AND (author IS NULL OR author = '{DELETED_AUTHOR}')"
    return statement.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE id NOT IN ({gone})) AS kept")


APPLY_DELETIONS_SQL = f"""
SELECT 'post' AS kind, year, month, author, community, id FROM ({_without_withdrawn(clean.CLEAN_POSTS_SQL, "raw_posts")}) AS p
UNION ALL
SELECT 'comment', year, month, author, community, id FROM ({_without_withdrawn(clean.CLEAN_COMMENTS_SQL, "raw_comments")}) AS c
"""


def manifest_months(manifest: DataFrame) -> list[tuple[int, int]]:
    """The valid months of a month manifest (one '_YYYY-MM' per line), collected: at most one per month."""
    rows = (manifest.select(F.regexp_replace("value", r"^\s+|\s+$", "").alias("v")).where(F.col("v").rlike(MANIFEST_PATTERN))
            .select(F.regexp_extract("v", MANIFEST_PATTERN, 1).cast("int").alias("y"),
                    F.regexp_extract("v", MANIFEST_PATTERN, 2).cast("int").alias("m"))
            .distinct().collect())
    return sorted((r.y, r.m) for r in rows)


LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, dump, author, community, community_id, link_id, parent_id, body, score, gilded, edited,
       distinguished, created_utc, retrieved_on
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM raw_comments) AS r
WHERE rn = 1
"""
