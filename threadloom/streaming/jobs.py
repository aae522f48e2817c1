"""Structured Streaming versions of the ingest and counting jobs.

Each job reads its input as a file stream, keeps its progress in a
checkpoint folder, and writes through a sink that is exactly-once across
restarts: a file sink with its own commit log, or a ``foreachBatch`` writer
that replaces whole partitions keyed by the rows it writes, so a replayed
micro-batch writes the same result again. Stopping and restarting a job with
the same checkpoint folder resumes from the last committed micro-batch
without losing or repeating rows.

No job drops late records: there is no watermark, so a record that arrives
after its month or day has otherwise passed still lands in the right group.
The price is state that grows with the number of keys; on a cluster, use the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.functions.periods import utc_date
from threadloom.functions.text import kept_author
from threadloom.operators import clean, ingest
from threadloom.schemas import PERIOD
from threadloom.session import scratch_path, staging_folder
from threadloom.sources import sinks


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1000,
                fmt: str = "parquet") -> DataFrame:
    """A stream over the files arriving in a folder, at most ``files_per_batch`` of them in a micro-batch.

    ``source`` is a folder, or a folder and a file-name pattern joined by
    '::' (for example ``landing::RC_*``) to pick some of the files in it.
    """
    folder, _, pattern = source.partition("::")
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def run_until_caught_up(query_writer, checkpoint: str):
    """Start a streaming write, process everything available now, and wait for it to finish."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def stream_clean_comments(spark: SparkSession, source: str, out_dir: str | None = None,
                          files_per_batch: int = 1000) -> DataFrame:
    """Clean comment records as they arrive, appended to a table partitioned by year and month."""
    from threadloom.schemas import RAW_COMMENTS
    root = _root(spark, out_dir, "stream_clean_comments")
    table = os.path.join(root, "clean_comments")
    cleaned = clean.clean_comments(file_stream(spark, source, RAW_COMMENTS, files_per_batch))
    run_until_caught_up(cleaned.writeStream.format("parquet").partitionBy(*PERIOD)
                        .option("path", table).outputMode("append"), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(table).select(*clean.CLEAN_COLUMNS)


def stream_ingest_dump_lines(spark: SparkSession, source: str, out_dir: str | None = None,
                             files_per_batch: int = 1000) -> DataFrame:
    """Raw JSON dump lines ingested continuously; refused lines go to a quarantine table.

    Two streaming writes share the parsed stream, each with its own file sink
    and checkpoint, so each is exactly-once on its own.
    """
    from threadloom.schemas import DUMP_LINES
    root = _root(spark, out_dir, "stream_ingest")
    parsed = ingest.parse_dump_lines(file_stream(spark, source, DUMP_LINES, files_per_batch))
    clean_table = os.path.join(root, "clean")
    reject_table = os.path.join(root, "quarantine")
    run_until_caught_up(ingest.ingest_rows(parsed).writeStream.format("parquet")
                        .partitionBy("kind", "year", "month").option("path", clean_table).outputMode("append"),
                        os.path.join(root, "_checkpoint_clean"))
    run_until_caught_up(ingest.rejected_rows(parsed).writeStream.format("parquet")
                        .option("path", reject_table).outputMode("append"),
                        os.path.join(root, "_checkpoint_quarantine"))
    return spark.read.parquet(clean_table).select(*ingest.INGEST_COLUMNS)


DEDUP_COLUMNS = ["id", "retrieved_on", "dump", "author", "community", "link_id", "created_utc"]


def stream_dedup_comments(spark: SparkSession, source: str, out_dir: str | None = None,
                          files_per_batch: int = 1000) -> DataFrame:
    """First copies of comment records, one per (id, retrieved_on), whatever the distance between copies."""
    from threadloom.schemas import RAW_COMMENTS
    root = _root(spark, out_dir, "stream_dedup")
    table = os.path.join(root, "first_copies")
    first = (file_stream(spark, source, RAW_COMMENTS, files_per_batch).select(*DEDUP_COLUMNS)
             .dropDuplicates(["id", "retrieved_on"]))
    run_until_caught_up(first.writeStream.format("parquet").option("path", table).outputMode("append"),
                        os.path.join(root, "_checkpoint"))
    return spark.read.parquet(table).select(*DEDUP_COLUMNS)


def replace_keyed_rows(batch: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str]) -> None:
    """Upsert a micro-batch of current values into a keyed table, replacing its touched partitions.

    The batch holds the new totals of the keys it changed. Rows of the touched
    partitions whose keys are not in the batch are kept. Writing the merge to
    a staging folder first lets the touched partitions be overwritten from it.
    Rows are put in the order of the table's partitions before they are written,
    so the number of files does not grow with tasks times partitions.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    touched = [tuple(r) for r in batch.select(*partition_by).distinct().collect()]
    if touched:
        merged = batch
        if sinks.path_exists(spark, table):
            current = sinks.in_periods(sinks.read_stored(spark, table, batch.schema), partition_by, touched)
            changed = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
            kept = current.join(changed, same, "left_anti")
            merged = batch.unionByName(kept.select(*batch.columns))
        with staging_folder(spark, "upsert-staging") as staging:
            merged.write.parquet(staging)
            sinks.write_keyed(sinks.read_stored(spark, staging, merged.schema), table,
                              [k for k in keys if k not in partition_by], partition_by)
    batch.unpersist()


def stream_activity_counts(spark: SparkSession, source: str, out_dir: str | None = None,
                           files_per_batch: int = 1000) -> DataFrame:
    """Running comment counts per (period, author, community), kept in a keyed table updated in place."""
    from threadloom.schemas import RAW_COMMENTS
    root = _root(spark, out_dir, "stream_activity_counts")
    table = os.path.join(root, "activity_counts")
    keys = [*PERIOD, "author", "community"]
    counts = (clean.clean_comments(file_stream(spark, source, RAW_COMMENTS, files_per_batch))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, _: replace_keyed_rows(df, table, keys, PERIOD)))
    run_until_caught_up(writer, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(table).select(*keys, "n")


def stream_reply_edges(spark: SparkSession, posts_source: str, comments_source: str,
                       out_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Reply edges from two streams, matching comments to posts of the same period in either arrival order.

    Comments are reduced to distinct (period, author, community, post) first;
    the stream-stream join keeps both sides in state, so a comment that
    arrives before its post still meets it.
    """
    from threadloom.schemas import RAW_COMMENTS, RAW_POSTS
    root = _root(spark, out_dir, "stream_reply_edges")
    table = os.path.join(root, "reply_edges")
    comments = (clean.clean_comments(file_stream(spark, comments_source, RAW_COMMENTS, files_per_batch))
                .dropDuplicates(clean.CLEAN_COLUMNS)
                .select(*[F.col(c).alias(f"c_{c}") for c in PERIOD], F.col("id").alias("c_id"),
                        F.col("author").alias("src")))
    posts = (clean.clean_posts(file_stream(spark, posts_source, RAW_POSTS, files_per_batch))
             .select(*[F.col(c).alias(f"p_{c}") for c in PERIOD], F.col("id").alias("p_id"),
                     F.col("author").alias("dst")))
    cond = ((F.col("c_year") == F.col("p_year")) & (F.col("c_month") == F.col("p_month"))
            & (F.col("c_id") == F.col("p_id")))
    edges = comments.join(posts, cond, "inner").select(
        F.col("c_year").alias("year"), F.col("c_month").alias("month"), "src", "dst")
    run_until_caught_up(edges.writeStream.format("parquet").partitionBy(*PERIOD).option("path", table)
                        .outputMode("append"), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(table).select(*PERIOD, "src", "dst")


def stream_daily_community_activity(spark: SparkSession, source: str, out_dir: str | None = None,
                                    files_per_batch: int = 1000) -> DataFrame:
    """Comments and distinct commenters per community and UTC day of writing.

    The stream keeps a count per (community, day, author) in state and
    upserts the changed counts into a table partitioned by day; the daily
    figures are sums and counts over that table, so late records are counted
    wherever they arrive.
    """
    from threadloom.schemas import RAW_COMMENTS
    root = _root(spark, out_dir, "stream_daily_activity")
    table = os.path.join(root, "daily_authors")
    raw = file_stream(spark, source, RAW_COMMENTS, files_per_batch)
    rows = (raw.where(kept_author("author") & F.col("community").isNotNull())
            .select("community", "author", utc_date("created_utc").alias("day")))
    keys = ["community", "day", "author"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, _: replace_keyed_rows(df, table, keys, ["day"])))
    run_until_caught_up(writer, os.path.join(root, "_checkpoint"))
    return (spark.read.parquet(table).groupBy("community", F.col("day").cast("date").alias("day"))
            .agg(F.sum("n").cast("bigint").alias("comments"), F.count(F.lit(1)).alias("commenters")))


SESSION_GAP_SECONDS = 30 * 60


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each author's comments: a gap of ``gap_seconds`` or more starts a new one.

    Work is split by (author, UTC day) first, so an author with a great many
    comments is spread over many tasks; the session pieces of consecutive days
    are then joined where the gap between them is short. Returns (author,
    session_start, session_end, comments).
    """
    ts = F.unix_micros("created_utc")
    gap = F.lit(gap_seconds * 1_000_000)
    e = events.select("author", "id", "created_utc", ts.alias("t"), utc_date("created_utc").alias("day"))
    from pyspark.sql import Window
    by_day = Window.partitionBy("author", "day").orderBy("t", "id")
    starts = (e.withColumn("prev", F.lag("t").over(by_day))
              .withColumn("new", (F.col("prev").isNull() | (F.col("t") - F.col("prev") >= gap)).cast("int"))
              .withColumn("piece", F.sum("new").over(by_day.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = starts.groupBy("author", "day", "piece").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("comments"))
    by_author = Window.partitionBy("author").orderBy("start")
    merged = (pieces.withColumn("prev_end", F.lag("end").over(by_author))
              .withColumn("new", (F.col("prev_end").isNull() | (F.col("start") - F.col("prev_end") >= gap))
                          .cast("int"))
              .withColumn("session", F.sum("new").over(by_author.rowsBetween(Window.unboundedPreceding, 0))))
    return (merged.groupBy("author", "session")
            .agg(F.min("start").alias("s"), F.max("end").alias("e"), F.sum("comments").alias("comments"))
            .select("author", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros("e").alias("session_end"), F.col("comments").cast("bigint")))


def stream_user_sessions(spark: SparkSession, source: str, out_dir: str | None = None,
                         files_per_batch: int = 1000) -> DataFrame:
    """Sessions of each user's comments, over everything streamed so far, late records included.

    The stream appends the first copy of each clean comment id (exactly once,
    through a file sink); sessions are then cut from that table.
    """
    from threadloom.schemas import RAW_COMMENTS
    root = _root(spark, out_dir, "stream_sessions")
    table = os.path.join(root, "comment_times")
    firsts = (file_stream(spark, source, RAW_COMMENTS, files_per_batch).where(kept_author("author"))
              .select("author", "id", "created_utc").dropDuplicates(["id"]))
    run_until_caught_up(firsts.writeStream.format("parquet").option("path", table).outputMode("append"),
                        os.path.join(root, "_checkpoint"))
    return sessions(spark.read.parquet(table))


# DuckDB statements of the final results, once the whole input has streamed through.
STREAM_DEDUP_COMMENTS_SQL = f"SELECT DISTINCT {', '.join(DEDUP_COLUMNS)} FROM raw_comments"

STREAM_ACTIVITY_COUNTS_SQL = f"""
SELECT year, month, author, community, CAST(count(*) AS BIGINT) AS n
FROM ({clean.CLEAN_COMMENTS_SQL}) AS c GROUP BY year, month, author, community
"""

STREAM_DAILY_COMMUNITY_ACTIVITY_SQL = """
SELECT community, CAST(created_utc AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(DISTINCT author) AS BIGINT) AS commenters
FROM raw_comments
WHERE author IS NOT NULL AND author <> '[deleted]' AND community IS NOT NULL
GROUP BY community, CAST(created_utc AT TIME ZONE 'UTC' AS DATE)
"""

STREAM_USER_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (id) author, id, created_utc FROM raw_comments
           WHERE author IS NOT NULL AND author <> '[deleted]' ORDER BY id, retrieved_on),
g AS (SELECT *, CASE WHEN lag(created_utc) OVER w IS NULL
                       OR epoch_us(created_utc) - epoch_us(lag(created_utc) OVER w) >= 1800000000
                     THEN 1 ELSE 0 END AS new
      FROM c WINDOW w AS (PARTITION BY author ORDER BY created_utc, id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY author ORDER BY created_utc, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end,
       CAST(count(*) AS BIGINT) AS comments
FROM s GROUP BY author, session
"""
