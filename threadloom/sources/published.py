"""Published lookup tables that answer a key by reading few files.

A table's rows lie in buckets by a hash of their key, each bucket in a folder
of its own. A lookup computes the buckets of the keys that are asked for and
opens only these. Inside a file, rows are sorted by key and each key column
has a Bloom filter, so that a reader can also skip row groups.

Every publication writes a new version beside the older ones, and a log of
versions says which one to read. A publication that fails leaves the table as
it was, and readers of the version before are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.sources import sinks

ROWS_PER_BUCKET = 1_000_000
VERSIONS = "number int, folder string, buckets int"
# The largest number of buckets that a lookup lists to its scan; beyond it the whole table is joined.
MOST_LISTED = 10_000


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def publish(df: DataFrame, path: str, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Publish ``df`` as the newest version of the table at ``path``; ``df`` is computed once for its size and once to write."""
    spark = df.sparkSession
    buckets = max(1, -(-df.count() // rows_per_bucket))
    older = _versions(spark, path)
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in keys}
    (df.withColumn("bucket", _bucket(keys, buckets)).repartition(buckets, "bucket").sortWithinPartitions("bucket", *keys)
     .write.options(**blooms).partitionBy("bucket").parquet(folder))
    entry = (max((v.number for v in older), default=0) + 1, folder, buckets)
    spark.createDataFrame([entry], VERSIONS).coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/versions")


def _versions(spark: SparkSession, path: str) -> list:
    log = f"{path.rstrip('/')}/versions"
    return spark.read.schema(VERSIONS).json(log).collect() if sinks.path_exists(spark, log) else []


@dataclass(frozen=True)
class PublishedTable:
    """The newest version of a published table."""
    rows: DataFrame
    keys: list[str]
    buckets: int

    def matching(self, wanted: DataFrame) -> DataFrame:
        """The rows whose key stands in ``wanted`` (which has the key columns), read from their buckets alone."""
        asked = wanted.select(*self.keys).dropna().distinct().withColumn("bucket", _bucket(self.keys, self.buckets))
        rows = self.rows
        if self.buckets <= MOST_LISTED:
            rows = rows.where(F.col("bucket").isin([r.bucket for r in asked.select("bucket").distinct().collect()]))
        return rows.join(asked, [*self.keys, "bucket"], "left_semi").drop("bucket")


def read_published(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> PublishedTable | None:
    """The newest version of the table at ``path``, or None if nothing was published there."""
    versions = _versions(spark, path)
    if not versions:
        return None
    newest = max(versions, key=lambda v: v.number)
    fields = T.StructType.fromDDL(schema).add("bucket", T.IntegerType())
    return PublishedTable(sinks.read_stored(spark, newest.folder, fields), list(keys), newest.buckets)
