"""Places and running sums of ordered rows, without bringing a group to one task.

Rows are range-partitioned by group and order, so a large group lies in many
partitions. Only one row for each group and partition is then needed to know
what comes before a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.session import materialize


def place_rows(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``width`` (rows of the group); ``_chunk`` and ``_row`` serve ``running_sums``.

    Group columns must not be null; nulls of an order column stand first. Rows
    that are equal in all these columns stand in any order.
    """
    keys = [*group, *order]
    rows = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_row", F.monotonically_increasing_id())
                       .withColumn("_chunk", F.shiftright("_row", 33)))
    chunks = rows.groupBy(*group, "_chunk").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    every = Window.partitionBy(*group)
    earlier = every.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(*group, "_chunk", F.sum("_rows").over(every).alias("width"),
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return (rows.join(starts, [*group, "_chunk"])
            .select(*df.columns, (F.col("_row") + F.col("_start")).alias("position"), "width", "_chunk", "_row"))


def running_sums(placed: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` of placed rows by their sums from the first row of the group up to each row."""
    here = Window.partitionBy(*group, "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy(*group, "_chunk").agg(*[F.sum(c).alias(c) for c in columns])
    before = chunks.select(*group, "_chunk", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    sums = placed.withColumns({c: F.sum(c).over(here) for c in columns}).join(before, [*group, "_chunk"])
    return sums.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(*placed.columns)
