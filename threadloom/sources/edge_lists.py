"""Plain-text edge lists: one folder per period, one 'commenter poster' line per edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.operators.graphs import edge_lines_of, parse_edge_lines
from threadloom.schemas import PERIOD
from threadloom.sources.sinks import read_stored, write_periods

WRITTEN_LINES = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                              T.StructField("value", T.StringType())])


def write_edge_lists(edges: DataFrame, path: str, periods: Sequence[Sequence[int]] | None = None) -> None:
    """Write edges as text under ``path/year=YYYY/month=M/``; rerunning a period replaces its folder."""
    write_periods(edge_lines_of(edges), path, PERIOD, periods=periods, fmt="text")


def read_written_edge_lists(spark: SparkSession, path: str) -> DataFrame:
    """The (year, month, value) lines of a folder written by ``write_edge_lists``."""
    return read_stored(spark, path, WRITTEN_LINES, "text")


def read_delivered_edge_lists(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Edges from delivered text folders laid out as ``.../edges/YYYY_MM/part-*``.

    Any number of monthly folders may be given; each line's period comes from
    the folder of the file it was read from.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), "value")
    return parse_edge_lines(lines)
