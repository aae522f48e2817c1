"""Readers for monthly dump files as landed: JSON lines, plain or bzip2-compressed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(file, line) rows from dump files; '.bz2' files are decoded by the splittable bzip2 codec.

    ``file`` is the file's name, which carries its kind (RS_/RC_) and period.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")))
