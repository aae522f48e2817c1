"""Writers for period-partitioned tables and keyed serving tables.

A run replaces the periods that it covers: those that have new rows are
overwritten, and those that are stored but have no row any more end empty.
Periods that the run does not cover stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.session import COMPRESSION


def in_periods(df: DataFrame, by: Sequence[str], periods: Iterable[Sequence]) -> DataFrame:
    """The rows of the listed periods, none if the list is empty. Null is a value like others.

    The filter holds one list of values for each combination of the columns
    before the last, so that it stays small for long lists of days or months.
    """
    *outer, last = by
    groups: dict[tuple, set] = {}
    for *before, value in periods:
        groups.setdefault(tuple(before), set()).add(value)
    terms = []
    for before, values in groups.items():
        term = F.col(last).isin(sorted(values - {None}))
        term = term | F.col(last).isNull() if None in values else term
        terms.append(reduce(and_, [F.col(c).isNull() if v is None else F.col(c) == F.lit(v) for c, v in zip(outer, before)], term))
    return df.where(reduce(or_, terms, F.lit(False)))


def _options(fmt: str, options: dict[str, str] | None) -> dict[str, str]:
    return (COMPRESSION if fmt == "parquet" else {}) | (options or {})


def write_periods(df: DataFrame, path: str, by: Sequence[str], periods: Iterable[Sequence] | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``df`` partitioned by ``by``, replacing the periods that it holds.

    ``periods`` lists the periods that the run covers. Then only their rows
    are written, and a listed period without rows ends empty. The call can be
    repeated after a failure and ends with the same table.
    """
    by = list(by)
    covered = None if periods is None else {tuple(p) for p in periods}
    stored = covered is not None and path_exists(df.sparkSession, path)
    if covered is not None:
        df = in_periods(df, by, sorted(covered))
    written = Observation()
    if stored:
        df = df.observe(written, F.collect_set(F.struct(*by)).alias("periods"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**_options(fmt, options))
     .format(fmt).partitionBy(*by).save(path))
    if stored:
        empty = df.sparkSession.createDataFrame([], df.drop(*by).schema)
        for values in sorted(covered - {tuple(p) for p in written.get["periods"]}):
            folder = "/".join([path.rstrip("/"), *(f"{c}={v}" for c, v in zip(by, values))])
            if path_exists(df.sparkSession, folder):
                empty.write.mode("overwrite").format(fmt).save(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory()


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
                fmt: str = "parquet", options: dict[str, str] | None = None,
                periods: Iterable[Sequence] | None = None, ranged: bool = True) -> None:
    """Write a serving table range-partitioned and sorted by its key.

    Sorting by key inside each file lets a lookup by key skip row groups through
    Parquet statistics. ``partition_by`` columns become folders, replaced as by
    ``write_periods``; without them the whole table is replaced, so a rewrite
    replaces a key's row instead of adding one. ``fmt`` and ``options`` let the
    same writer target another keyed store. With ``ranged=False`` the rows stay in
    the partitions they are in and are only sorted there: that spares a table much
    larger than its input another shuffle, and a key's rows can lie in several files.
    """
    order = [*partition_by, *keys]
    ordered = (df.repartitionByRange(*order) if ranged else df).sortWithinPartitions(*order)
    if partition_by:
        write_periods(ordered, path, partition_by, periods, fmt, options)
    else:
        ordered.write.format(fmt).options(**_options(fmt, options)).mode("overwrite").save(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """A stored table by its schema, which also an empty table can be read with."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.names)
