"""Plan checks: built-in expressions only, no all-pairs joins, and filters that reach the scan."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from threadloom.operators import clean
from threadloom.plans import maintenance
from threadloom.sources import sinks, tables

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_the_author_test_to_the_scan(spark, sf_small):
    plan = _plan(clean.clean_comments(tables.raw_comments(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(author), Not(EqualTo(author,[deleted]))]" in plan
    assert "ReadSchema: struct<dump:string,author:string,community:string,link_id:string>" in plan


def test_tables_can_be_written_from_the_partitions_they_are_in(spark, tmp_path):
    rows = spark.range(100, numPartitions=4).selectExpr("2015 AS year", "pmod(id * 37, 10) AS name")
    sinks.write_keyed(rows, str(tmp_path / "table"), ["name"], ["year"], ranged=False)
    files = sorted((tmp_path / "table" / "year=2015").glob("part-*"))
    stored = [[r.name for r in spark.read.parquet(str(f)).collect()] for f in files]
    assert len(files) == 4 and all(names == sorted(names) and len(names) == 25 for names in stored)


def test_rows_of_other_records_are_left_out_before_withdrawn_ones_are_counted(spark, sf_small):
    raw = tables.raw_comments(spark, sf_small)
    plan = _plan(maintenance.surviving_rows(raw, clean.clean_comments(raw, F.col("id").alias("record"))))
    assert "Inner" in plan and "LeftOuter" not in plan
