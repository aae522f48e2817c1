"""Searches answered from published tables, in the same run and in later ones."""

from __future__ import annotations

import os
import tempfile
from threadloom.sources import published


def files_read(df) -> int:
    """Files that the scans of a frame list after pruning."""
    return len(df.inputFiles())


def test_lookup_opens_only_the_buckets_of_its_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="threadloom-test-"), "t")
    rows = spark.range(5000).selectExpr("concat('user', id) AS name", "id AS v")
    published.publish(rows, path, ["name"], rows_per_bucket=100)
    table = published.read_published(spark, path, ["name"], "name string, v long")
    found = table.matching(spark.createDataFrame([("user17",), ("user4000",), ("nobody'; --",), (None,)], "name string"))
    assert sorted(map(tuple, found.collect())) == [("user17", 17), ("user4000", 4000)]
    assert files_read(table.rows) == 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan, plan
    published.publish(rows.where("v < 10"), path, ["name"])
    newer = published.read_published(spark, path, ["name"], "name string, v long")
    assert newer.rows.count() == 10 and table.rows.count() == 5000
