"""How many pairs of communities a task holds at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadloom.operators import communities as cm


def test_few_pairs_come_under_one_key_where_an_author_is_active_everywhere(spark):
    counts = spark.range(2_500).selectExpr("2015 AS year", "'helper' AS author", "concat('c', id) AS community", "1L AS n")
    held = [r["count"] for r in cm.paired_communities(counts, ["year"], ["n"]).groupBy("i", "j").count().collect()]
    assert sum(held) == 2_500 * 2_499 // 2 and max(held) < 1_000_000


def test_many_communities_with_few_pairs_come_under_one_key(spark):
    """An author's communities are sent once for each two groups, which few pairs do not need."""
    counts = spark.range(5_000).selectExpr("2015 AS year", "concat('u', id div 2) AS author", "concat('c', id) AS community", "1L AS n")
    pairs = cm.paired_communities(counts, ["year"], ["n"])
    assert pairs.count() == 2_500 and pairs.select("i", "j").distinct().count() == 1


def test_keys_of_many_pairs_do_not_share_a_task(spark):
    counts = spark.range(10_000).selectExpr("2015 AS year", "concat('u', id div 1000) AS author", "concat('c', id % 1000) AS community", "1L AS n")
    pairs = cm.paired_communities(counts, ["year"], ["n"], group_size=400)
    keys = pairs.select("i", "j", F.spark_partition_id().alias("task")).distinct().groupBy("task").count()
    assert [r["count"] for r in keys.collect()] == [1] * 6
