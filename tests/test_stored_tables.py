"""Map tables, removed records and similar users against their statements and small hand-made tables."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, rows_of
from threadloom.operators import alike, communities as cm, pagerank
from threadloom.plans import graph_refresh, maintenance
from threadloom.streaming import jobs as streams


def test_large_maps_are_stored_in_pieces(spark):
    rows = spark.range(1000).selectExpr("2015 AS year", "1 AS month", "if(id < 990, 'hub', 'small') AS name", "concat('c', id) AS entry", "id AS weight")
    maps = cm.map_pieces(rows, piece_entries=100)
    sizes = [r[0] for r in maps.select(F.size("adj")).collect()]
    assert len(sizes) > 9 and max(sizes) < 200
    assert_same_bag(rows_of(cm.open_maps(maps)), rows_of(rows))


def test_similar_users_with_a_huge_community(spark):
    """Made-up activity: everyone is in one community, and most searched users have close neighbours in small ones."""
    rng = random.Random(5)
    counts = Counter({(f"u{i:03}", "all"): rng.randrange(1, 4) for i in range(400)})
    counts.update({(f"u{i:03}", f"s{i // 8}"): rng.randrange(5, 9) for i in range(300)})
    vectors = defaultdict(dict)
    for (user, community), n in counts.items():
        vectors[user][community] = n
    length = {u: sum(n * n for n in v.values()) ** 0.5 for u, v in vectors.items()}
    asked, want = ["u000", "u123", "u399", "nobody"], []
    for u in asked[:3]:
        near = [(-round(sum(n * v.get(c, 0) for c, n in vectors[u].items()) / length[u] / length[o], 9), o) for o, v in vectors.items() if o != u]
        want += [(u, i, o, -s) for i, (s, o) in enumerate(sorted(near)[:4], 1)]
    table = spark.createDataFrame([(*key, n) for key, n in counts.items()], "author string, community string, n long")
    found = alike.similar_users(table, spark.createDataFrame([(u,) for u in asked * 2], "name string"), 4, users_per_split=30)
    assert_same_bag(rows_of(found), want, digits=8)


def test_similarities_of_users_do_not_become_rows(spark):
    """Made-up activity: all of 300 users are alike; each search returns the first names, whatever the number of blocks."""
    table = spark.createDataFrame([(f"u{i:03}", c, 1) for i in range(300) for c in ("all", "most")], "author string, community string, n long")
    names = table.select(F.col("author").alias("name")).distinct()
    found = alike.similar_users(table, names, 3)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    want = [(f"u{i:03}", p, f"u{n:03}", 1.0) for i in range(300) for p, n in enumerate([n for n in range(4) if n != i][:3], 1)]
    assert_same_bag(rows_of(found), want)


def test_files_of_other_months_are_not_read(spark, sf_small):
    from threadloom.sources import tables
    chosen = maintenance.of_months(tables.dump_lines(spark, sf_small), [maintenance.dump_periods(tables.dump_lines(spark, sf_small), file="file").popitem()[1]], file="file")
    assert "PushedFilters: [In(file" in (plan := chosen._jdf.queryExecution().executedPlan().toString()) or "EqualTo(file" in plan, plan


def test_a_delivery_can_take_activity_away_and_be_completed_later(spark, monkeypatch):
    """Made-up counts of two months; the second one is delivered again without one of its users."""
    root = tempfile.mkdtemp(prefix="threadloom-test-") + "/graph"
    schema = "year int, month int, author string, community string, n long"
    first = [(2015, 1, "ann", "a", 2), (2015, 1, "bob", "a", 1), (2015, 1, "bob", "b", 1)]
    second = [(2015, 2, "ann", "b", 3), (2015, 2, "cy", "b", 1), (2015, 2, "cy", "c", 5)]

    def deliver(rows, *months):
        return {tuple(r)[1:] for r in graph_refresh.deliver_months(spark.createDataFrame(rows, schema), root, months).collect()}

    assert deliver(first, (2015, 1)) == {("a", "b", 0, 1, 0, 1), ("b", "a", 0, 1, 0, 1)}
    assert deliver(second, (2015, 2)) == {("a", "b", 1, 7, 1, 2), ("b", "a", 1, 7, 1, 2), ("b", "c", 0, 5, 0, 1), ("c", "b", 0, 5, 0, 1)}
    with monkeypatch.context() as patch:
        patch.setattr(graph_refresh, "complete_deliveries", lambda *_: 2)  # stopped before the tables were written
        assert deliver(second[:1], (2015, 2)) == {("b", "c", 5, 0, 1, 0), ("c", "b", 5, 0, 1, 0)}
    assert deliver(second[:1], (2015, 2)) == set()
    assert {tuple(r) for r in spark.read.parquet(f"{root}/graph").select("name", "neighbor", "weight").collect()} == {("a", "b", 7), ("b", "a", 7)}


def test_an_upsert_writes_few_files(spark):
    """A batch that touches many days from many partitions leaves about one file a day, and replaces only its own keys."""
    table = os.path.join(tempfile.mkdtemp(prefix="threadloom-test-"), "daily")
    rows = spark.range(800).repartition(16).selectExpr("date_add(DATE'2015-01-01', int(id % 40)) AS day", "concat('u', id) AS author", "1L AS n")
    streams.replace_keyed_rows(rows, table, ["day", "author"], ["day"])
    files = [f for _, _, names in os.walk(table) for f in names if f.startswith("part-")]
    assert 40 <= len(files) <= 40 + 8  # the session's shuffle partitions
    streams.replace_keyed_rows(rows.where("author = 'u7'").withColumn("n", F.lit(5).cast("long")), table, ["day", "author"], ["day"])
    assert_same_bag(rows_of(spark.read.parquet(table), ["author", "n"]), [(f"u{i}", 5 if i == 7 else 1) for i in range(800)])
