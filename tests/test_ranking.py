"""Influence ranking: hand-worked graphs and agreement with the recursive SQL statement."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, rows_of
from threadloom.operators import pagerank as pr

GRAPHS = {
    "cycle": [("a", "b"), ("b", "a")],
    "self_loop": [("a", "a")],
    "chain": [("a", "b"), ("b", "c")],
    "star": [("a", "c"), ("b", "c")],
    "feeder": [("a", "b"), ("b", "a"), ("c", "a")],
    "simple": [("a", "b"), ("a", "c"), ("b", "a"), ("c", "a")],
    "parallel": [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "a")],
}

AFTER_ONE = {
    "cycle": {"a": 1.0, "b": 1.0},
    "self_loop": {"a": 1.0},
    "chain": {"b": 1.0, "c": 1.0},
    "star": {"c": 1.85},
    "feeder": {"a": 1.85, "b": 1.0},
    "simple": {"a": 1.85, "b": 0.575, "c": 0.575},
    "parallel": {"a": 1.85, "b": 0.716666667, "c": 0.433333333},
}

AFTER_25 = {
    "cycle": {"a": 1.0, "b": 1.0},
    "self_loop": {"a": 1.0},
    "chain": {},
    "star": {},
    "feeder": {"a": 1.017197810, "b": 1.0},
    "simple": {"a": 1.467361156, "b": 0.766319422, "c": 0.766319422},
    "parallel": {"a": 1.467361156, "b": 0.971759229, "c": 0.560879615},
}


def _edges(spark, pairs, year=2015, month=1):
    return spark.createDataFrame([(year, month, s, d) for s, d in pairs],
                                 "year int, month int, src string, dst string")


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_hand_worked_graphs(spark, name):
    edges = _edges(spark, GRAPHS[name])
    one = {r["name"]: r["rank"] for r in pr.pagerank(edges, rounds=1).collect()}
    assert one.keys() == AFTER_ONE[name].keys()
    for k, v in AFTER_ONE[name].items():
        assert one[k] == pytest.approx(v, abs=1e-9)
    full = {r["name"]: r["rank"] for r in pr.pagerank(edges, rounds=25).collect()}
    assert full.keys() == AFTER_25[name].keys()
    for k, v in AFTER_25[name].items():
        assert full[k] == pytest.approx(v, abs=1e-9)


def test_periods_are_independent(spark):
    together = _edges(spark, GRAPHS["simple"], month=1).unionByName(_edges(spark, GRAPHS["feeder"], month=2))
    both = rows_of(pr.pagerank(together, rounds=7))
    apart = rows_of(pr.pagerank(_edges(spark, GRAPHS["simple"], month=1), rounds=7)) + \
        rows_of(pr.pagerank(_edges(spark, GRAPHS["feeder"], month=2), rounds=7))
    assert_same_bag(both, apart, 12)


def test_hot_sources_give_the_same_ranks(spark):
    pairs = [("hub", f"u{i}") for i in range(40)] + [(f"u{i}", "hub") for i in range(40)] + \
        [("u1", "u2"), ("u2", "u3"), ("u3", "u1"), ("hub", "hub")]
    edges = _edges(spark, pairs)
    plain = rows_of(pr.pagerank(edges, rounds=6))
    split = rows_of(pr.pagerank(edges, rounds=6, hot_source_min_links=5, max_hot_sources=10))
    assert_same_bag(split, plain, 12)


def test_partition_count_does_not_change_ranks(spark):
    edges = _edges(spark, GRAPHS["parallel"] + GRAPHS["feeder"])
    assert_same_bag(rows_of(pr.pagerank(edges, rounds=5, partitions=1)),
                    rows_of(pr.pagerank(edges, rounds=5, partitions=7)), 12)


def test_a_round_over_many_links_is_shared_by_several_tasks(spark):
    edges = spark.range(450_000).selectExpr("2015 AS year", "concat('u', id div 3) AS src", "concat('u', id % 1000) AS dst")
    assert pr.pagerank(edges, ["year"], rounds=1).rdd.getNumPartitions() == 3
