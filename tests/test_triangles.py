"""Triangles of the similarity graph against a plain count."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from threadloom.operators import structure


@pytest.mark.parametrize("block_bytes", [structure.BLOCK_BYTES, 20_000])
def test_triangles_of_dense_and_sparse_years(spark, block_bytes):
    rng = random.Random(3)
    edges = {2014: {p for p in combinations(range(40), 2) if rng.random() < 0.8},
             2015: {p for p in combinations(range(20, 70), 2) if rng.random() < 0.1} | {(0, 1)}}
    rows = [(year, f"c{x}", f"c{y}") for year, of in edges.items() for a, b in of for x, y in ((a, b), (b, a))]
    want = set()
    for year, of in edges.items():
        for v in {v for e in of for v in e}:
            near = sorted({a + b - v for a, b in of if v in (a, b)})
            want.add((year, f"c{v}", len(near), sum(p in of for p in combinations(near, 2))))
    found = structure.community_triangles(spark.createDataFrame(rows, "year int, name string, neighbor string"), block_bytes=block_bytes)
    assert {tuple(r) for r in found.select("year", "name", "degree", "triangles").collect()} == want


def test_triangles_are_counted_without_listing_them(spark):
    """300 communities that are all neighbours close 4,455,100 triangles, from 44,850 edges."""
    pairs = spark.range(300).selectExpr("id AS a").crossJoin(spark.range(300).selectExpr("id AS b")).where("a <> b")
    found = structure.community_triangles(pairs.selectExpr("2015 AS year", "concat('c', a) AS name", "concat('c', b) AS neighbor"))
    assert {tuple(r) for r in found.select("degree", "triangles").distinct().collect()} == {(299, 299 * 298 // 2)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
