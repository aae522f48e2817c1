"""Hash trees, trees of conversation beginnings and vector search, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadloom.llm import merkle_manifest as merkle
from threadloom.llm import jobs, prefix_trie, vector_search
from threadloom.llm.row_order import place_rows, running_sums


def test_places_and_sums_of_a_large_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaaab"), rng.randrange(50), rng.randrange(100)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, o int, v long")
    placed = place_rows(df, ["k"], ["o", "v"])
    sums = running_sums(placed, ["k"], ["v"]).select("k", "position", "width", "v")
    want = []
    for key in "ab":
        values = [v for _, v in sorted((o, v) for k, o, v in rows if k == key)]
        want += [(key, i, len(values), int(s)) for i, s in enumerate(np.cumsum(values))]
    assert sorted(map(tuple, sums.collect())) == want


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_any_choice_of_leaves_can_be_proved(spark, block_levels):
    """Groups of one to 60 rows, a null group, repeated rows, and extra columns with the names of the operator's own."""
    rows = [(g, i % 55, sha(f"{g}{i % 55}"), f"{i}", None) for g, n in (("b", 60), (None, 4), ("a", 1), ("é", 27), ("", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id int, digest string, tree string, position int")
    manifest = merkle.build_manifest(df, "source", ["id"], block_levels=block_levels)
    groups = defaultdict(list)
    for source, i, digest, *_ in rows:
        groups[source].append((i, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: root_of([d for _, d in sorted(groups[g])]) for g in order}
    assert manifest.root == root_of([subroots[g] for g in order])
    some = manifest.leaves.where("row.id % 7 = 3 OR row.source = 'a'")
    for leaves in (manifest.leaves, some):
        proved = merkle.prove_leaves(leaves, manifest.nodes, block_levels)
        found = proved.select("row.source", "row.tree", "subroot", merkle.fold_path(F.col("digest"), F.col("path")).alias("root"))
        result = found.collect()
        assert len(result) == leaves.count()
        assert all(r.root == manifest.root and r.subroot == subroots[r.source] for r in result)


def test_no_more_nodes_are_fetched_than_needed():
    assert merkle.missing_nodes(np.arange(27), 27) == []
    assert merkle.missing_nodes(np.arange(9), 27) == [(2, 1), (2, 2)]
    assert merkle.missing_nodes(np.array([4]), 5) == [(0, 3), (1, 0)]


def test_manifest_of_no_rows(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], "source string, id int, digest string"), "source", ["id"])
    assert manifest.root is None and merkle.prove_leaves(manifest.leaves, manifest.nodes).collect() == []


def expected_tree(turns, others=()):
    own = defaultdict(list)
    for c, t, role, text in turns:
        own[c].append((t, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted({*own, *others}):
        path = tuple(r[1:] for r in sorted(own.get(c, [])))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    rows = []
    for node, convs in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        children = {n for n in inside if len(n) == len(node) + 1}
        leaves = [n for n in inside if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in inside)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in inside if n)
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                     sha(",".join(map(str, ends[node])))))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [3, 25, 10**6])
def test_tree_of_beginnings(spark, shard_turns):
    """Many conversations share their first turns, some are equal, and one is long."""
    rng = random.Random(7)
    turns = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["", "hi", "good day", "é", None])) for c in range(60) for t in range(rng.randrange(1, 5))]
    turns += [(c, t, "user", f"same {t}") for c in range(100, 130) for t in range(3)] + [(200, t, "user", "same 0") for t in range(40)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("clash"))
    others = spark.createDataFrame([(500,), (501,), (None,), (3,)], "conv_id long")
    found = prefix_trie.prefix_tree(df, others.union(df.select("conv_id")), shard_turns=shard_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == expected_tree(turns, [500, 501, 3])


def test_tree_of_no_turns(spark):
    assert prefix_trie.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_slots_are_without_gaps_and_refuse_other_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64), axis=0)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert (table.slots(keys + np.uint64(1)) == -1).all()


def expected_hits(vectors, asked, k):
    hits = set()
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        hits |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return hits


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 7, "part_blocks": 3, "pack_queries": 9, "first_parts": 4}])
def test_search_equals_brute_force(spark, sizes):
    """Clustered vectors, a third of all equal, short ones, and components too large for double precision."""
    rng = np.random.default_rng(3)
    vectors = {i: (rng.integers(-9, 9, 6) + 40 * np.eye(6, dtype=int)[i // 60]).tolist() for i in range(240)}
    vectors |= {i: [5, 5, 5, 5, 5, 5] for i in range(300, 420)} | {500: [7], 501: [], 502: [2**31 + 1, 0, 2**31 - 5, 1, 1, 1], 503: [0] * 6}
    rows = [*vectors.items(), (None, [1]), (900, None), (901, [1, None])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("clash")).repartition(5)
    asked = [i for i in vectors if i % 9 == 0 or i > 499]
    found = vector_search.top_products(df, df.where(F.col("vec_id").isin(asked)), 4, **sizes)
    assert {tuple(r) for r in found.collect()} == expected_hits(vectors, asked, 4)


def test_search_takes_fewer_than_k_and_none(spark):
    df = spark.createDataFrame([(1, [1]), (2, [3]), (2, [2])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.top_products(df, df, 5).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert vector_search.top_products(df.limit(0), df, 5).collect() == []
    assert vector_search.top_products(df, df.limit(0), 5).collect() == []


def test_blocks_that_cannot_matter_are_skipped():
    blocks = [(np.arange(10) + 10 * b, np.full((10, 2), 100 - 10 * b)) for b in range(8)]
    best = vector_search.Best(np.full((1, 3), vector_search.LOWEST), np.full((1, 3), vector_search.HIGHEST))
    assert vector_search.search_blocks(np.array([[1, 1]]), np.array([-1]), best, blocks[::-1]) == 1
    assert best.ids.tolist() == [[0, 1, 2]] and best.scores.tolist() == [[200] * 3]


def test_nearest_stored_vectors(spark, odd_dir):
    rows = {r.vec_id: r.embedding for r in jobs.read(spark, odd_dir, "embeddings").collect()}
    vectors = {i: np.floor(256 * np.array(x, float)).astype(int).tolist() for i, x in rows.items()
               if x is not None and None not in x and np.isfinite(x).all()}
    found = jobs.nearest_vectors(spark, odd_dir).collect()
    assert {tuple(r) for r in found} == expected_hits(vectors, [i for i in vectors if i % 50 == 0], 5)
