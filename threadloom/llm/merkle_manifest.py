"""A hash tree over the rows of a dataset, and proofs that single rows belong to it.

Rows are leaves of one tree for each group, such as a source; the roots of
these trees are the leaves of a top tree, whose root stands for the whole
dataset. Every three consecutive nodes of a level become one node above, the
last ones of a level also when they are fewer.

Proofs are made for many leaves at once. The leaves of a block find out
together which nodes they lack: those that are neither leaves of the block nor
follow from them. These nodes are fetched in one join. The block then computes
the nodes that its leaves share and writes each leaf's own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.llm.row_order import place_rows
from threadloom.session import materialize

FANOUT = 3
# Levels that one task computes at once; a block has up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
TOP = "top"
NODES = "tree string, level int, position long, width long, digest string"
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def encoded(value: Column) -> Column:
    """``-`` for null, otherwise the number of UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the encoded values, one after the other."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def parent_digests(digests: Sequence[str]) -> list[str]:
    return [hashlib.sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def missing_nodes(known: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that give the root, besides the known leaves of a tree so wide."""
    lacking, level = [], 0
    while width > 1:
        runs = np.unique(known // FANOUT)
        members = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        lacking += [(level, p) for p in np.setdiff1d(members[members < width], known).tolist()]
        known, width, level = runs, -(-width // FANOUT), level + 1
    return lacking


@dataclass(frozen=True)
class Manifest:
    """``leaves`` with their place in the trees, ``nodes`` of all trees, and the dataset's ``root`` (None if empty)."""
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _grow(leaves: DataFrame, block_levels: int) -> DataFrame:
    """All nodes of the trees over leaves (tree, position, width, digest); a root is the node of width 1."""
    size = FANOUT ** block_levels

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, level, width = (table.column(c)[0].as_py() for c in ("tree", "level", "width"))
        first, digests = table.column("position")[0].as_py(), table.column("digest").to_pylist()
        levels, positions, widths, found = [], [], [], []
        for _ in range(block_levels):
            if width == 1:
                break
            digests, first, width, level = parent_digests(digests), first // FANOUT, -(-width // FANOUT), level + 1
            found += digests
            positions += range(first, first + len(digests))
            levels += [level] * len(digests)
            widths += [width] * len(digests)
        return pa.table({"tree": pa.array([tree] * len(found), pa.string()), "level": pa.array(levels, pa.int32()),
                         "position": pa.array(positions, pa.int64()), "width": pa.array(widths, pa.int64()),
                         "digest": pa.array(found, pa.string())})

    newest = leaves.select("tree", F.lit(0).alias("level"), "position", "width", "digest")
    nodes, level = newest, 0
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        grown = materialize(newest.where("width > 1").groupBy("tree", F.floor(F.col("position") / size))
                            .applyInArrow(run, NODES))
        nodes, level, widest = nodes.unionByName(grown), level + block_levels, -(-widest // size)
        newest = grown.where(F.col("level") == level)
    return nodes


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str = "digest",
                   block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the trees over ``rows``, whose column ``digest`` is the hash of each row.

    Trees are ordered by ``group``, null first, and the leaves of a tree by
    ``order`` and then by digest. Nulls stand first, and repeated rows are
    leaves of their own. The leaves keep all columns of ``rows`` under
    ``row``, so that no name can clash.
    """
    leaves = rows.select(encoded(F.col(group)).alias("tree"), F.col(group).alias("_group"), F.col(digest).alias("digest"),
                         *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], F.struct(*rows.columns).alias("row"))
    placed = materialize(place_rows(leaves, ["tree"], [f"_order{i}" for i in range(len(order))] + ["digest"])
                         .select("tree", "_group", "position", "width", "digest", "row"))
    own = _grow(placed, block_levels)
    groups = placed.where("position = 0").select("tree", "_group")
    roots = (own.where("width = 1").select("tree", "digest").join(groups, "tree")
             .select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "_group", "digest"))
    tops = materialize(place_rows(roots, ["tree"], ["_group"]).select("tree", "of", "position", "width", "digest"))
    top = _grow(tops, block_levels)
    root = top.where("width = 1").select("digest").first()
    places = tops.select(F.col("of").alias("tree"), F.col("position").alias("top_position"), F.col("width").alias("top_width"),
                         F.col("digest").alias("subroot"))
    return Manifest(placed.drop("_group").join(places, "tree"), own.unionByName(top), root and root[0])


def prove_leaves(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``path`` to some or all leaves of a manifest: the siblings at each level up to the dataset's root.

    A step of a path joins the digests that stand before the node and those
    that stand after it.
    """
    blocks = leaves.withColumn("block", F.floor(F.col("position") / FANOUT ** block_levels))
    places = ["position", "width", "top_position", "top_width"]

    def lacking(table: pa.Table) -> pa.Table:
        tree, block, width, top, top_width = (table.column(c)[0].as_py() for c in ("tree", "block", *places[1:]))
        own = missing_nodes(np.unique(table.column("position").to_numpy()), width)
        above = missing_nodes(np.array([top]), top_width)
        return pa.table({"of": pa.array([tree] * len(own + above), pa.string()), "block": pa.array([block] * len(own + above), pa.int64()),
                         "tree": pa.array([tree] * len(own) + [TOP] * len(above), pa.string()),
                         "level": pa.array([n[0] for n in own + above], pa.int32()),
                         "position": pa.array([n[1] for n in own + above], pa.int64())})

    def expand(table: pa.Table, fetched: pa.Table) -> pa.Table:
        given: dict[tuple, str] = {}
        for row in fetched.to_pylist():
            given[row["tree"] == TOP, row["level"], row["position"]] = row["digest"]
        positions = table.column("position").to_pylist()
        width, top, top_width, subroot = (table.column(c)[0].as_py() for c in (*places[1:], "subroot"))

        def steps(known: dict[int, str], width: int, is_top: bool) -> list[dict[int, tuple[str, str]]]:
            """What stands before and after each known node, level by level."""
            levels, level = [], 0
            while width > 1:
                known |= {p: d for (t, at, p), d in given.items() if t == is_top and at == level}
                beside, above = {}, {}
                for run in {p // FANOUT for p in known}:
                    members = range(run * FANOUT, min(width, (run + 1) * FANOUT))
                    digests = [known[p] for p in members]
                    above[run] = parent_digests(digests)[0]
                    for i, p in enumerate(members):
                        beside[p] = "".join(digests[:i]), "".join(digests[i + 1:])
                levels.append(beside)
                known, width, level = above, -(-width // FANOUT), level + 1
            return levels

        own = steps(dict(zip(positions, table.column("digest").to_pylist())), width, False)
        shared = [level[top // FANOUT ** i] for i, level in enumerate(steps({top: subroot}, top_width, True))]
        path = [step for p in positions for step in (*(level[p // FANOUT ** i] for i, level in enumerate(own)), *shared)]
        values = pa.StructArray.from_arrays([pa.array([s[i] for s in path], pa.string()) for i in (0, 1)], ["before", "after"])
        ends = np.arange(len(positions) + 1, dtype=np.int32) * (len(own) + len(shared))
        return table.drop_columns(["block"]).append_column("path", pa.ListArray.from_arrays(pa.array(ends), values))

    wanted = (blocks.select("tree", "block", *places).groupBy("tree", "block")
              .applyInArrow(lacking, "of string, block long, tree string, level int, position long"))
    fetched = (wanted.join(nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"])
               .groupBy("of", "block"))
    proved = T.StructType([*leaves.schema.fields, T.StructField("path", PATH)])
    return blocks.groupBy("tree", "block").cogroup(fetched).applyInArrow(expand, proved)
