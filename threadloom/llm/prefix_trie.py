"""How much conversations share: a tree of their distinct beginnings.

A node is a sequence of first turns that one or more conversations start with;
the root is the empty sequence. Nodes are told apart by 128-bit digests. A
digest is a sum over the turns, so the digests of a long conversation can be
computed in parts.

Totals over subtrees are added up in shards. A node with few turns below it
goes into the shard of its topmost such ancestor, so a shard holds whole
subtrees; the few nodes above them form a last shard, which takes the totals
of the others. A shard numbers its nodes by a minimal perfect hash of their
digests, keeps each property in a flat array, and adds from children to
parents, the deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.row_order import place_rows, running_sums
from threadloom.session import materialize

KEY = ["a", "b"]
PARENT = ["parent_a", "parent_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
NODE = ("a long, b long, parent_a long, parent_b long, depth long, conv_id long, parent_conv_id long, "
        "n_convs long, size long, n_children long, n_leaves long, saved_tokens long")
# Ids of one piece of a node's list of conversations.
PIECE = 50_000


class SlotTable:
    """A minimal perfect hash of distinct pairs of integers: each has a slot of its own, from 0 without gaps.

    Keys that share a place of a level go on to the next level. A slot keeps
    its key, so a key that is not in the table is found out.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros_like(keys)
        left, used = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            single = np.bincount(places, minlength=2 * len(left)) == 1
            slots = used + np.cumsum(single) - 1
            self.levels.append((single, slots))
            alone = single[places]
            self.keys[slots[places[alone]]] = left[alone]
            left, used = left[~alone], used + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9) + keys[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        found = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, (single, slots) in enumerate(self.levels):
            places = self._places(keys[open_], level, len(single))
            hit = single[places]
            found[open_[hit]] = slots[places[hit]]
            open_ = open_[~hit]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def add_up_shard(nodes: pa.Table) -> pa.Table:
    """Complete the totals of a shard's nodes, whose columns hold what other shards add to them."""
    def pairs(names):
        return np.stack([nodes.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in names], axis=1)

    keys = pairs(KEY)
    table = SlotTable(keys)
    slot = table.slots(keys)
    flat = {}
    for name in ("depth", "conv_id", "n_convs", "size", *TOTALS):
        flat[name] = np.zeros(len(keys), np.int64)
        flat[name][slot] = nodes.column(name).to_numpy()
    up = np.full(len(keys), -1)
    up[slot] = np.where(nodes.column("depth").to_numpy() > 0, table.slots(pairs(PARENT)), -1)
    inside = np.flatnonzero(up >= 0)

    children, leaves, saved = (flat[c] for c in TOTALS)
    children += np.bincount(up[inside], minlength=len(keys))
    leaves += children == 0
    saved += (flat["n_convs"] - 1) * flat["size"]
    inside = inside[np.argsort(-flat["depth"][inside], kind="stable")]
    for level in np.split(inside, np.flatnonzero(np.diff(flat["depth"][inside])) + 1):
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])

    above = np.where(up[slot] >= 0, flat["conv_id"][up[slot]], 0)
    parents = pc.if_else(pa.array(up[slot] >= 0), pa.array(above), nodes.column("parent_conv_id").combine_chunks())
    done = {name: pa.array(flat[name][slot]) for name in TOTALS} | {"parent_conv_id": parents}
    return pa.table({c: done.get(c, nodes.column(c)) for c in nodes.column_names})


def _listed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node."""
    pieces = (place_rows(ends, KEY, ["conv_id"]).groupBy(*KEY, F.floor(F.col("position") / PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterable[pa.RecordBatch]):
        node = digest = None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], [*KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*KEY, "ends_sha256"])

    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "piece", "ids")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def _beginnings(turns: DataFrame, conversations: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row for each conversation and number of first turns, none included: the node and its parent."""
    rows = turns.select("conv_id", *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                        F.octet_length("text").cast("long").alias("size"), F.xxhash64("role", "text").alias("x"),
                        F.xxhash64("text", F.lit("turn"), "role").alias("y"))
    placed = place_rows(rows, ["conv_id"], [f"_order{i}" for i in range(len(order))] + ["x", "y"])
    half, parts = F.lit(0xFFFFFFFF), ["p", "q", "r", "s"]
    x, y = F.xxhash64("position", "x", "y"), F.xxhash64("y", "x", "position")
    own = placed.withColumns({"p": F.shiftrightunsigned(x, 32), "q": x.bitwiseAND(half),
                              "r": F.shiftrightunsigned(y, 32), "s": y.bitwiseAND(half)})
    own = own.withColumns({f"own_{c}": F.col(c) for c in parts})
    sums = running_sums(own, ["conv_id"], parts)

    def joined(high, low):
        return F.shiftleft(high.bitwiseAND(half), 32).bitwiseOR(low.bitwiseAND(half))

    now, before = [F.col(c) for c in parts], [F.col(c) - F.col(f"own_{c}") for c in parts]
    deeper = sums.select("conv_id", (F.col("position") + 1).alias("depth"), F.col("width").alias("turns"), "size",
                         joined(*now[:2]).alias("a"), joined(*now[2:]).alias("b"),
                         joined(*before[:2]).alias("parent_a"), joined(*before[2:]).alias("parent_b"))
    lengths = placed.where("position = 0").select("conv_id", "width")
    zero = F.lit(0).cast("long")
    first = (conversations.select("conv_id").distinct().join(lengths, "conv_id", "left")
             .select("conv_id", zero.alias("depth"), F.coalesce("width", zero).alias("turns"), zero.alias("size"),
                     *[zero.alias(c) for c in (*KEY, *PARENT)]))
    return materialize(deeper.unionByName(first))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, order: Sequence[str] = ("turn",),
                shard_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, role, text and ``order``).

    ``conversations`` may name further ones, which have no turn. Turns without
    conv_id are left out; a null role or text counts as empty; nulls of an
    order column stand first, and turns of equal order stand in an order that
    their contents alone decide. Without any conversation there is no node.

    Columns: conv_id, the smallest conversation that begins so; depth, the
    number of turns; parent_conv_id; n_convs; n_children; n_leaves and
    saved_tokens over the node's subtree, where a node saves the bytes of its
    last text for every conversation but one; ends_sha256 of the conversations
    that end there.

    The last shard holds at most (longest conversation) x (all turns) /
    ``shard_turns`` nodes.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), *order, *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    named = turns if conversations is None else conversations.where("conv_id IS NOT NULL")
    rows = _beginnings(turns, named.select(F.col("conv_id").cast("long").alias("conv_id")), order)
    none = F.lit(0).cast("long")
    nodes = materialize(rows.groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in (*PARENT, "depth", "conv_id", "size")], F.count("*").alias("n_convs"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("below")))
    upper = nodes.where(F.col("below") > shard_turns)
    lower = nodes.where(F.col("below") <= shard_turns)

    # The first node of each conversation's path that has few turns below it.
    tops = (rows.join(upper.select(*KEY), KEY, "left_anti").groupBy("conv_id")
            .agg(F.min_by(F.struct(*KEY), "depth").alias("top")))
    shards = max(1, -(-rows.count() // shard_turns))
    parents = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    known = [*KEY, *PARENT, "depth", "conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
             "n_convs", "size"]
    below = materialize(lower.join(tops, "conv_id").join(parents, PARENT, "left")
                        .select(*known, *[none.alias(c) for c in TOTALS], F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"))
                        .groupBy("shard").applyInArrow(lambda t: add_up_shard(t.drop_columns(["shard"])), NODE))
    added = (below.where("depth > 0").join(upper.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)]), PARENT, "left_semi")
             .groupBy(*[F.col(p).alias(k) for k, p in zip(KEY, PARENT)])
             .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    above = (upper.join(added, KEY, "left").withColumn("parent_conv_id", F.lit(None).cast("long"))
             .select(*known, *[F.coalesce(c, none).alias(c) for c in TOTALS], F.lit(0).alias("shard"))
             .groupBy("shard").applyInArrow(lambda t: add_up_shard(t.drop_columns(["shard"])), NODE))
    ends = _listed_ends(rows.where("depth = turns").select(*KEY, "conv_id"))
    return (below.unionByName(above).join(ends, KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
