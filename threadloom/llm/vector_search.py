"""The vectors with the highest inner products for each query, found exactly.

Vectors lie in blocks, each a range of ids. A block keeps the largest and the
smallest value of every component. Their products with a query, summed over
the components, bound the score of all vectors in the block. A query takes the
blocks in the order of these bounds and stops at the first one that cannot
reach its k-th best score.

Blocks are dealt into parts, and queries into packs; a task searches one part
for one pack. A small share of the parts is searched first, and the scores
found there are where the search of the others starts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.session import materialize

BLOCK_ROWS = 1024
PART_BLOCKS = 128
PACK_QUERIES = 16_384
# One part in so many is searched first.
FIRST_PARTS = 32
BLOCK = "block long, ids binary, vectors binary"
HIT = "query_id long, vec_id long, score long"
# Products and sums below this are exact in double precision.
EXACT = 2.0**53
LOWEST, HIGHEST = -2**63 + 1, 2**63 - 1


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Arrays of integers as rows, filled up with zeros to the longest."""
    values = vectors.combine_chunks()
    lengths = pc.list_value_length(values).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return matrix


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (id, vector) in ascending order of id, packed into blocks of so many rows."""
    def run(batches: Iterable[pa.RecordBatch]):
        number, last, held = TaskContext.get().partitionId() << 32, None, None

        def packed(table: pa.Table) -> pa.RecordBatch:
            ids, matrix = table.column("id").to_numpy().astype("<i8"), _matrix(table.column("vector")).astype("<i8")
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, matrix))], ["block", "ids", "vectors"])

        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("id").to_numpy()
            fresh = np.diff(ids, prepend=ids[0] - 1 if last is None else last) != 0
            last, new = ids[-1], pa.Table.from_batches([batch]).filter(pa.array(fresh))
            held = new if held is None else pa.concat_tables([held, new])
            while len(held) >= rows:
                yield packed(held.slice(0, rows))
                held, number = held.slice(rows), number + 1
        if held is not None and len(held):
            yield packed(held)

    return vectors.repartitionByRange("id").sortWithinPartitions("id", F.desc("vector")).mapInArrow(run, BLOCK)


class Best:
    """The k best (score, id) of each query so far, the smaller id first among equal scores."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray):
        self.scores, self.ids = scores, ids

    def add(self, queries: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer the scores of a block (one row for each of ``queries``); a query's own id doesn't count."""
        k = self.scores.shape[1]
        floor = self.scores[queries, -1]
        if scores.shape[1] > k + 1:  # the block's own k-th best score also shuts others out
            floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
        row, column = np.nonzero((scores >= floor[:, None]) & (ids[None, :] != own_ids[:, None]))
        touched = np.unique(row)
        all_rows = np.concatenate([row, np.repeat(touched, k)])
        all_scores = np.concatenate([scores[row, column], self.scores[queries[touched]].ravel()])
        all_ids = np.concatenate([ids[column], self.ids[queries[touched]].ravel()])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        rank = np.arange(len(order)) - np.searchsorted(all_rows[order], all_rows[order])
        first = order[rank < k]
        self.scores[queries[touched]] = all_scores[first].reshape(-1, k)
        self.ids[queries[touched]] = all_ids[first].reshape(-1, k)


def search_blocks(queries: np.ndarray, own_ids: np.ndarray, best: Best, blocks: list[tuple[np.ndarray, np.ndarray]]) -> int:
    """Improve ``best`` by the vectors of the blocks; returns how many pairs of query and block were scored."""
    width = max(queries.shape[1], *(m.shape[1] for _, m in blocks))
    largest = max(1.0, *(float(np.abs(m).max(initial=0)) for _, m in blocks))
    exact = largest * max(1.0, float(np.abs(queries).max(initial=0))) * max(1, width) < EXACT
    kind = np.float64 if exact else object
    queries = _widened(queries, width).astype(kind)
    blocks = [(ids, _widened(m, width).astype(kind)) for ids, m in blocks]
    highs, lows = (np.stack([f(m, axis=0) for _, m in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    smallest = np.array([ids[0] for ids, _ in blocks])
    active, scored = np.arange(len(queries)), 0
    for turn in range(len(blocks)):
        chosen = order[active, turn]
        bound, kth = bounds[active, chosen], best.scores[active, -1]
        active, chosen = active[bound >= kth], chosen[bound >= kth]  # later blocks have lower bounds
        if not len(active):
            break
        useful = (bounds[active, chosen] > best.scores[active, -1]) | (smallest[chosen] < best.ids[active, -1])
        for block in np.unique(chosen[useful]):
            these = active[useful & (chosen == block)]
            ids, matrix = blocks[block]
            scores = np.clip(queries[these] @ matrix.T, LOWEST, HIGHEST)
            best.add(these, own_ids[these], ids, scores.astype(np.int64))
            scored += len(these)
    return scored


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector: str = "vector",
                 block_rows: int = BLOCK_ROWS, part_blocks: int = PART_BLOCKS, pack_queries: int = PACK_QUERIES,
                 first_parts: int = FIRST_PARTS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each query with ``vectors``.

    Both tables hold ids and arrays of integers. Equal scores stand by
    ascending id, and a query is no neighbour of its own. Rows without an id,
    a vector or one of its components take no part. A shorter vector counts as
    filled up with zeros, and of an id that repeats the greatest vector counts.
    Scores stop at the limits of 64 bits.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    blocks = materialize(_blocks(usable(vectors), block_rows))
    asked = materialize(usable(queries).groupBy("id").agg(F.max("vector").alias("vector")))
    parts, packs = max(1, -(-blocks.count() // part_blocks)), max(1, -(-asked.count() // pack_queries))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    asked = asked.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int"))

    def search(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 3
        if len(wanted) and len(stored):
            ids = wanted.column("id").to_numpy()
            # Every place starts with the k-th best of the first parts: what stands behind it is of no use.
            floors = [np.repeat(wanted.column(c).to_numpy()[:, None], k, axis=1) for c in ("floor", "floor_id")]
            best = Best(*(f.copy() for f in floors))
            found = [(np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["vectors"], "<i8")) for r in stored.to_pylist()]
            search_blocks(_matrix(wanted.column("vector")), ids, best, [(i, v.reshape(len(i), -1)) for i, v in found])
            new = (best.scores != floors[0]) | (best.ids != floors[1])
            hits = [np.repeat(ids, k)[new.ravel()], best.ids[new], best.scores[new]]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, hits))))

    def leading(hits: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def hits_of(asked: DataFrame, chosen: list[int]) -> DataFrame:
        copied = asked.withColumn("part", F.explode(F.array(*map(F.lit, chosen)).cast("array<int>")))
        dealt = (blocks.where(F.col("part").isin(chosen))
                 .withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))))
        return leading(copied.groupBy("pack", "part").cogroup(dealt.groupBy("pack", "part")).applyInArrow(search, HIT))

    open_places = {"floor": F.lit(LOWEST), "floor_id": F.lit(HIGHEST)}
    hits = materialize(hits_of(asked.withColumns(open_places), list(range(0, parts, first_parts))))
    others = [part for part in range(parts) if part % first_parts]
    if others:
        floors = hits.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"),
                                                       F.col("vec_id").alias("floor_id"))
        bounded = asked.join(floors, "id", "left").withColumns({c: F.coalesce(c, d) for c, d in open_places.items()})
        hits = leading(hits.drop("rank").unionByName(hits_of(bounded, others).drop("rank")))
    return hits.select("query_id", "rank", "vec_id", "score")
