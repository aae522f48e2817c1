"""Exact Viterbi paths through sequences that are too long for one task.

A piece of a sequence is summed up by the best score from each state of its
first item to each state of its last one. Such tables can be joined in any
grouping, so neighbouring pieces are joined in blocks, and blocks of blocks,
until one block remains for each sequence. Its best path is then handed down:
each block fixes the states at the ends of its own pieces, and each piece can
find its inner states alone. No task holds more than a block of small tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import materialize


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Best sums over the states between two tables of scores."""
    return (left[:, :, None] + right[None]).max(axis=1)


def piece_scores(seen: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best scores from each first to each last state, for items with the scores ``seen`` (items, states)."""
    table = np.where(np.eye(len(moves), dtype=bool), seen[0], -np.inf)
    for own in seen[1:]:
        table = chain(table, moves) + own
    return table


def fix_ends(tables: list[np.ndarray], start: np.ndarray, moves: np.ndarray,
             first: int | None = None, last: int | None = None, after: int = -1) -> list[list[int]]:
    """For each of some pieces in a row: its first and last state, and the first one of the next piece (-1: none)."""
    entry = start if first is None else np.where(np.arange(len(moves)) == first, 0.0, -np.inf)
    entries, exits = [], []
    for table in tables:
        entries.append(entry)
        exits.append((entry[:, None] + table).max(axis=0))
        entry = (exits[-1][:, None] + moves).max(axis=0)
    state, ends = int(exits[-1].argmax()) if last is None else last, []
    for k in range(len(tables) - 1, -1, -1):
        begin = int((entries[k] + tables[k][:, state]).argmax())
        ends.append([begin, state, after])
        if k:
            state, after = int((exits[k - 1] + moves[:, begin]).argmax()), begin
    return ends[::-1]


def path_ends(pieces: DataFrame, start: np.ndarray, moves: np.ndarray, block: int = 1024) -> DataFrame:
    """The states at the ends of each piece, on the best path through its whole sequence.

    ``pieces`` holds (sequence, place, tie, scores): the place of the piece from
    0, a number that orders pieces of the same place, and the float64 bytes of
    ``piece_scores``. The result has (sequence, place, tie, ends), with ``ends``
    as in ``fix_ends``. Places should be dense: a task takes the pieces of
    ``block`` places.
    """
    pieces = materialize(pieces)
    kind = pieces.schema["sequence"].dataType.simpleString()
    states = len(moves)

    def tables(rows: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(x, np.float64).reshape(states, states) for x in rows["scores"].to_pylist()]

    def join_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("tie", "ascending")])
        total, *others = tables(rows)
        for table in others:
            total = chain(chain(total, moves), table)
        return pa.table([rows["sequence"][:1], rows["block"][:1], pa.array([0], pa.int64()), pa.array([total.tobytes()], pa.binary())],
                        ["sequence", "place", "tie", "scores"])

    def settle_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("tie", "ascending")])
        ends = fix_ends(tables(rows), start, moves, *(rows["outer"][0].as_py() or ()))
        return pa.table([rows["sequence"], rows["place"], rows["tie"], pa.array(ends, pa.list_(pa.int32()))],
                        ["sequence", "place", "tie", "ends"])

    blocks = pieces.withColumn("block", F.expr(f"place div {block}"))
    if (pieces.agg(F.max("place")).first()[0] or 0) < block:
        outer = blocks.withColumn("outer", F.lit(None).cast("array<int>"))
    else:
        joined = blocks.groupBy("sequence", "block").applyInArrow(
            join_block, f"sequence {kind}, place long, tie long, scores binary")
        above = path_ends(joined, start, moves, block).select("sequence", F.col("place").alias("block"), F.col("ends").alias("outer"))
        outer = blocks.join(above, ["sequence", "block"])
    return outer.groupBy("sequence", "block").applyInArrow(settle_block, f"sequence {kind}, place long, tie long, ends array<int>")
