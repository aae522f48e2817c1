"""Vectorised work on text columns: slices of Arrow batches, word hashes and shingles.

Operators that need numpy receive the text column as UTF-8 bytes with row
offsets, straight from the Arrow buffers. Batches are cut into slices of at
most ``max_bytes`` (a longer text is a slice of its own), which bounds the
memory of a task whatever the number or length of the rows. A null text has
no bytes, like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
WORD_BREAK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its rows in them, without a copy."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the bytes and row offsets of their text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_buffers(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def map_texts(df: DataFrame, text: str, outputs: str,
              compute: Callable[[np.ndarray, np.ndarray], Sequence], keep: Sequence[str] | None = None,
              max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add the columns that ``compute(bytes, offsets)`` derives from slices of a text column.

    ``outputs`` is their schema. Of the frame's columns those in ``keep``
    remain (all by default); one with the name of an output is replaced by it.
    """
    new = T.StructType.fromDDL(outputs)
    taken = {f.name.lower() for f in new}
    passed = [f for f in df.schema if f.name.lower() not in taken
              and (keep is None or f.name in keep)]
    schema = T.StructType(passed + list(new))
    names = [f.name for f in schema]
    kinds = [_arrow_type(f.dataType) for f in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, text, max_bytes):
            columns = [rows.column(f.name) for f in passed]
            columns += [c if isinstance(c, pa.Array) else pa.array(c, type=kind)
                        for c, kind in zip(compute(data, at), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    needed = [c for c in df.columns if c == text or c in {f.name for f in passed}]
    return df.select(*needed).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, runs free of ASCII white space, and each row's offsets in them."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WORD_BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (edge | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(np.concatenate(([False], inside[:-1])) & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and the rows' offsets in them.

    A row with fewer words has its whole sequence as its one shingle.
    """
    n = len(words)
    counts = np.diff(at)
    end = np.repeat(at[1:], counts)
    index = np.arange(n)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += np.where(index + j < end, padded[j:j + n], np.uint64(0)) * _STEPS[j]
    kept = (index + size <= end) | (index == np.repeat(at[:-1], counts))
    return mix(total[kept]), np.concatenate(([0], np.cumsum(kept)))[at]
