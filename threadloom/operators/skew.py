"""Finding hot keys with a proven size bound, so they can be split or broadcast.

A hot key (one user writing a tenth of all comments, one community holding a
third of all activity) makes one task do most of the work of a join. Jobs split
such keys explicitly. The set of hot keys is broadcast, so its size must be
bounded: a key is hot when it holds more than ``threshold`` rows, and the
threshold is raised to at least ``total / max_keys``, so there can never be more
than ``max_keys`` hot keys, whatever the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import materialize

DEFAULT_MAX_HOT_KEYS = 100_000


@dataclass
class HotKeys:
    """Hot keys of a keyed table: ``keys`` holds key columns and ``rows`` per key."""
    threshold: int
    count: int
    keys: DataFrame | None
    total: int = 0

    @property
    def any(self) -> bool:
        return self.count > 0


def hot_keys(sizes: DataFrame, key_cols: Sequence[str], size_col: str,
             min_rows: int, max_keys: int = DEFAULT_MAX_HOT_KEYS) -> HotKeys:
    """Keys whose ``size_col`` exceeds a threshold of at least ``min_rows``.

    ``sizes`` holds one row per key with its row count. Runs one small job to
    total the sizes and one to count the hot keys; the returned key table is
    checkpointed so later broadcasts do not recompute it.
    """
    total, biggest = sizes.agg(F.sum(size_col), F.max(size_col)).first()
    threshold = max(int(min_rows), int(math.ceil((total or 0) / max(1, max_keys))))
    if biggest is None or biggest <= threshold:
        return HotKeys(threshold=threshold, count=0, keys=None, total=int(total or 0))
    keys = materialize(sizes.where(F.col(size_col) > threshold).select(*key_cols, size_col))
    return HotKeys(threshold=threshold, count=keys.count(), keys=keys, total=int(total or 0))
