"""Document quality rules: counts over whole texts, and an isolation forest over the counts.

The rules count words, symbols, repeated lines and repeated word windows. A
text fails outright when it is too short or mostly repetition. The others are
judged by an isolation forest: trees of random splits over the rule
statistics, in which a document that differs from good ones is alone after a
few splits. The path length below which a document counts as anomalous is
calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.llm.models import SharedModel, hash_sample
from threadloom.llm.textbatch import WORD_BREAK, map_texts, mix, shingle_hashes, span_hashes, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks")
STATISTICS = ", ".join(f"{c} long" for c in COUNTS)
_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_MARK = np.isin(_BYTES, list(b"!?~^\\{}[]"))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys their row has already had, and which it has more than once."""
    _, first, group, times = np.unique(mix(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                                       return_index=True, return_inverse=True, return_counts=True)
    late = np.ones(len(keys), bool)
    late[first] = False
    return late, times[group] > 1


def rule_counts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of each text."""
    rows = len(at) - 1

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[at])

    starts, ends, words = word_spans(data, at)
    solid = ~WORD_BREAK[data]
    chars = count(solid & ((data & 0xC0) != 0x80))

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate((at[:-1], breaks + 1))
    row_of_line = np.concatenate((np.arange(rows), np.searchsorted(at, breaks, "right") - 1))
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], at[1:][row_of_line])
    filled = np.concatenate(([0], np.cumsum(solid)))
    full = np.flatnonzero(filled[np.maximum(line_starts, line_ends)] > filled[line_starts])
    full = full[np.argsort(line_starts[full])]
    line_starts, line_ends, row_of_line = line_starts[full], line_ends[full], row_of_line[full]
    late, _ = _repeats(span_hashes(data, line_starts, line_ends), row_of_line)

    windows, window_rows = shingle_hashes(span_hashes(data, starts, ends), words, 3)
    owner = np.repeat(np.arange(rows), np.diff(window_rows))
    _, several = _repeats(windows, owner)
    place = (np.arange(len(windows)) - window_rows[owner] + words[owner])[several]
    covered = np.zeros(len(starts) + 2, bool)
    for j in range(3):
        covered[place + j] = True
    repeated = np.diff(np.concatenate(([0], np.cumsum(covered[:len(starts)])))[words])
    return [np.diff(words), chars, count(_SYMBOL[data]), np.bincount(row_of_line[late], minlength=rows), repeated,
            np.bincount(row_of_line, minlength=rows), count(_CAPITAL[data]), count(_MARK[data])]


def rule_statistics(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the counts of each whole text (all zero for null): words are runs free of ASCII white space.

    word_chars are the code points in words, n_dup_lines the lines with a word
    that equal an earlier line, and n_repeat_words the words inside windows of
    three words that the text has at least twice, the first one included.
    """
    return map_texts(df, text, STATISTICS, rule_counts, keep)


def failed_basics(least_words: int = 50, most_repeated: int = 50):
    """Whether a text has too few words or more than that percentage of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def _shares(counts: Sequence[np.ndarray]) -> np.ndarray:
    """One row of shares between 0 and 1 for each text."""
    words, chars, symbols, dup_lines, repeated, lines, capitals, marks = (np.asarray(c, float) for c in counts)
    chars, words, lines = np.maximum(chars, 1), np.maximum(words, 1), np.maximum(lines, 1)
    table = [symbols / chars, dup_lines / lines, repeated / words, capitals / chars, marks / chars]
    return np.minimum(1.0, np.stack(table, axis=1))


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays (trees, nodes): the statistic and value of each split, -1 in leaves, and path lengths.

    Node i has the children 2i + 1 and 2i + 2. Texts with a mean path length
    below ``threshold`` are anomalous.
    """
    statistic: np.ndarray
    value: np.ndarray
    length: np.ndarray
    threshold: float = 0.0

    def path_lengths(self, table: np.ndarray) -> np.ndarray:
        total, depth = np.zeros(len(table)), int(np.log2(self.statistic.shape[1] + 1))
        row = np.arange(len(table))
        for statistic, value, length in zip(self.statistic, self.value, self.length):
            node = np.zeros(len(table), np.int64)
            for _ in range(depth - 1):
                split = statistic[node]
                below = 2 * node + 1 + (table[row, split] >= value[node])
                node = np.where(split >= 0, below, node)
            total += length[node]
        return total / max(1, len(self.statistic))


def _expected_length(n: int) -> float:
    """Mean path length of a search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(table: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 3) -> IsolationForest:
    """Split random subsets at random values.

    The values are drawn on a square scale over the whole range of shares, so
    that a share which no good document has is cut off soon.
    """
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, rows)))) + 1
    nodes = 2 ** (depth + 1) - 1
    statistic, value, length = (np.full((trees, nodes), x) for x in (-1, 0.0, 0.0))
    for t in range(trees):
        own = table[random.choice(len(table), min(rows, len(table)), replace=False)] if len(table) else table
        held = {0: (own, np.zeros(table.shape[1]), np.ones(table.shape[1]), 0)}
        while held:
            node, (inside, low, high, level) = held.popitem()
            if level >= depth or len(inside) < 2:
                length[t, node] = level + _expected_length(len(inside))
                continue
            k = random.integers(table.shape[1])
            cut = (np.sqrt(low[k]) + random.random() * (np.sqrt(high[k]) - np.sqrt(low[k]))) ** 2
            statistic[t, node], value[t, node] = k, cut
            right, left_high, right_low = inside[:, k] >= cut, high.copy(), low.copy()
            left_high[k] = right_low[k] = cut
            held[2 * node + 1] = inside[~right], low, left_high, level + 1
            held[2 * node + 2] = inside[right], right_low, high, level + 1
    return IsolationForest(statistic, value, length)


def fit_rules(labelled: DataFrame, label: str = "quality", sample: int = 50_000, most_lost: float = 0.005,
              seed: int = 3) -> IsolationForest:
    """Grow a forest on good rows (label 1) of rule statistics and calibrate its threshold.

    The threshold is the path length that separates the labelled classes best,
    where losing the share ``most_lost`` of the good rows weighs as much as
    keeping a tenth of the others. About ``sample`` rows are used, those with
    the smallest hashes. Without rows of both classes no
    document is anomalous.
    """
    usable = labelled.where(F.col(label).isin(0, 1) & ~failed_basics())
    order = F.xxhash64(*[c for c in labelled.columns if c not in (*COUNTS, label)], *COUNTS, F.lit(seed))
    rows = hash_sample(usable, order, sample).select(*COUNTS, label).toPandas().sort_values([*COUNTS, label])
    good = rows[label].to_numpy() == 1
    table = _shares([rows[c].to_numpy() for c in COUNTS])
    forest = grow_forest(table[good], seed=seed)
    if good.all() or not good.any():
        return IsolationForest(forest.statistic, forest.value, forest.length, 0.0)
    lengths = forest.path_lengths(table)
    cuts = np.unique(np.concatenate(([0.0], lengths + 1e-9)))
    lost = np.searchsorted(np.sort(lengths[good]), cuts) / good.sum()
    caught = np.searchsorted(np.sort(lengths[~good]), cuts) / (~good).sum()
    best = np.argmax(caught - 0.1 * lost / most_lost)
    return IsolationForest(forest.statistic, forest.value, forest.length, float(cuts[best]))


def judge_documents(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add path_length, base_failed and kept to rows with the counts of rule_statistics."""
    shared = SharedModel(statistics.sparkSession, forest)
    rows = statistics.drop("path_length", "base_failed", "kept")
    schema = T.StructType([*rows.schema, T.StructField("path_length", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            table = _shares([batch.column(c).to_numpy() for c in COUNTS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.path_lengths(table))], schema.names)

    return (rows.mapInArrow(run, schema).withColumn("base_failed", failed_basics())
            .withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= forest.threshold)))
