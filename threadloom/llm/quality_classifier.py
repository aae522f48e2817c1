"""Text quality scores from a naive Bayes support vector machine.

Every word is reduced to its shape (letters by case, digits, other characters
as they are), and every text to the set of n-grams of one to three shapes,
with an indicator for each power of two up to 1/128 of the text that the
n-gram fills. Words that repeat the word before them and windows of three
words seen earlier in the text have shapes of their own. The shapes carry the
marks of noise in any language.

Each indicator is scaled by its log-count ratio between the classes, and a
linear model with squared hinge loss is fitted by dual coordinate descent. Both
use the texts that the fit is given; ``labelled_texts`` gives a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.models import SharedModel, hash_sample
from threadloom.llm.textbatch import map_texts, mix, shingle_hashes, span_hashes, text_slices, word_spans
from threadloom.session import materialize

BITS = 17
LEVELS = 8
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed indicators, the intercept, and the slope and offset that turn margins into chances."""
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def scores(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        margins = _row_sums(self.weights[features], at) / _norms(at) + self.intercept
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _norms(at: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1, np.diff(at)))


def _row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[at])


def text_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed indicators of each text, each once, and the texts' offsets in them."""
    starts, ends, rows = word_spans(data, at)
    words = span_hashes(data, starts, ends)
    shaped = _SHAPE[data]
    # A run of equal characters counts as one, or as two when it is longer.
    run = np.ones(len(data), bool)
    run[2:] = (shaped[2:] != shaped[1:-1]) | (shaped[2:] != shaped[:-2])
    run[np.minimum(np.concatenate((starts, starts + 1)), max(0, len(data) - 1))] = True
    kept = np.concatenate(([0], np.cumsum(run)))
    shapes = span_hashes(shaped[run], kept[starts], kept[ends])
    owner = np.repeat(np.arange(len(at) - 1), np.diff(rows))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    windows, window_rows = shingle_hashes(words, rows, 3)
    seen = np.zeros(len(words), bool)
    for i in range(len(at) - 1):
        own = windows[window_rows[i]:window_rows[i + 1]]
        first = np.unique(own, return_index=True)[1]
        late = np.ones(len(own), bool)
        late[first] = False
        seen[rows[i]:rows[i] + len(own)] = late
    shapes = mix(shapes + again.astype(np.uint64) * np.uint64(0x51ED2701) + seen.astype(np.uint64) * np.uint64(0xA3C59AC3))
    grams = []
    for size in (1, 2, 3):
        own, own_rows = shingle_hashes(shapes, rows, size)
        grams.append((mix(own + np.uint64(size)) >> np.uint64(64 - BITS + 3), own_rows))
    features, counts = [], [0]
    for i, n in enumerate(np.diff(rows)):
        own = np.concatenate([g[r[i]:r[i + 1]] for g, r in grams])
        values, times = np.unique(own, return_counts=True)
        level = np.minimum(LEVELS - 1, np.floor(np.log2(np.maximum(n, 1) / times) + 1e-9).clip(0).astype(np.int64))
        number = LEVELS - level
        last = np.cumsum(number)
        steps = np.arange(last[-1] if len(last) else 0) - np.repeat(last - number, number) + np.repeat(level, number)
        features.append(np.repeat(values.astype(np.int64), number) * LEVELS + steps)
        counts.append(len(steps))
    return (np.concatenate(features) if features else np.zeros(0, np.int64)), np.cumsum(counts)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                   text: str = "text", sample: int = 12_000, seed: int = 1) -> DataFrame:
    """The (text, label) rows of about ``sample`` labels of 0 or 1, those with the smallest hashes of their id.

    The sample is small enough to be sent to every task, so the texts of all
    other documents stay where they are.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label)
    chosen = hash_sample(usable, F.xxhash64(id_col, F.lit(seed)), sample)
    return materialize(docs.select(id_col, text).join(F.broadcast(chosen), id_col).select(text, label))


def _class_counts(labelled: DataFrame, text: str, label: str) -> np.ndarray:
    """How many texts of class 0 and of class 1 have each indicator; the last entry counts the texts."""
    size = 1 << BITS

    def run(batches: Iterable[pa.RecordBatch]):
        total = np.zeros((2, size + 1), np.int64)
        for rows, data, at in text_slices(batches, text):
            features, ends = text_features(data, at)
            marks = rows.column(label).to_numpy(zero_copy_only=False).astype(np.int64)
            total[:, :size] += np.bincount(np.repeat(marks, np.diff(ends)) * size + features,
                                           minlength=2 * size).reshape(2, size)
            total[:, size] += np.bincount(marks, minlength=2)
        mark, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(feature), pa.array(total[mark, feature])],
                                         ["mark", "feature", "n"])

    counts = (labelled.select(text, label).mapInArrow(run, "mark long, feature long, n long")
              .groupBy("mark", "feature").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros((2, size + 1), np.int64)
    total[counts["mark"], counts["feature"]] = counts["n"]
    return total


def _descend(rows: Sequence[np.ndarray], values: np.ndarray, marks: np.ndarray, cost: np.ndarray,
             rounds: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for squared hinge loss; the intercept is a constant feature."""
    weights, intercept = np.zeros(len(values)), 0.0
    scaled = [values[r] / np.sqrt(max(1, len(r))) for r in rows]
    diagonal = 0.5 / cost
    square = np.array([x @ x + 1 for x in scaled]) + diagonal
    alpha = np.zeros(len(rows))
    order, random = np.arange(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        random.shuffle(order)
        largest = 0.0
        for i in order:
            gradient = marks[i] * (weights[rows[i]] @ scaled[i] + intercept) - 1 + diagonal[i] * alpha[i]
            new = max(alpha[i] - gradient / square[i], 0.0)
            change = (new - alpha[i]) * marks[i]
            if change:
                alpha[i] = new
                weights[rows[i]] += change * scaled[i]
                intercept += change
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    return weights, intercept


def _calibrate(margins: np.ndarray, marks: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    good, bad = (marks > 0).sum(), (marks <= 0).sum()
    target = np.where(marks > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack((margins, np.ones(len(margins))))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", sample: int = 12_000,
                cost: float = 1.0, rounds: int = 30, seed: int = 1) -> QualityModel:
    """Fit the model on texts with a label of 0 or 1; rows with another label or none are left out.

    Log-count ratios come from all rows of ``labelled``, which may itself be a
    sample (see ``labelled_texts``). The hinge loss is fitted on at most
    ``sample`` rows, those with the smallest hashes of their text, with the
    classes weighted to count alike. Without rows of both classes the model
    gives every text the share of class 1 (0.5 when there is no row at all).
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(text, F.col(label).cast("long").alias(label))
    counts = _class_counts(labelled, text, label)
    size = 1 << BITS
    totals = counts[:, size]
    if not totals.all():
        share = (totals[1] + 1) / (totals.sum() + 2)
        return QualityModel(np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    ratio = np.log((counts[1, :size] + 1) / (totals[1] + 2)) - np.log((counts[0, :size] + 1) / (totals[0] + 2))

    chosen = labelled.orderBy(F.xxhash64(text, F.lit(seed)), text).limit(sample)
    rows = map_texts(chosen, text, "features binary", _packed_features, [label]).toArrow()
    marks = rows[label].to_numpy() * 2.0 - 1
    features = [np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()]
    weight = np.where(marks > 0, len(marks) / (2 * max(1, (marks > 0).sum())), len(marks) / (2 * max(1, (marks < 0).sum())))
    half = np.arange(len(marks)) % 3 == 0
    parts = [_descend([features[i] for i in np.flatnonzero(part)], ratio, marks[part], cost * weight[part], rounds, seed)
             for part in (~half, np.ones(len(marks), bool))]

    def margins(model, of):
        return np.array([model[0][features[i]] @ ratio[features[i]] / np.sqrt(max(1, len(features[i])))
                         for i in of]) + model[1]

    held = np.flatnonzero(half)
    slope, offset = _calibrate(margins(parts[0], held), marks[held])
    weights, intercept = parts[1]
    return QualityModel(weights * ratio, intercept, slope, offset)


def _packed_features(data: np.ndarray, at: np.ndarray):
    features, ends = text_features(data, at)
    return [[features[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]]


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", keep: Sequence[str] | None = None,
                  output: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each whole text is of class 1; a null text scores like an empty one."""
    shared = SharedModel(df.sparkSession, model)

    def compute(data: np.ndarray, at: np.ndarray):
        return [shared.value.scores(*text_features(data, at))]

    return map_texts(df, text, f"{output} double", compute, keep)
