"""The languages of a text, as proportions inferred by expectation-maximisation.

A language is a distribution over the three-byte grams of its words. A word's
likelihood in a language is the product of its grams' probabilities, and a
text is a mixture: each of its words is drawn from one of its languages.
Expectation-maximisation estimates the mixture's proportions. At each step a
language pays a penalty of log(words) words (at least one), and one that
cannot pay leaves the mixture, which selects the set of languages by penalised
likelihood.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.models import SharedModel
from threadloom.llm.textbatch import map_texts, text_slices

BITS = 17
UNDETERMINED = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:0x80] = 0x20
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the grams by language, and the log of each language's share of the training texts."""
    languages: tuple[str, ...]
    grams: np.ndarray
    priors: np.ndarray


def _word_grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed grams of all words, the words' offsets in them, and the row of each word.

    Words are runs of letters, folded to lower case where ASCII or Latin-1; a
    gram may reach one blank over either end of its word.
    """
    rows = len(at) - 1
    text = np.full(len(data) + rows + 2, 0x20, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(at)) + 1
    folded = _FOLD[data]
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    text[place] = folded + capital.astype(np.uint8) * np.uint8(0x20)
    letter = text != 0x20
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    code = text[:-2].astype(np.uint32) << 16 | text[1:-1].astype(np.uint32) << 8 | text[2:]
    inside = letter[1:-1]  # the gram is centred on a letter
    grams = (code[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    owner = np.searchsorted(at[1:] + np.arange(1, rows + 1), starts, "left")
    return grams, bounds, owner


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the grams of every text by its language; rows without a language are left out.

    The driver receives at most 2**17 counts for each language.
    """
    size = 1 << BITS

    def run(batches: Iterable[pa.RecordBatch]):
        totals: dict[str, np.ndarray] = {}
        for rows, data, at in text_slices(batches, text):
            grams, bounds, owner = _word_grams(data, at)
            names = rows.column(lang).dictionary_encode()
            of_word = names.indices.to_numpy(zero_copy_only=False)[owner]
            of_gram = np.repeat(of_word, np.diff(bounds))
            texts = np.bincount(names.indices, minlength=len(names.dictionary))
            for k, name in enumerate(names.dictionary.to_pylist()):
                total = totals.setdefault(name, np.zeros(size + 1, np.int64))
                total[:size] += np.bincount(grams[of_gram == k], minlength=size)
                total[size] += texts[k]
        for name, total in totals.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram),
                                              pa.array(total[gram])], ["lang", "gram", "n"])

    counts = (labelled.select(text, lang).where(F.col(lang).isNotNull())
              .mapInArrow(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), size + 1))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["gram"]] = counts["n"]
    grams = table[:, :size] + 0.5
    texts = table[:, size:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(texts / max(1.0, texts.sum()))[:, 0])


def infer_mixture(model: LanguageModel, data: np.ndarray, at: np.ndarray,
                  steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Each row's proportions of the languages and its certainty of the leading one."""
    rows, kinds = len(at) - 1, len(model.languages)
    grams, bounds, owner = _word_grams(data, at)
    if not kinds or not len(grams):
        return np.zeros((rows, kinds)), np.zeros(rows)
    words = np.stack([np.add.reduceat(table[grams], bounds[:-1]) for table in model.grams]).astype(np.float64)

    def by_row(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(owner, x, rows) for x in values])

    whole = by_row(words) + model.priors[:, None]
    whole = np.exp(whole - whole.max(axis=0))
    certain = whole / whole.sum(axis=0)
    likelihood = np.exp(np.maximum(words - words.max(axis=0), -60))
    number = np.bincount(owner, minlength=rows)
    penalty = np.maximum(1.0, np.log(np.maximum(1, number)))
    shares = np.full((kinds, rows), 1 / kinds)
    for _ in range(steps):
        parts = likelihood * shares[:, owner]
        parts /= np.maximum(parts.sum(axis=0), 1e-300)
        found = np.maximum(by_row(parts) - penalty, 0)
        total = found.sum(axis=0)
        shares = np.where(total > 0, found / np.maximum(total, 1e-300), certain >= certain.max(axis=0))
        shares = shares / shares.sum(axis=0)
    shares[:, number == 0] = 0
    lead = shares.argmax(axis=0)
    alone = shares.max(axis=0) >= 1  # of one language: as certain as the whole text's likelihood is
    return shares.T, np.where(alone, certain[lead, np.arange(rows)], shares.max(axis=0)) * (number > 0)


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text",
                       keep: Sequence[str] | None = None) -> DataFrame:
    """Add lang_pred, score and the mixture (language to proportion) of each whole text.

    lang_pred is the language of the largest proportion and score that
    proportion, or the certainty of the language where there is only one. A
    text that is null or has no letter gets ``und``, 0 and an empty mixture,
    as does every text under a model without languages.
    """
    shared = SharedModel(df.sparkSession, model)
    kind = pa.map_(pa.string(), pa.float64())

    def compute(data: np.ndarray, at: np.ndarray):
        shares, scores = infer_mixture(shared.value, data, at)
        names = shared.value.languages
        found = scores > 0
        lead = shares.argmax(axis=1) if names else np.zeros(len(scores), int)
        mixtures = [[(names[k], float(row[k])) for k in np.flatnonzero(row)] for row in shares]
        return ([names[k] if ok else UNDETERMINED for k, ok in zip(lead, found)], scores, pa.array(mixtures, kind))

    columns = "lang_pred string, score double, mixture map<string,double>"
    flag = "_has_letter"
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in ("lang_pred", "score", "mixture")]
    marked = df.withColumn(flag, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    named = map_texts(marked, text, columns, compute, [*kept, flag])
    return named.select(*kept, F.when(F.col(flag), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col(flag), F.col("score")).otherwise(0.0).alias("score"),
                        F.when(F.col(flag), F.col("mixture")).otherwise(F.create_map().cast("map<string,double>"))
                        .alias("mixture"))
