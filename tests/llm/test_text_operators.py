"""Near-duplicates, rules, classifiers and language mixtures on small made-up texts, against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadloom.llm import language_mixture, near_duplicates, quality_classifier, quality_rules, textbatch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, extra=""):
    """Rows (doc_id, text) and, where asked for, a column of another use that has an output's name."""
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumn(extra, F.lit("taken")) if extra else df


def made_up_texts(seed=1):
    """Invented words: exact copies, near copies with one changed word, short, blank, null and very long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", "one two three four five", "x" * 5000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)))
    return texts


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates_equal_brute_force(spark, block):
    texts = made_up_texts()
    sets = [shingle_set(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = near_duplicates.near_duplicates(documents(spark, texts, "kept"),
                                            settings=near_duplicates.NearDuplicateSettings(block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)]
    found = near_duplicates.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 1 if i < 100 else 100 for i in {x for pair in links for x in pair}}


def test_least_matches_follow_the_posterior():
    """A pair at the threshold is dropped with no more than about the stated chance."""
    settings = near_duplicates.NearDuplicateSettings(miss=1e-3)
    draws = np.random.default_rng(3).random((20_000, settings.bands * settings.rows)) < settings.percent / 100
    dropped = np.zeros(len(draws), bool)
    for n, least in settings.least_matches():
        dropped |= draws[:, :n].sum(axis=1) < least
    assert dropped.mean() < 0.01


def test_rule_counts_equal_brute_force(spark):
    texts = made_up_texts(2) + ["a b c\na b c\n\n \na b c", "# $ | <x> 5%\nx", "a b a b a b a b", "\n\nword\nword"]
    got = {r.doc_id: r for r in quality_rules.rule_statistics(documents(spark, texts, "n_words")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in quality_rules.COUNTS[:5]) == want, text


def noisy_or_clean(n, seed):
    """Made-up texts with a label: plain words are good (1); words with symbols, shouting and repetition are bad (0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeioustnr", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        kind = i % 6
        if kind == 0:
            words = [w + "***" for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(kind > 1)))
    return rows


def test_forest_rejects_noise_and_keeps_clean_texts(spark):
    rows = spark.createDataFrame(noisy_or_clean(600, 1), "doc_id long, text string, quality int")
    forest = quality_rules.fit_rules(quality_rules.rule_statistics(rows))
    fresh = spark.createDataFrame(noisy_or_clean(300, 2), "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(quality_rules.rule_statistics(fresh), forest).toPandas()
    assert judged.kept[judged.quality == 1].mean() > 0.97
    assert judged.kept[judged.quality == 0].mean() < 0.03
    only = quality_rules.fit_rules(quality_rules.rule_statistics(rows.where("quality = 1")))
    assert quality_rules.judge_documents(quality_rules.rule_statistics(fresh), only).where("NOT kept AND NOT base_failed").isEmpty()


def test_quality_scores_on_held_out_texts(spark):
    labelled = spark.createDataFrame([*noisy_or_clean(600, 3), (900, None, 1), (901, "", None), (902, "x", 7)],
                                     "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality(labelled)
    fresh = noisy_or_clean(300, 4) + [(1000, None, 1), (1001, "", 1), (1002, "a " * 100_000, 0)]
    scored = quality_classifier.score_quality(
        spark.createDataFrame(fresh, "doc_id long, text string, quality int").withColumn("score", F.lit("old")), model).toPandas()
    assert scored.score.between(0, 1).all() and len(scored) == len(fresh)
    first = scored[scored.doc_id < 300]
    assert ((first.score >= 0.7) == (first.quality == 1)).mean() > 0.97
    empty = scored.set_index("doc_id").score
    assert empty[1000] == empty[1001]


def test_quality_without_both_classes(spark):
    one = spark.createDataFrame([(1, "a b", 1), (2, "c", 1)], "doc_id long, text string, quality int")
    for rows in (one, one.limit(0)):
        model = quality_classifier.fit_quality(rows)
        score = quality_classifier.score_quality(one, model).first().score
        assert score == pytest.approx(0.75 if rows is one else 0.5)


def language_texts(seed, n):
    """Made-up languages that differ in their syllables."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "mo", "ri", "tu", "ke"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éo", "çan", "eux", "oi"]}

    def words(lang, k):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(k))

    return words, [(i, words(lang, rng.randint(1, 80)), lang) for i in range(n) for lang in [rng.choice(list(syllables))]]


def test_languages_and_their_proportions(spark):
    words, rows = language_texts(1, 300)
    model = language_mixture.fit_languages(
        spark.createDataFrame([*rows, (999, None, "aa"), (998, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    _, fresh = language_texts(2, 200)
    odd = [(1000, None, None), (1001, "", None), (1002, "12 -- ...!", None), (1003, words("aa", 300) + " " + words("bb", 100), None)]
    frame = spark.createDataFrame(fresh + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = {r.doc_id: r for r in language_mixture.identify_languages(frame, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in fresh]) > 0.98
    for i in (1000, 1001, 1002):
        assert (found[i].lang_pred, found[i].score, found[i].mixture) == ("und", 0.0, {})
    assert set(found[1003].mixture) == {"aa", "bb"}
    assert found[1003].mixture["aa"] == pytest.approx(0.75, abs=0.05)


def test_languages_without_training_rows(spark):
    frame = spark.createDataFrame([(1, "word", "aa")], "doc_id long, text string, lang string")
    model = language_mixture.fit_languages(frame.limit(0))
    assert language_mixture.identify_languages(frame, model).first().lang_pred == "und"


def test_span_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(b"one two one  two\none", np.uint8)
    starts, ends, rows = textbatch.word_spans(data, np.array([0, 7, 20]))
    hashes = textbatch.span_hashes(data, starts, ends)
    assert rows.tolist() == [0, 2, 5]
    assert hashes[0] == hashes[2] == hashes[4] != hashes[1] == hashes[3]
