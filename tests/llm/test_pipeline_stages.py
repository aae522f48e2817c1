"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from threadloom.llm import web_archive


def test_even_mixtures_of_known_languages_stay(spark):
    """Made-up languages that differ in their syllables."""
    rng = random.Random(1)
    syllables = {"aa": ["ka", "mo", "ri", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éo", "çan", "eux", "oi"]}

    def words(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(i, words(lang, 40), lang) for i in range(60) for lang in [list(syllables)[i % 3]]]
    rows.append((100, " ".join(words(lang, 200) for lang in syllables), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(60), 100}


def test_documents_without_an_id_stay(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(128)) for _ in range(10)]
    rows = [(None if i < 3 else i, t, "web") for i, t in enumerate(texts)] + [(None, texts[0], "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    single = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == sorted(texts)
    assert sorted(r.text for r in corpus_pipeline.mixed_sources(spark, single, "").collect()) == sorted(texts)


def test_dictionary_learns_from_all_of_a_long_page(spark):
    phrase = "<footer class='shared'>the same closing words on every page</footer>"
    page = F.concat(F.repeat(F.lit("x"), 64_000), F.repeat(F.concat(F.lit(phrase), F.sha2(F.col("id").cast("string"), 256)), 600))
    assert b"footer class=" in web_archive.build_dictionary(spark.range(60).select(page.alias("html")))
