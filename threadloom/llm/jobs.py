"""Runnable jobs over stored tables: each reads ``<name>.parquet`` tables of a folder and returns one row per document.

Jobs that learn from labels or languages leave out every fourth document, by a
checksum of its id, and mark those rows as ``held_out`` to measure accuracy on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import (bpe_transducer, language_mixture, near_duplicates, quality_classifier, quality_rules,
                            source_mixing, token_store, vector_search, web_archive)
from threadloom.session import materialize
from threadloom.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(id_col: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading language of each document, its score, and the whole mixture."""
    docs = read(spark, data_dir, "documents")
    model = language_mixture.fit_languages(docs.where(~held_out()))
    named = language_mixture.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture")


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each document; number of tokens and digests of ids and decoded text."""
    definition = word_vocabulary(vocabulary)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ids = bpe_transducer.encode_texts(docs, definition, keep=["doc_id"])
    decoded = bpe_transducer.decode_ids(ids, definition)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of the group stays."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_quality(quality_classifier.labelled_texts(docs, labels.where(~held_out())))
    scored = quality_classifier.score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return (source_mixing.mix_sources(read(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def stored_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as packed token files and read back each one's place, length and checksum."""
    docs = read(spark, data_dir, "documents")
    return token_store.read_documents(token_store.write_tokens(docs, word_vocabulary(vocabulary), end_id=end_id))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives and read their records back."""
    return web_archive.read_archives(web_archive.write_archives(read(spark, data_dir, "pages")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of each document and whether it is kept."""
    statistics = materialize(quality_rules.rule_statistics(read(spark, data_dir, "documents"), keep=["doc_id"]))
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    forest = quality_rules.fit_rules(statistics.join(labels, "doc_id"))
    return (quality_rules.judge_documents(statistics, forest)
            .select("doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept", "path_length"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, steps: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each vector whose id ``every`` divides.

    Components are rounded down to ``steps`` a unit, so scores are exact
    integers. Vectors without a component or with an infinite one are left out.
    """
    rows = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform("x", lambda x: F.floor(x * steps)).alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
