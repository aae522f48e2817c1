"""From raw documents to token ids: quality, language, near-duplicates, source mix, encoding.

``run(spark, data_dir)`` applies the stages to the ``documents`` table. Each
stage reads what the one before it wrote to shared storage, so a lost executor
costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import (bpe_transducer, jobs, language_mixture, near_duplicates, quality_classifier,
                            source_mixing)
from threadloom.session import materialize, scratch_path

LEAST_QUALITY = 0.5
LEAST_LANGUAGE_CERTAINTY = 0.4


def with_ids(docs: DataFrame) -> DataFrame:
    """Add ``_id``: the document's id, or a temporary one of its own where it has none."""
    if docs.where(F.col("doc_id").isNull()).isEmpty():
        return docs.withColumn("_id", F.col("doc_id"))
    temporary = F.xxhash64(F.lit("without id"), F.monotonically_increasing_id())
    return materialize(docs.withColumn("_id", F.coalesce("doc_id", temporary)))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds more likely good than bad."""
    labels = jobs.read(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_quality(quality_classifier.labelled_texts(docs, labels))
    scored = quality_classifier.score_quality(docs, model, output="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that fits them, or in a mixture of several known ones."""
    named = language_mixture.identify_languages(docs, language_mixture.fit_languages(docs))
    found = (F.col("lang_pred") != language_mixture.UNDETERMINED) & (
        (F.size("mixture") > 1) | (F.col("score") >= LEAST_LANGUAGE_CERTAINTY))
    return named.where(found).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    named = with_ids(docs)
    kept = near_duplicates.near_duplicates(named, "_id").where("kept").select("_id")
    return named.join(kept, "_id", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; those of a wanted source may repeat."""
    return source_mixing.mixed_documents(with_ids(docs), "_id").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    definition = jobs.word_vocabulary()
    ids = bpe_transducer.encode_texts(docs, definition, keep=["doc_id", "lang", "source"])
    return bpe_transducer.decode_ids(ids, definition)


STAGES = [("quality classifier", good_quality), ("language identification", known_language),
          ("near-duplicates", without_near_duplicates), ("source mix", mixed_sources), ("encoding", encoded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"stage-{number}")
        result = stage(spark, docs, data_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
