"""Models reach tasks that do not have the package, and samples stay small however many tasks there are."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

import threadloom
from threadloom.llm.bpe_transducer import frequent_words
from threadloom.llm.jobs import word_vocabulary
from threadloom.llm.models import hash_sample

# The package is found by the driver alone: tasks start in another folder, without this path.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from threadloom.llm import language_mixture, quality_classifier, quality_rules, transcripts
from threadloom.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(i, "some words " * (i + 30), "xx", i % 2) for i in range(20)], "doc_id long, text string, lang string, quality int")
assert language_mixture.identify_languages(docs, language_mixture.fit_languages(docs)).count() == 20
assert quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs)).where("score >= 0").count() == 20
counts = quality_rules.rule_statistics(docs)
assert quality_rules.judge_documents(counts, quality_rules.fit_rules(counts)).where("path_length >= 0").count() == 20
chats = spark.createDataFrame([("User: hi", [("user", "hi")])], "text string, turns array<struct<role: string, text: string>>")
assert transcripts.parse_transcripts(chats, transcripts.fit_roles(chats)).first().turns[0].role == "user"
try:
    spark.range(1).mapInArrow(lambda batches: (__import__("threadloom") and b for b in batches), "id long").collect()
except Exception as error:
    assert "No module named 'threadloom'" in str(error)
else:
    raise AssertionError("the tasks have the package")
print("all reached")
"""


def test_models_travel_without_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(threadloom.__file__))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)},
                          capture_output=True, text=True, timeout=300)
    assert "all reached" in done.stdout, done.stderr[-3000:]


def test_sample_size_does_not_depend_on_tasks(spark):
    for tasks in (2, 200):
        rows = hash_sample(spark.range(0, 50_000, 1, tasks), F.xxhash64("id"), 1000)
        assert 850 < rows.count() < 1150
    assert hash_sample(spark.range(10), F.xxhash64("id"), 10).count() == 10


def test_frequent_words_fit_the_limit(spark):
    texts = spark.createDataFrame([(" ".join([f"w{chr(97 + i)}"] * 4 ** i),) for i in range(6)] + [("x y z",)], "text string")
    assert sorted(frequent_words(texts, "text", word_vocabulary(), 4)) == ["wc", "wd", "we", "wf"]
    assert len(frequent_words(texts, "text", word_vocabulary(), 7)) == 5  # four words stand once; they do not fit
