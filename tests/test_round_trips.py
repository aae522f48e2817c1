"""Round trips through files: JSON and bzip2 dumps, text edge lists, period rewrites and keyed upserts."""

from __future__ import annotations

import bz2
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, rows_of
from threadloom.operators import graphs, ingest
from threadloom.plans import  maintenance
from threadloom.schemas import RAW_COMMENTS
from threadloom.sources import dumps, edge_lists, sinks


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="threadloom-test-")


def test_text_edge_lists_round_trip(spark):
    edges = spark.createDataFrame([(2015, 1, "a", "b"), (2015, 1, "a", "b"), (2015, 2, "c", "c")],
                                  "year int, month int, src string, dst string")
    path = os.path.join(_scratch(), "edges")
    edge_lists.write_edge_lists(edges, path)
    lines = edge_lists.read_written_edge_lists(spark, path)
    assert_same_bag(rows_of(lines, ["year", "month", "value"]),
                    [(2015, 1, "a b"), (2015, 1, "a b"), (2015, 2, "c c")])
    folder = F.concat(F.lit("edges/"), F.col("year").cast("string"), F.lit("_"),
                      F.lpad(F.col("month").cast("string"), 2, "0"), F.lit("/part-00000"))
    delivered = lines.select(folder.alias("file"), "value")
    assert_same_bag(rows_of(graphs.parse_edge_lines(delivered), ["year", "month", "src", "dst"]),
                    rows_of(edges, ["year", "month", "src", "dst"]))


def test_edge_line_parsing_drops_lines_without_two_names(spark):
    lines = spark.createDataFrame(
        [("edges/2015_01/part-00000", v) for v in ["a b", "a\tb", "a b c", "a", "", " a b", "a  b ", "a a"]],
        "file string, value string")
    got = rows_of(graphs.parse_edge_lines(lines), ["src", "dst"])
    assert_same_bag(got, [("a", "b"), ("a", "b"), ("a", "b"), ("a", "b"), ("a", "a")])


def test_rewriting_periods_replaces_and_clears(spark):
    path = os.path.join(_scratch(), "table")
    schema = "year int, month int, v string"
    jan_feb = spark.createDataFrame([(2015, 1, "a"), (2015, 2, "b"), (2015, 2, "c")], schema)
    sinks.write_periods(jan_feb, path, ["year", "month"])
    sinks.write_periods(spark.createDataFrame([(2015, 2, "d")], schema), path, ["year", "month"],
                        periods=[(2015, 2)])
    assert_same_bag(rows_of(spark.read.parquet(path), ["year", "month", "v"]), [(2015, 1, "a"), (2015, 2, "d")])
    sinks.write_periods(spark.createDataFrame([], schema), path, ["year", "month"], periods=[(2015, 2)])
    sinks.write_periods(spark.createDataFrame([], schema), path, ["year", "month"], periods=[(2015, 2)])
    assert_same_bag(rows_of(spark.read.parquet(path), ["year", "month", "v"]), [(2015, 1, "a")])


def test_comment_versions_upsert_is_order_free_and_idempotent(spark):
    import datetime as dt
    names = [f.name for f in RAW_COMMENTS.fields]

    def rec(cid, author, retrieved_day):
        r = dict.fromkeys(names)
        r.update(id=cid, dump="RC_2015-01", author=author, body="x",
                 created_utc=dt.datetime(2015, 1, 3, 12), retrieved_on=dt.datetime(2015, 2, retrieved_day))
        return tuple(r[n] for n in names)
    first = spark.createDataFrame([rec("c1", "ann", 1), rec("c2", "bob", 1)], RAW_COMMENTS)
    later = spark.createDataFrame([rec("c1", "[deleted]", 5), rec("c3", "cy", 2)], RAW_COMMENTS)
    a, b = os.path.join(_scratch(), "v"), os.path.join(_scratch(), "v")
    for batch in (first, later, later):
        maintenance.merge_comment_versions(spark, batch, a)
    for batch in (later, first):
        maintenance.merge_comment_versions(spark, batch, b)
    got_a = rows_of(maintenance.read_comment_versions(spark, a), ["id", "author"])
    got_b = rows_of(maintenance.read_comment_versions(spark, b), ["id", "author"])
    assert_same_bag(got_a, [("c1", "[deleted]"), ("c2", "bob"), ("c3", "cy")])
    assert_same_bag(got_b, got_a)


def test_reading_dump_files_names_the_file(spark):
    folder = _scratch()
    with open(os.path.join(folder, "RC_2016-02"), "w") as f:
        f.write('{"author": "a"}\n')
    rows = dumps.read_dump_files(spark, os.path.join(folder, "RC_2016-02")).collect()
    assert [(r["file"], r["line"]) for r in rows] == [("RC_2016-02", '{"author": "a"}')]


def test_only_whole_objects_are_records(spark):
    """Made-up dump lines with text behind or instead of the object."""
    good = ['{"author":"a"}', ' {"author":"a","x":[1,{"y":"]"}]} ']
    bad = ['{"author":"a"}]', '{"author":"a"}] junk', '{"author":"a"},{"author":"b"}', '{"author":"a"} {}', '[{"author":"a"}]',
           '{"author":"a"', '"a"', "", "null", '{"author":"a"}],[0', '{"author":"a"},0']
    lines = spark.createDataFrame([("RS_2015-01", line) for line in good + bad], "file string, line string")
    found = {r.line: r.reason for r in ingest.parse_dump_lines(lines).collect()}
    assert found == dict.fromkeys(good) | dict.fromkeys(bad, "not_json")
