"""Jobs that take records as they arrive: months merged one by one, and streams that stop, receive files and go on.

All comments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from threadloom.plans import maintenance
from threadloom.schemas import RAW_COMMENTS
from threadloom.session import checkpoint_root
from threadloom.streaming import jobs as streams


def comment(cid, dump, retrieved, author="ann", day=3):
    values = dict.fromkeys(f.name for f in RAW_COMMENTS.fields)
    values.update(id=cid, dump=dump, author=author, community="c", community_id="t5_c", link_id="t3_p", parent_id="t3_p", body="x",
                  created_utc=dt.datetime(2015, 1, day, 12), retrieved_on=dt.datetime(2015, 6, retrieved))
    return tuple(values.values())


def test_months_are_merged_one_by_one(spark):
    raw = spark.createDataFrame([comment("a", "RC_2015-01", 1), comment("a", "RC_2015-02", 9, "late"), comment("b", "RC_2015-02", 2),
                                 comment("a", "RC_2015-03", 5), comment("c", "unnamed", 1), comment("b", None, 3, "newest")], RAW_COMMENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="threadloom-test-"), "versions")

    def stored():
        return sorted((r.id, r.author, r.dump) for r in maintenance.read_comment_versions(spark, path).collect())

    assert stored() == []
    maintenance.merge_monthly_dumps(raw, path, months=[(2015, 1), (2016, 1)])
    assert stored() == [("a", "ann", "RC_2015-01")]
    for _ in range(2):
        maintenance.merge_monthly_dumps(raw, path)
        assert stored() == [("a", "late", "RC_2015-02"), ("b", "newest", None), ("c", "ann", "unnamed")]


def test_streams_take_up_files_that_arrive_between_runs(spark):
    root = tempfile.mkdtemp(prefix="threadloom-test-")
    landing = os.path.join(root, "landing")
    deliveries = [[comment("a", "RC_2015-01", 1), comment("b", "RC_2015-01", 1, day=4)],
                  [comment("c", "RC_2015-01", 2), comment("d", "RC_2015-02", 2, "bob"), comment("a", "RC_2015-01", 1)]]
    want = [({(1, "ann", 2)}, {(3, 1, 1), (4, 1, 1)}, 2), ({(1, "ann", 4), (2, "bob", 1)}, {(3, 4, 2), (4, 1, 1)}, 4)]
    for rows, (monthly, daily, firsts) in zip(deliveries, want):
        spark.createDataFrame(rows, RAW_COMMENTS).coalesce(1).write.mode("append").parquet(landing)
        for size in (1, 1000):  # the second run finds nothing new
            counts = streams.stream_activity_counts(spark, landing, os.path.join(root, "counts"), size).collect()
            assert {(r.month, r.author, r.n) for r in counts} == monthly and len(counts) == len(monthly)
            days = streams.stream_daily_community_activity(spark, landing, os.path.join(root, "days"), size).collect()
            assert {(r.day.day, r.comments, r.commenters) for r in days} == daily
            assert streams.stream_dedup_comments(spark, landing, os.path.join(root, "dedup"), size).count() == firsts


def test_merged_versions_are_kept_in_the_table_alone(spark):
    """Merging saves the months that it rewrites, but leaves no copy of them behind."""
    raw = spark.createDataFrame([comment("a", "RC_2015-01", 1), comment("a", "RC_2015-02", 9, "late"), comment("b", "RC_2015-02", 2)], RAW_COMMENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="threadloom-test-"), "versions")

    def checkpoints() -> set[str]:
        root = checkpoint_root(spark).removeprefix("file:")
        return {name for name in os.listdir(root) if name.startswith("rdd-")}

    before = checkpoints()
    maintenance.merge_monthly_dumps(raw, path)
    assert checkpoints() <= before
    assert {(r.id, r.author) for r in maintenance.read_comment_versions(spark, path).collect()} == {("a", "late"), ("b", "ann")}
