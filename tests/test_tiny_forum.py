"""End to end on a hand-worked forum: cleaning, edges, ranks, history, community graph and searches."""

from __future__ import annotations

import pytest

from threadloom.operators import clean, communities as cm, graphs, serving
from threadloom.schemas import RAW_COMMENTS, RAW_POSTS

POSTS = [  # (dump, author, community, id)
    ("RS_2015-01", "ann", "cats", "p1"), ("RS_2015-01", "bob", "dogs", "p2"), ("RS_2015-01", "ann", "cats", "p3"),
    ("RS_2015-01", "[deleted]", "dogs", "p4"), ("RS_2015-01", "eve", "Fish", "p5"), ("RS_2015-01", None, "cats", "p6"),
    ("RS_2015-02", "ann", "cats", "p7"), ("RS_2015-02", "cy", "dogs", "p8"),
    ("RS_2016-01", "dee", "dogs", "p9"), ("RS_2016-01", "bob", "dogs", "p10"),
]
COMMENTS = [  # (dump, author, community, link_id)
    ("RC_2015-01", "bob", "cats", "t3_p1"), ("RC_2015-01", "bob", "cats", "t3_p1"),
    ("RC_2015-01", "bob", "cats", "t3_p3"), ("RC_2015-01", "ann", "dogs", "t3_p2"),
    ("RC_2015-01", "ann", "cats", "t3_p1"), ("RC_2015-01", "cy", "dogs", "t3_p2"),
    ("RC_2015-01", "cy", "dogs", "t3_p4"), ("RC_2015-01", "bob", "Fish", "t3_p5"),
    ("RC_2015-01", "[deleted]", "cats", "t3_p1"), ("RC_2015-01", "dee", "birds", "t3_p0"),
    ("RC_2015-02", "cy", "cats", "t3_p7"), ("RC_2015-02", "ann", "dogs", "t3_p8"),
    ("RC_2015-02", "bob", "cats", "t3_p1"),
    ("RC_2016-01", "bob", "dogs", "t3_p9"), ("RC_2016-01", "dee", "dogs", "t3_p10"),
]


def _raw(spark, rows, schema, key):
    names = [f.name for f in schema.fields]
    full = []
    for i, (dump, author, community, ref) in enumerate(rows):
        rec = dict.fromkeys(names)
        rec.update(dump=dump, author=author, community=community)
        rec[key] = ref
        if key == "link_id":
            rec["id"] = f"c{i}"
        full.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def forum(spark):
    posts = clean.clean_posts(_raw(spark, POSTS, RAW_POSTS, "id"))
    comments = clean.clean_comments(_raw(spark, COMMENTS, RAW_COMMENTS, "link_id"))
    return posts, comments


def test_clean_rows(forum):
    posts, comments = forum
    assert posts.count() == 8 and comments.count() == 14
    assert clean.activity(posts, comments).count() == 22


def test_reply_edges(forum):
    edges = sorted(tuple(r) for r in graphs.reply_edges(*forum).collect())
    assert edges == sorted([
        (2015, 1, "ann", "ann"), (2015, 1, "ann", "bob"), (2015, 1, "bob", "ann"), (2015, 1, "bob", "ann"),
        (2015, 1, "bob", "eve"), (2015, 1, "cy", "bob"), (2015, 2, "ann", "cy"), (2015, 2, "cy", "ann"),
        (2016, 1, "bob", "dee"), (2016, 1, "dee", "bob")])


def test_profiles(forum):
    profiles = cm.user_profiles(cm.activity_counts(clean.activity(*forum)))
    got = {r["author"]: dict(r["profile"]) for r in profiles.where("year = 2015 AND month = 1").collect()}
    assert got == {"ann": {"cats": 3, "dogs": 1}, "bob": {"Fish": 1, "cats": 3, "dogs": 1},
                   "cy": {"dogs": 2}, "dee": {"birds": 1}, "eve": {"Fish": 1}}


def test_community_pairs(forum):
    act = clean.activity(*forum)
    monthly = {tuple(r) for r in cm.community_pairs(cm.activity_counts(act)).collect()}
    assert monthly == {(2015, 1, "Fish", "cats", 3, 1), (2015, 1, "Fish", "dogs", 1, 1),
                       (2015, 1, "cats", "dogs", 6, 2), (2015, 2, "cats", "dogs", 2, 2)}
    yearly = {tuple(r) for r in cm.community_pairs(cm.activity_counts(act, ["year"]), ["year"]).collect()}
    assert yearly == {(2015, "Fish", "cats", 4, 1), (2015, "Fish", "dogs", 1, 1), (2015, "cats", "dogs", 15, 3)}


def test_salted_pairs_equal_plain_pairs(forum):
    counts = cm.activity_counts(clean.activity(*forum))
    plain = sorted(tuple(r) for r in cm.community_pairs(counts).collect())
    salted = sorted(tuple(r) for r in cm.community_pairs(counts, group_size=1).collect())
    assert salted == plain


def test_community_search(spark, forum):
    graph = cm.community_graph(clean.activity(*forum), ["year"])
    reqs = ["2015:cats", "2015 Fish", "2015xdogs", "2015:fish", "2015:birds", "1999:cats", "cats", "1999:a;b"]
    requests = spark.createDataFrame(list(enumerate(reqs)), "request_id bigint, request string")
    rows = serving.similar_communities(graph, requests, years=[2015, 2016]).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    status = {reqs[i]: v[0]["status"] for i, v in by_request.items()}
    assert status == {"2015:cats": "ok", "2015 Fish": "ok", "2015xdogs": "ok", "2015:fish": "not_found",
                      "2015:birds": "not_found", "1999:cats": "bad_year", "cats": "bad_year",
                      "1999:a;b": "rejected"}

    def neighbours(text):
        return [r["neighbor"] for r in sorted(by_request[reqs.index(text)], key=lambda r: r["position"])]
    assert neighbours("2015:cats") == ["dogs", "Fish"]
    assert neighbours("2015 Fish") == ["cats", "dogs"]
    assert neighbours("2015xdogs") == ["cats", "Fish"]


def test_top_neighbors_tie_order(spark):
    graph = spark.createDataFrame(
        [(2015, "x", n, w, 1) for n, w in [("a", 5), ("b", 5), ("c", 9), ("d", 1)]],
        "year int, name string, neighbor string, weight bigint, shared_users bigint")
    got = [r["neighbor"] for r in cm.top_neighbors(graph, k=3).orderBy("position").collect()]
    assert got == ["c", "b", "a"]
    many = spark.createDataFrame([(2015, "x", f"n{i:02d}", i, 1) for i in range(35)],
                                 "year int, name string, neighbor string, weight bigint, shared_users bigint")
    assert cm.top_neighbors(many).count() == 30
