"""Thread depth and connected users on small made-up graphs, with long chains, cycles and gaps."""

from __future__ import annotations

from threadloom.operators import threads


def test_depth_of_long_threads_cycles_and_gaps(spark):
    rows = [("c0", "t3_p", "t3_p"), *((f"c{i}", f"t1_c{i - 1}", "t3_p") for i in range(1, 300))]
    rows += [("c7", None, None), ("c7", "t1_c6", "t3_p")]  # copies; one has lost its parent
    rows += [("x", "t1_y", "t3_p"), ("y", "t1_x", "t3_p"), ("below", "t1_x", "t3_p"), ("self", "t1_self", "t3_p")]
    rows += [("orphan", "t1_gone", "t3_p"), ("child", "t1_orphan", "t3_p"), ("null", None, "t3_p"), ("of_null", "t1_null", "t3_p"), ("odd", "t5_z", None)]
    found = threads.comment_thread_depth(spark.createDataFrame(rows, "id string, parent_id string, link_id string")).collect()
    depth = {r.id: r.depth for r in found}
    assert len(found) == len(depth) == 309
    assert [depth[f"c{i}"] for i in range(300)] == list(range(1, 301))
    assert {depth[x] for x in ("x", "y", "below", "self", "orphan", "child", "null", "of_null", "odd")} == {None}
    assert {r.post_id for r in found} == {"p", None}


def test_no_comments_have_no_depth(spark):
    assert threads.comment_thread_depth(spark.createDataFrame([], "id string, parent_id string, link_id string")).collect() == []


def test_a_long_chain_is_one_component(spark):
    chain = [(2015, 1, f"u{i:04}", f"u{(i * 7 + 7) % 1000:04}") for i in range(0, 600)]
    label = {x: x for e in chain for x in e[2:]}
    while any(label[a] != label[b] for *_, a, b in chain):
        for *_, a, b in chain:
            label[a] = label[b] = min(label[a], label[b])
    rows = [*chain, (2015, 2, "u0000", "v"), (2015, 2, "alone", "alone")]
    found = threads.reply_components(spark.createDataFrame(rows, "year int, month int, src string, dst string")).collect()
    assert {r.name: r.component for r in found if r.month == 1} == label
    assert {(r.name, r.component, r.size) for r in found if r.month == 2} == {("u0000", "u0000", 2), ("v", "u0000", 2), ("alone", "alone", 1)}
