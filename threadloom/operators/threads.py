"""Iterative graph jobs: comment depth in reply threads and connected groups of users.

Both run a fixed plan per step and cut the lineage with reliable checkpoints.
They stop as soon as a step changes nothing; the number of steps grows with the
logarithm of the thread depth or of the component size, not with the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import COMMENT_REF, POST_REF, post_id_of_link
from threadloom.operators.graphs import REPLY_EDGES_SQL
from threadloom.schemas import PERIOD
from threadloom.session import materialize


def _view(df: DataFrame, name: str) -> str:
    view = f"tl_{name}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    return view


def comment_thread_depth(raw_comments: DataFrame) -> DataFrame:
    """Depth of every comment under its post: 1 for a top-level reply, parent's depth + 1 below.

    Pointer jumping: each open comment holds a pointer to an ancestor and its
    distance; each step replaces the pointer by the ancestor's own pointer,
    doubling the distance covered. Comments that reach their post are settled
    and only looked up from then on. A chain that reaches a missing comment, a
    NULL parent or another prefix gives NULL, and so does a cycle, which is
    still open when the steps cover more comments than there are. Copies of a
    comment agree on their parent, except that a removed revision may have lost
    it; the parent and post are taken from the copies that still carry them.
    """
    spark = raw_comments.sparkSession
    nodes = materialize(raw_comments.groupBy("id").agg(F.max("parent_id").alias("parent_id"), F.max("link_id").alias("link_id")))
    parent = F.col("parent_id")
    settled = nodes.where(parent.startswith(POST_REF)).select("id", F.lit(1).cast("long").alias("dist"))
    open_rows = nodes.where(parent.startswith(COMMENT_REF)).select(
        "id", F.substring(parent, len(COMMENT_REF) + 1, 1 << 30).alias("ptr"), F.lit(1).cast("long").alias("dist"))
    covered, total = 1, nodes.count()
    while covered <= total and not open_rows.isEmpty():
        known = settled.select("id", F.lit(None).cast("string").alias("ptr"), "dist").unionByName(open_rows)
        ancestors = known.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"), F.col("dist").alias("more"))
        step = open_rows.join(ancestors, "ptr").select("id", F.col("next").alias("ptr"), (F.col("dist") + F.col("more")).alias("dist"))
        step = materialize(step.repartition("id"))  # a broadcast join would keep the partitions of all earlier steps
        settled = settled.unionByName(step.where("ptr IS NULL").select("id", "dist"))
        open_rows = step.where("ptr IS NOT NULL")
        covered *= 2
    return (nodes.join(settled, "id", "left")
            .select("id", post_id_of_link("link_id").alias("post_id"), F.col("dist").cast("int").alias("depth")))


COMMENT_THREAD_DEPTH_SQL = """
WITH RECURSIVE n AS (SELECT id, max(parent_id) AS parent_id, max(link_id) AS link_id
                     FROM raw_comments GROUP BY id),
walk(id, cur, steps) AS (
  SELECT id, parent_id, 1 FROM n
  UNION ALL
  SELECT w.id, p.parent_id, w.steps + 1
  FROM walk AS w JOIN n AS p ON starts_with(w.cur, 't1_') AND p.id = substring(w.cur, 4)
  WHERE w.steps < 10000)
SELECT n.id, replace(n.link_id, 't3_', '') AS post_id,
       CAST(max(CASE WHEN starts_with(w.cur, 't3_') THEN w.steps END) AS INTEGER) AS depth
FROM n JOIN walk AS w ON w.id = n.id
GROUP BY n.id, n.link_id
"""


def reply_components(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Groups of users linked by replies within a period, ignoring direction.

    Alternating large-star and small-star steps on the undirected edge set:
    each step links vertices to the smallest vertex in reach of their
    neighbourhood, and the edge set shrinks to stars around the smallest
    member of each group in O(log^2 n) steps. Returns (period, name,
    component, size), where ``component`` is the smallest name in the group;
    a user with only a self-loop is a group of one.
    """
    by = list(by)
    spark = edges.sparkSession
    keys = ", ".join(by)
    on = " AND ".join(f"e.{c} = m.{c}" for c in by)
    e_keys = ", ".join(f"e.{c}" for c in by)
    vertices = (edges.select(*by, F.col("src").alias("name"))
                .unionByName(edges.select(*by, F.col("dst").alias("name"))).distinct())
    current = materialize(edges.where(F.col("src") != F.col("dst"))
                          .select(*by, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                          .distinct())
    large_star = f"""
        WITH e AS (SELECT {keys}, a AS u, b AS v FROM {{edges}} UNION ALL SELECT {keys}, b, a FROM {{edges}}),
        m AS (SELECT {keys}, u, least(u, min(v)) AS mu FROM e GROUP BY {keys}, u)
        SELECT DISTINCT {e_keys}, e.v AS a, m.mu AS b
        FROM e JOIN m ON {on} AND e.u = m.u
        WHERE e.v > e.u AND e.v <> m.mu"""
    small_star = f"""
        WITH e AS (SELECT {keys}, b AS u, a AS v FROM {{edges}}),
        m AS (SELECT {keys}, u, least(u, min(v)) AS mu FROM e GROUP BY {keys}, u)
        SELECT DISTINCT * FROM (
          SELECT {e_keys}, least(e.v, m.mu) AS a, greatest(e.v, m.mu) AS b
          FROM e JOIN m ON {on} AND e.u = m.u WHERE e.v <> m.mu
          UNION ALL
          SELECT {keys}, mu AS a, u AS b FROM m WHERE u <> mu) AS t"""
    previous, signature = None, ()
    while signature != previous:
        previous = signature
        for sql in (large_star, small_star):
            view = _view(current, "cc")
            nxt = spark.sql(sql.format(edges=view))
            nxt = materialize(nxt.select(*by, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
            spark.catalog.dropTempView(view)
            current = nxt
        signature = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*by, "a", "b"))).first()
    labels = current.groupBy(*by, F.col("b").alias("name")).agg(F.min("a").alias("component"))
    named = (vertices.join(labels, [*by, "name"], "left")
             .select(*by, "name", F.coalesce("component", "name").alias("component")))
    named = materialize(named)
    sizes = named.groupBy(*by, "component").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, [*by, "component"]).select(*by, "name", "component", "size")


REPLY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT year, month, src, dst FROM ({REPLY_EDGES_SQL}) AS x),
v AS (SELECT DISTINCT year, month, src AS name FROM e UNION SELECT DISTINCT year, month, dst FROM e),
u AS (SELECT year, month, src AS a, dst AS b FROM e WHERE src <> dst
      UNION SELECT year, month, dst, src FROM e WHERE src <> dst),
r(year, month, name, label) AS (
  SELECT year, month, name, name FROM v
  UNION
  SELECT r.year, r.month, u.b, r.label FROM r JOIN u ON r.year = u.year AND r.month = u.month AND r.name = u.a),
c AS (SELECT year, month, name, min(label) AS component FROM r GROUP BY year, month, name)
SELECT year, month, name, component, count(*) OVER (PARTITION BY year, month, component) AS size FROM c
"""
