"""Structure of the community similarity graph: triangles and clusters."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.communities import COMMUNITY_GRAPH_YEARLY_SQL
from threadloom.operators.recommend import dense_ids
from threadloom.session import materialize, staging_folder

# Size of the bitmaps that Spark's bitmap functions make.
BITMAP_BYTES = 4096
# Neighbour bitmaps in one block; a task compares two blocks.
BLOCK_BYTES = 64 << 20
# So many blocks of a period at least, for enough tasks.
LEAST_BLOCKS = 4


def shared_neighbors(rows: pa.Table) -> pa.Table:
    """For each vertex u of two blocks, the neighbours shared with its neighbours, as far as these edges run between the blocks.

    ``rows`` holds each vertex's neighbours as bitmaps (u, bucket, bits), and
    the numbers ``low`` and ``high`` of the blocks; ``block`` is the vertex's own.
    """
    vertices, at = np.unique(rows["u"].to_numpy(), return_inverse=True)
    buckets, slot = np.unique(rows["bucket"].to_numpy(), return_inverse=True)
    near = np.zeros((len(vertices), len(buckets), BITMAP_BYTES), np.uint8)
    for i, k, bits in zip(at, slot, rows["bits"]):
        near[i, k] = np.frombuffer(bits.as_buffer(), np.uint8)
    near = near.reshape(len(vertices), -1)
    words = near.view(np.uint64)
    words = np.ascontiguousarray(words[:, words.any(axis=0)])
    block = np.zeros(len(vertices), np.int64)
    block[at] = rows["block"].to_numpy()
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    others = np.flatnonzero(block == high)
    bucket, bit = np.divmod(vertices[others] - 1, 8 * BITMAP_BYTES)
    slot = np.searchsorted(buckets, bucket + 1)
    known = slot < len(buckets)
    known[known] = buckets[slot[known]] == bucket[known] + 1
    others, byte, bit = others[known], (slot * BITMAP_BYTES + bit // 8)[known], (bit % 8)[known].astype(np.uint8)
    shared = np.zeros(len(vertices), np.int64)
    for i in np.flatnonzero(block == low):
        ends = others[(near[i, byte] >> bit & 1).astype(bool)]
        counts = np.bitwise_count(words[ends] & words[i]).sum(axis=1, dtype=np.int64)
        shared[i] += counts.sum()
        if low < high:
            shared[ends] += counts
    return pa.table({"u": vertices, "shared": shared})


def community_triangles(graph: DataFrame, by: Sequence[str] = ("year",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per (period, name): its degree and the triangles it closes, edges taken undirected.

    Most communities of a large forum are neighbours, so there are far more
    triangles than edges. They are never listed: each community's neighbours
    become a bitmap, and the two ends of an edge close as many triangles as
    their bitmaps share bits. Bitmaps meet in blocks of ``block_bytes``.
    """
    by, spark = list(by), graph.sparkSession
    with staging_folder(spark, "triangles") as path:
        graph.where(F.col("name") < F.col("neighbor")).select(*by, "name", "neighbor").write.parquet(f"{path}/edges")
        edges = spark.read.schema(graph.select(*by, "name", "neighbor").schema).parquet(f"{path}/edges")
        ends = edges.select(F.explode(F.array("name", "neighbor")).alias("name"))
        dense_ids(ends, "name", "u").select("name", (F.col("u") + 1).cast("long").alias("u")).write.parquet(f"{path}/numbers")
        numbers = spark.read.schema("name string, u long").parquet(f"{path}/numbers")
        row_bytes = BITMAP_BYTES * math.ceil(numbers.count() / (8 * BITMAP_BYTES))
        blocks = max(LEAST_BLOCKS, math.ceil(numbers.count() * row_bytes / block_bytes))
        pairs = edges.join(numbers, "name").join(numbers.select(F.col("name").alias("neighbor"), F.col("u").alias("v")), "neighbor")
        both = pairs.select(*by, F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        rows = materialize(both.groupBy(*by, "u", F.bitmap_bucket_number("v").alias("bucket"))
                           .agg(F.bitmap_construct_agg(F.bitmap_bit_position("v")).alias("bits"))
                           .withColumn("block", F.pmod("u", F.lit(blocks))))
        tasks = rows.select(*by).distinct().count() * blocks * (blocks + 1) // 2
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        met = rows.withColumn("other", other).select(
            *by, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "u", "bucket", "bits")

        def count(key: tuple, rows: pa.Table) -> pa.Table:
            found = shared_neighbors(rows)
            return pa.table({c: pa.repeat(k, len(found)) for c, k in zip(by, key)} | {c: found[c] for c in found.column_names})

        kinds = ", ".join(f"{c} {kind}" for c, kind in graph.select(*by).dtypes)
        shared = (met.repartition(max(1, tasks), *by, "low", "high").groupBy(*by, "low", "high")
                  .applyInArrow(count, f"{kinds}, u long, shared long").groupBy(*by, "u").agg(F.sum("shared").alias("shared")))
        degrees = rows.groupBy(*by, "u").agg(F.sum(F.bitmap_count("bits")).alias("degree"))
        return materialize(degrees.join(shared, [*by, "u"]).join(numbers, "u").select(
            *by, "name", "degree", F.expr("shared div 2").alias("triangles")))


COMMUNITY_TRIANGLES_SQL = f"""
WITH g AS ({COMMUNITY_GRAPH_YEARLY_SQL}),
e AS (SELECT year, name AS u, neighbor AS v FROM g WHERE name < neighbor),
t AS (SELECT e1.year, e1.u AS a, e1.v AS b, e2.v AS c
      FROM e AS e1 JOIN e AS e2 ON e1.year = e2.year AND e1.v = e2.u
      JOIN e AS e3 ON e3.year = e1.year AND e3.u = e1.u AND e3.v = e2.v),
corners AS (SELECT year, a AS name FROM t UNION ALL SELECT year, b FROM t UNION ALL SELECT year, c FROM t),
d AS (SELECT year, name, CAST(count(*) AS BIGINT) AS degree FROM g GROUP BY year, name),
k AS (SELECT year, name, count(*) AS triangles FROM corners GROUP BY year, name)
SELECT d.year, d.name, d.degree, CAST(coalesce(k.triangles, 0) AS BIGINT) AS triangles
FROM d LEFT JOIN k ON d.year = k.year AND d.name = k.name
"""


def _moved(spark, edges: str, places: str, by: list[str], upward: bool, half: int) -> DataFrame:
    """One round of moves: every second vertex may join the neighbouring cluster that gains the most modularity.

    In one round all moves go to smaller labels, in the next to greater ones,
    so two vertices can never swap their clusters.
    """
    keys = ", ".join(by)
    same = {pair: " AND ".join(f"{pair[0]}.{c} = {pair[1]}.{c}" for c in by) for pair in ("ep", "lp", "lk", "lm")}
    side = ">" if upward else "<"
    return spark.sql(f"""
        WITH k AS (SELECT {keys}, cluster, sum(degree) AS total FROM {places} GROUP BY {keys}, cluster),
        m AS (SELECT {keys}, sum(degree) AS total FROM {places} GROUP BY {keys}),
        l AS (SELECT {keys}, vertex, cluster, sum(weight) AS weight FROM (
                SELECT {", ".join(f"e.{c}" for c in by)}, e.a AS vertex, p.cluster, e.weight
                FROM {edges} AS e JOIN {places} AS p ON {same["ep"]} AND e.b = p.vertex WHERE e.a <> e.b
                UNION ALL SELECT {keys}, vertex, cluster, 0.0 FROM {places}) AS t GROUP BY {keys}, vertex, cluster),
        g AS (SELECT {", ".join(f"l.{c}" for c in by)}, l.vertex, p.degree, p.cluster AS own, l.cluster,
                     l.weight - p.degree * (k.total - IF(l.cluster = p.cluster, p.degree, 0)) / m.total AS gain
              FROM l JOIN {places} AS p ON {same["lp"]} AND l.vertex = p.vertex
              JOIN k ON {same["lk"]} AND l.cluster = k.cluster JOIN m ON {same["lm"]}
              WHERE l.cluster = p.cluster OR (l.cluster {side} p.cluster AND pmod(xxhash64(l.vertex), 2) = {half}))
        SELECT {keys}, vertex, first(degree) AS degree, first(own) AS own,
               min(struct(-round(gain, 6) AS loss, cluster <> own AS leaves, cluster)).cluster AS cluster
        FROM g GROUP BY {keys}, vertex""")


def _modularity(edges: DataFrame, places: DataFrame, by: list[str]) -> float:
    """Modularity of the clusters, summed over the periods."""
    of = places.select(*by, "vertex", "cluster")
    inside = (edges.join(of.withColumnsRenamed({"vertex": "a", "cluster": "x"}), [*by, "a"])
              .join(of.withColumnsRenamed({"vertex": "b", "cluster": "y"}), [*by, "b"])
              .groupBy(*by).agg(F.sum(F.when(F.col("x") == F.col("y"), F.col("weight")).otherwise(0.0)).alias("inside")))
    totals = places.groupBy(*by, "cluster").agg(F.sum("degree").alias("k")).groupBy(*by).agg(
        F.sum("k").alias("all"), F.sum(F.col("k") * F.col("k")).alias("squares"))
    share = F.col("inside") / F.col("all") - F.col("squares") / (F.col("all") * F.col("all"))
    return inside.join(totals, by).agg(F.sum(share)).first()[0] or 0.0


def community_clusters(graph: DataFrame, by: Sequence[str] = ("year",), rounds: int = 8, levels: int = 6) -> DataFrame:
    """Clusters of similar communities: groups with more weight among them than their totals let expect.

    Communities move between clusters as long as that raises the modularity;
    then every cluster becomes one vertex and the moves go on, until a level
    brings nothing more. Returns (period, name, cluster, size), where
    ``cluster`` is the name of a community of the level's vertices and
    ``size`` the number of communities in the cluster.
    """
    by = list(by)
    spark = graph.sparkSession
    edges = materialize(graph.select(*by, F.col("name").alias("a"), F.col("neighbor").alias("b"), F.col("weight").cast("double").alias("weight")))
    members = edges.select(*by, F.col("a").alias("name"), F.col("a").alias("cluster")).distinct()
    best, tag = None, uuid.uuid4().hex[:10]
    for _ in range(levels):
        places = materialize(edges.groupBy(*by, F.col("a").alias("vertex")).agg(F.sum("weight").alias("degree")).withColumn("cluster", F.col("vertex")))
        best = _modularity(edges, places, by) if best is None else best
        edges.createOrReplaceTempView(f"tl_edges_{tag}")
        quiet = 0
        for i in range(2 * rounds):
            places.createOrReplaceTempView(f"tl_places_{tag}")
            moved = materialize(_moved(spark, f"tl_edges_{tag}", f"tl_places_{tag}", by, i % 2 == 1, i // 2 % 2))
            quiet = quiet + 1 if moved.where("cluster <> own").isEmpty() else 0
            places = moved.drop("own")
            if quiet == 4:  # both halves of the vertices, in both directions
                break
        reached = _modularity(edges, places, by)
        if reached <= best + 1e-9:
            break
        best, of = reached, places.select(*by, "vertex", "cluster")
        members = materialize(members.withColumnRenamed("cluster", "vertex").join(of, [*by, "vertex"]).select(*by, "name", "cluster"))
        edges = materialize(edges.join(of.withColumnsRenamed({"vertex": "a", "cluster": "x"}), [*by, "a"])
                            .join(of.withColumnsRenamed({"vertex": "b", "cluster": "y"}), [*by, "b"])
                            .groupBy(*by, F.col("x").alias("a"), F.col("y").alias("b")).agg(F.sum("weight").alias("weight")))
    for view in ("edges", "places"):
        spark.catalog.dropTempView(f"tl_{view}_{tag}")
    sizes = members.groupBy(*by, "cluster").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, [*by, "cluster"]).select(*by, "name", "cluster", "size")
