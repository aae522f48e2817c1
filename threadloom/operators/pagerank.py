"""Influence ranking on the reply graph, every period at once.

The ranking follows fixed rules that differ from textbook PageRank:

* round 0 gives rank 1.0 to every distinct source of the period;
* each round a ranked vertex sends rank / out-degree along each of its edge
  rows (parallel edges and self-loops count in the out-degree);
* the next ranks hold only vertices that received a contribution, with
  rank = 0.15 + 0.85 * sum received, so a vertex nobody links to vanishes and
  rank reaching a vertex without out-edges is not passed on;
* no normalisation, no convergence test, a fixed number of rounds.

Plan shape. Parallel edges are folded into one weighted link (share ``p`` of
the source's edges). Links are hash-partitioned by (period, src) and written
to a reliable checkpoint once; the ranks that come out of each round's
aggregation are hash-partitioned by (period, name) with the same partition
count, so each round's join runs without moving the links and the only
shuffle per round is the partial-aggregated contribution sum. Sources with
very many links would make one task of that join do most of the work; their
links are spread by destination instead and meet their ranks through a
broadcast whose size is bounded by the hot-key rule in ``skew``. Ranks are
checkpointed every few rounds to cut the lineage, so the loss of an executor
costs at most those rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.graphs import REPLY_EDGES_SQL
from threadloom.operators.skew import DEFAULT_MAX_HOT_KEYS, hot_keys
from threadloom.schemas import PERIOD
from threadloom.session import checkpoint_root, materialize, saved_table

TELEPORT = 0.15
DAMPING = 0.85
ROUNDS = 25
# A source is split out of the co-partitioned join when it has more links than this.
HOT_SOURCE_MIN_LINKS = 50_000
# Links per partition of the ranking loop when the partition count follows the data:
# a round over so many takes longer than starting its task.
LINKS_PER_PARTITION = 200_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fixed_partitioning(spark, partitions: int) -> Iterator[None]:
    """Plan without adaptive execution, with ``partitions`` shuffle partitions, while a loop runs.

    A checkpoint taken under adaptive execution does not record how its rows
    are partitioned, which would make every round shuffle the links again;
    and each round's aggregation must produce exactly as many partitions as
    the links have for the next join to need no exchange. Skew is handled
    explicitly by the hot-source split instead.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def pagerank(edges: DataFrame, by: Sequence[str] = PERIOD, rounds: int = ROUNDS,
             checkpoint_every: int = 5, hot_source_min_links: int = HOT_SOURCE_MIN_LINKS,
             max_hot_sources: int = DEFAULT_MAX_HOT_KEYS, partitions: int | None = None,
             on_round: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Ranks (by..., name, rank) after ``rounds`` rounds, each period of ``by`` independent.

    ``on_round`` is called with the number and the ranks of each round, from
    round 0 on. The edges are computed once, before the rounds begin.
    """
    by = list(by)
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = saved_table(edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("w")), "links")
    with fixed_partitioning(spark, partitions or _partitions(edges)):
        return _rank_rounds(edges, by, rounds, checkpoint_every, hot_source_min_links,
                            max_hot_sources, partitions or _partitions(edges), partitions is None, on_round)


def _views(spark, **frames: DataFrame) -> dict[str, str]:
    """Register frames as temporary views with names unique to this call."""
    tag = uuid.uuid4().hex[:10]
    names = {}
    for key, df in frames.items():
        names[key] = f"tl_{key}_{tag}"
        df.createOrReplaceTempView(names[key])
    return names


def _rank_rounds(edges: DataFrame, by: list[str], rounds: int, checkpoint_every: int,
                 hot_source_min_links: int, max_hot_sources: int, n: int, size_to_data: bool,
                 on_round: Callable[[int, DataFrame], None] | None) -> DataFrame:
    spark = edges.sparkSession
    keys = ", ".join(by)
    on = " AND ".join(f"l.{c} = r.{c}" for c in by)
    v = _views(spark, edges=edges)
    out = spark.sql(f"""
        SELECT {keys}, src, sum(w) AS out_edges, count(*) AS links
        FROM {v['edges']} GROUP BY {keys}, src""").persist(StorageLevel.MEMORY_AND_DISK)
    v.update(_views(spark, out=out))
    links = spark.sql(f"""
        SELECT l.{keys.replace(', ', ', l.')}, l.src, l.dst, l.w / r.out_edges AS p
        FROM {v['edges']} AS l
        JOIN {v['out']} AS r ON {on} AND l.src = r.src""")

    hot = hot_keys(out, [*by, "src"], "links", hot_source_min_links, max_hot_sources)
    if size_to_data:
        n = max(1, -(-hot.total // LINKS_PER_PARTITION))
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    if hot.any:
        v.update(_views(spark, links=links, hot=hot.keys))
        semi = f"LEFT SEMI JOIN {v['hot']} AS r ON {on} AND l.src = r.src"
        hot_links = materialize(spark.sql(
            f"SELECT /*+ BROADCAST(r) */ l.* FROM {v['links']} AS l {semi}").repartition(n, *by, "src", "dst"))
        cold_links = spark.sql(
            f"SELECT /*+ BROADCAST(r) */ l.* FROM {v['links']} AS l "
            f"LEFT ANTI JOIN {v['hot']} AS r ON {on} AND l.src = r.src")
        v.update(_views(spark, hot_links=hot_links))
    else:
        cold_links = links
    cold_links = materialize(cold_links.repartition(n, *by, "src"))
    ranks = materialize(spark.sql(f"SELECT {keys}, src AS name, CAST(1.0 AS DOUBLE) AS rank FROM {v['out']}")
                        .repartition(n, *by, "name"))
    out.unpersist()
    v.update(_views(spark, cold_links=cold_links))

    contrib = f"""
        SELECT /*+ SHUFFLE_HASH(r) */ l.{keys.replace(', ', ', l.')}, l.dst AS name, r.rank * l.p AS c
        FROM {v['cold_links']} AS l JOIN {{ranks}} AS r ON {on} AND l.src = r.name"""
    if hot.any:
        contrib += f"""
        UNION ALL
        SELECT /*+ BROADCAST(r) */ l.{keys.replace(', ', ', l.')}, l.dst AS name, r.rank * l.p AS c
        FROM {v['hot_links']} AS l JOIN (
            SELECT /*+ BROADCAST(h) */ r.* FROM {{ranks}} AS r
            LEFT SEMI JOIN {v['hot']} AS h ON {on.replace('l.', 'h.')} AND h.src = r.name) AS r
          ON {on} AND l.src = r.name"""
    round_sql = f"""
        SELECT {keys}, name, {TELEPORT!r} + {DAMPING!r} * sum(c) AS rank
        FROM ({contrib}) AS t GROUP BY {keys}, name"""
    if on_round:
        on_round(0, ranks)
    for i in range(rounds):
        current = _views(spark, ranks=ranks)["ranks"]
        ranks = spark.sql(round_sql.format(ranks=current))
        if (i + 1) % checkpoint_every == 0 or i + 1 == rounds:
            ranks = materialize(ranks)
        if on_round:
            on_round(i + 1, ranks)
        spark.catalog.dropTempView(current)
    for name in v.values():
        spark.catalog.dropTempView(name)
    return ranks


def rank_convergence(edges: DataFrame, by: Sequence[str] = PERIOD, rounds: int = ROUNDS, least_move: float = 0.0001) -> DataFrame:
    """How far the ranks still move, per period and round.

    vertices and total_rank describe the ranks after the round; dropped counts
    vertices that lost their rank in it, and moving those whose rank changed
    by more than ``least_move``. Every round's ranks are kept until the end,
    and all figures come from one pass over them.
    """
    by, kept = list(by), []
    pagerank(edges, by, rounds, checkpoint_every=1,
             on_round=lambda i, ranks: kept.append(ranks.select(*by, "name", F.lit(i).alias("round"), "rank")))
    columns = [F.max(F.when(F.col("round") == i, F.col("rank"))).alias(f"r{i}") for i in range(rounds + 1)]
    moves = F.array(*[F.struct(F.lit(i).alias("round"), F.col(f"r{i - 1}").alias("old"), F.col(f"r{i}").alias("new"))
                      for i in range(1, rounds + 1)])
    wide = reduce(DataFrame.unionByName, kept).groupBy(*by, "name").agg(*columns)
    return wide.select(*by, F.inline(moves)).groupBy(*by, "round").agg(
        F.count("new").alias("vertices"), F.count_if(F.col("old").isNotNull() & F.col("new").isNull()).alias("dropped"),
        F.count_if(F.abs(F.col("new") - F.col("old")) > least_move).alias("moving"),
        F.coalesce(F.sum("new"), F.lit(0.0)).alias("total_rank"))


def pagerank_sql(rounds: int = ROUNDS, edges_sql: str = REPLY_EDGES_SQL,
                 by: Sequence[str] = PERIOD) -> str:
    """DuckDB statement of the same ranking, as a recursive query over the edges."""
    return f"{_rounds_sql(rounds, edges_sql, by)}\nSELECT {', '.join(by)}, name, rank FROM pr WHERE i = {int(rounds)}\n"


def _rounds_sql(rounds: int, edges_sql: str, by: Sequence[str]) -> str:
    keys = ", ".join(by)
    link_keys = ", ".join(f"l.{c}" for c in by)
    on = " AND ".join(f"r.{c} = l.{c}" for c in by)
    return f"""
WITH RECURSIVE
links AS (
  SELECT {keys}, src, dst,
         count(*) / sum(count(*)) OVER (PARTITION BY {keys}, src) AS p
  FROM ({edges_sql}) AS e GROUP BY {keys}, src, dst),
pr(i, {keys}, name, rank) AS (
  SELECT 0, {keys}, src, CAST(1.0 AS DOUBLE) FROM links GROUP BY {keys}, src
  UNION ALL
  SELECT r.i + 1, {link_keys}, l.dst, 0.15 + 0.85 * sum(r.rank * l.p)
  FROM pr AS r JOIN links AS l ON {on} AND r.name = l.src
  WHERE r.i < {int(rounds)}
  GROUP BY r.i, {link_keys}, l.dst)"""


RANK_CONVERGENCE_SQL = f"""{_rounds_sql(ROUNDS, REPLY_EDGES_SQL, PERIOD)},
n AS (SELECT DISTINCT year, month, unnest(range(1, {ROUNDS + 1})) AS i FROM links)
SELECT n.year, n.month, CAST(n.i AS INTEGER) AS round, count(b.rank) AS vertices, count(a.rank) - count(b.rank) FILTER (a.rank IS NOT NULL) AS dropped,
       count(*) FILTER (abs(a.rank - b.rank) > 0.0001) AS moving, CAST(coalesce(sum(b.rank), 0) AS DOUBLE) AS total_rank
FROM n LEFT JOIN (SELECT DISTINCT year, month, name FROM pr) AS v ON v.year = n.year AND v.month = n.month
LEFT JOIN pr AS a ON a.i = n.i - 1 AND a.year = n.year AND a.month = n.month AND a.name = v.name
LEFT JOIN pr AS b ON b.i = n.i AND b.year = n.year AND b.month = n.month AND b.name = v.name
GROUP BY n.year, n.month, n.i
"""
