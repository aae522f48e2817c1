"""Cheap estimates: distinct users, author-set overlap, rank quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.clean import ACTIVITY_SQL
from threadloom.schemas import PERIOD

# log2 of the HLL sketch's register count: exact up to about a hundred distinct
# values (the sketch keeps a list of hashes while small) and about 1% standard
# error above that.
HLL_LG_K = 14


def approx_community_users(clean_posts_df: DataFrame, clean_comments_df: DataFrame,
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct authors per (period, community) from mergeable HLL sketches."""
    rows = (clean_posts_df.select(*PERIOD, "community", "author")
            .unionByName(clean_comments_df.select(*PERIOD, "community", "author"))
            .where(F.col("community").isNotNull()))
    return rows.groupBy(*PERIOD, "community").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)).alias("users_estimate"))


def community_author_sketches(activity: DataFrame, by: Sequence[str] = PERIOD,
                              lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of distinct authors per (period, community), for merging into coarser periods."""
    by = list(by)
    return (activity.where(F.col("community").isNotNull())
            .groupBy(*by, "community").agg(F.hll_sketch_agg("author", lg_k).alias("authors")))


def shared_author_jaccard(yearly_pairs: DataFrame, yearly_counts: DataFrame,
                          min_jaccard: float = 0.15) -> DataFrame:
    """Jaccard overlap of the author sets of community pairs, kept where it reaches ``min_jaccard``.

    The intersection sizes are the pairs' ``shared_users``, which the
    similarity graph computes anyway; the set sizes are distinct authors per
    community. Pairs without a shared author have overlap 0 and are never kept.
    """
    sizes = (yearly_counts.where(F.col("community").isNotNull())
             .groupBy("year", "community").agg(F.count(F.lit(1)).alias("authors")))
    sa = sizes.select("year", F.col("community").alias("a"), F.col("authors").alias("na"))
    sb = sizes.select("year", F.col("community").alias("b"), F.col("authors").alias("nb"))
    j = (yearly_pairs.join(sa, ["year", "a"]).join(sb, ["year", "b"])
         .select("year", "a", "b", (F.col("shared_users") /
                                    (F.col("na") + F.col("nb") - F.col("shared_users"))).alias("jaccard")))
    return j.where(F.col("jaccard") >= F.lit(min_jaccard))


def rank_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ranks per period, within 1/accuracy of rank order."""
    q = F.percentile_approx("rank", [0.5, 0.9, 0.99], accuracy)
    return (monthly.groupBy(*PERIOD).agg(q.alias("q"))
            .select(*PERIOD, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_communities(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """Communities holding at least ``share`` of their period's non-NULL activity rows.

    Counts per (period, community) are combined on the map side, so this is
    one pass with a shuffle of at most one row per community and task; the
    period totals are one row per period.
    """
    counts = (activity.where(F.col("community").isNotNull())
              .groupBy(*PERIOD, "community").agg(F.count(F.lit(1)).alias("rows_estimate")))
    totals = counts.groupBy(*PERIOD).agg(F.sum("rows_estimate").alias("total"))
    return (counts.join(totals, PERIOD)
            .where(F.col("rows_estimate") >= F.lit(share) * F.col("total"))
            .select(*PERIOD, "community", "rows_estimate"))


SHARED_AUTHOR_JACCARD_SQL = f"""
WITH n AS (SELECT year, author, community, count(*) AS n FROM ({ACTIVITY_SQL}) AS a
           WHERE community IS NOT NULL GROUP BY year, author, community),
s AS (SELECT year, community, count(*) AS authors FROM n GROUP BY year, community),
p AS (SELECT x.year, x.community AS a, y.community AS b, count(*) AS shared
      FROM n AS x JOIN n AS y ON x.year = y.year AND x.author = y.author AND x.community < y.community
      GROUP BY x.year, x.community, y.community)
SELECT p.year, p.a, p.b, p.shared / (sa.authors + sb.authors - p.shared) AS jaccard
FROM p JOIN s AS sa ON sa.year = p.year AND sa.community = p.a
       JOIN s AS sb ON sb.year = p.year AND sb.community = p.b
WHERE p.shared / (sa.authors + sb.authors - p.shared) >= 0.15
"""

HEAVY_COMMUNITIES_SQL = f"""
WITH c AS (SELECT year, month, community, CAST(count(*) AS BIGINT) AS rows_estimate
           FROM ({ACTIVITY_SQL}) AS a WHERE community IS NOT NULL GROUP BY year, month, community),
t AS (SELECT year, month, sum(rows_estimate) AS total FROM c GROUP BY year, month)
SELECT c.year, c.month, c.community, c.rows_estimate
FROM c JOIN t ON c.year = t.year AND c.month = t.month
WHERE c.rows_estimate >= 0.01 * t.total
"""
