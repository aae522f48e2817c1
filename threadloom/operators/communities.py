"""User activity per community and the similarity graph between communities.

Activity is the bag of posts and comments as (period, author, community).
Counting it per (period, author, community) first is what keeps the pair
build affordable: pairs are formed from a user's distinct communities, so the
work is quadratic in communities per user, not in activity rows.

The weight of a community pair is the sum over shared authors of the products
of their activity counts in the two communities; ``shared_users`` is the
number of those authors. A community is a graph vertex only if it shares an
author with another community.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.periods import month_index
from threadloom.operators.clean import ACTIVITY_SQL, CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL
from threadloom.schemas import PERIOD
from threadloom.session import saved_table

# Communities in a group; each two groups of a period are paired under one key.
PAIR_GROUP = 1_000
# Pairs, repeats by other authors included, that come under one key at most and into one task on average.
# A task adds up all its keys at once, so a key with more pairs than a task should have gets a task of its own.
PAIRS_PER_KEY = 5_000_000
PAIRS_PER_TASK = 250_000
# Entries of one piece of a stored map.
MAP_PIECE = 10_000


def activity_counts(activity: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Activity rows per (period, author, community); a NULL community is its own group."""
    by = list(by)
    return activity.groupBy(*by, "author", "community").agg(F.count(F.lit(1)).alias("n"))


ACTIVITY_COUNTS_SQL = f"""
SELECT year, month, author, community, CAST(count(*) AS BIGINT) AS n
FROM ({ACTIVITY_SQL}) AS a GROUP BY year, month, author, community
"""


def user_profiles(counts: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """One map community -> count per (period, author); NULL communities are left out."""
    by = list(by)
    entries = F.sort_array(F.collect_list(F.struct("community", "n")))
    return (counts.where(F.col("community").isNotNull())
            .groupBy(*by, "author").agg(F.map_from_entries(entries).alias("profile")))


def paired_communities(counts: DataFrame, by: Sequence[str], values: Sequence[str],
                       group_size: int = PAIR_GROUP) -> DataFrame:
    """Each author's pairs a < b of communities, as (by..., i, j, a, b) with a_<value> and b_<value> of each value column.

    Communities are dealt into groups of about ``group_size``, or larger ones
    where a period's pairs are few. All pairs of the groups i and j of a period
    lie in one partition, so what is added up by (by..., i, j, a, b) needs no
    further shuffle. An author's communities travel as one list for each group:
    the fewer groups, the fewer lists.
    """
    by = list(by)
    c = saved_table(counts.where(F.col("community").isNotNull()).select(*by, "author", "community", *values), "counts")
    k = F.col("k").cast("double")
    formed = c.groupBy(*by, "author").agg(F.count(F.lit(1)).alias("k")).groupBy(*by).agg(F.sum(k * (k - 1) / 2).alias("pairs"))
    pairs, most = (x or 0 for x in formed.agg(F.sum("pairs"), F.max("pairs")).first())
    names = c.select("community").distinct().count()
    needed = max(min(names / group_size, math.sqrt(2 * most / group_size ** 2)), math.sqrt(2 * most / PAIRS_PER_KEY))
    groups = max(1, min(names, math.ceil(needed)))
    lists = (c.withColumn("i", F.pmod(F.xxhash64("community"), F.lit(groups)).cast("int")).repartition(*by, "author")
             .groupBy(*by, "author", "i").agg(F.collect_list(F.struct("community", *values)).alias("of_i")))
    others = lists.withColumnsRenamed({"i": "j", "of_i": "of_j"})
    met = (lists.join(others, [*by, "author"]).where("i < j OR i = j AND size(of_i) > 1").select(*by, "i", "j", "of_i", "of_j")
           .repartitionByRange(math.ceil(pairs / PAIRS_PER_TASK) or 1, *by, "i", "j"))
    x, y = F.col("x"), F.col("y")
    opened = (met.select(*by, "i", "j", "of_j", F.explode("of_i").alias("x")).select(*by, "i", "j", "x", F.explode("of_j").alias("y"))
              .where((F.col("i") < F.col("j")) | (x["community"] < y["community"])))
    turned = x["community"] > y["community"]
    return opened.select(*by, "i", "j", F.least(x["community"], y["community"]).alias("a"), F.greatest(x["community"], y["community"]).alias("b"),
                         *[F.when(turned, y[v]).otherwise(x[v]).alias(f"a_{v}") for v in values],
                         *[F.when(turned, x[v]).otherwise(y[v]).alias(f"b_{v}") for v in values])


def grouped_pairs(counts: DataFrame, by: Sequence[str] = PERIOD, group_size: int = PAIR_GROUP) -> DataFrame:
    """``community_pairs`` with the groups ``i`` and ``j`` that each pair was added up in."""
    return (paired_communities(counts, by, ["n"], group_size).groupBy(*by, "i", "j", "a", "b")
            .agg(F.sum(F.col("a_n") * F.col("b_n")).alias("weight"), F.count(F.lit(1)).alias("shared_users")))


def community_pairs(counts: DataFrame, by: Sequence[str] = PERIOD, group_size: int = PAIR_GROUP) -> DataFrame:
    """Pairs a < b of communities sharing an author, with ``weight`` and ``shared_users``."""
    return grouped_pairs(counts, by, group_size).drop("i", "j")


COMMUNITY_PAIRS_SQL = f"""
WITH n AS (SELECT * FROM ({ACTIVITY_COUNTS_SQL}) AS c WHERE community IS NOT NULL)
SELECT x.year, x.month, x.community AS a, y.community AS b,
       CAST(sum(x.n * y.n) AS BIGINT) AS weight, CAST(count(*) AS BIGINT) AS shared_users
FROM n AS x JOIN n AS y ON x.year = y.year AND x.month = y.month AND x.author = y.author
WHERE x.community < y.community
GROUP BY x.year, x.month, x.community, y.community
"""


def mirror_pairs(pairs: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Each pair in both directions as (name, neighbor), in one pass over the pairs."""
    by = list(by)
    both = F.array(
        F.struct(F.col("a").alias("name"), F.col("b").alias("neighbor")),
        F.struct(F.col("b").alias("name"), F.col("a").alias("neighbor")))
    return pairs.select(*by, F.inline(both), "weight", "shared_users")


def community_graph(activity: DataFrame, by: Sequence[str] = PERIOD, **pair_options) -> DataFrame:
    """Undirected similarity graph of ``by`` periods, stored in both directions.

    With ``by=["year"]`` the counts are pooled over the whole year before pairs
    are formed, which differs from adding up monthly weights.
    """
    return mirror_pairs(community_pairs(activity_counts(activity, by), by, **pair_options), by)


COMMUNITY_GRAPH_MONTHLY_SQL = f"""
SELECT year, month, a AS name, b AS neighbor, weight, shared_users FROM ({COMMUNITY_PAIRS_SQL}) AS p
UNION ALL
SELECT year, month, b AS name, a AS neighbor, weight, shared_users FROM ({COMMUNITY_PAIRS_SQL}) AS p
"""

YEARLY_PAIRS_SQL = f"""
WITH n AS (SELECT year, author, community, count(*) AS n FROM ({ACTIVITY_SQL}) AS a
           WHERE community IS NOT NULL GROUP BY year, author, community)
SELECT x.year, x.community AS a, y.community AS b,
       CAST(sum(x.n * y.n) AS BIGINT) AS weight, CAST(count(*) AS BIGINT) AS shared_users
FROM n AS x JOIN n AS y ON x.year = y.year AND x.author = y.author
WHERE x.community < y.community
GROUP BY x.year, x.community, y.community
"""

COMMUNITY_GRAPH_YEARLY_SQL = f"""
SELECT year, a AS name, b AS neighbor, weight, shared_users FROM ({YEARLY_PAIRS_SQL}) AS p
UNION ALL
SELECT year, b AS name, a AS neighbor, weight, shared_users FROM ({YEARLY_PAIRS_SQL}) AS p
"""


def adjacency_pieces(counts: DataFrame, by: Sequence[str] = PERIOD, group_size: int = PAIR_GROUP) -> DataFrame:
    """Each community's map ``adj`` of neighbour to weight in pieces (by..., name, piece, adj), one for each group of neighbours.

    A piece is put together where its pairs were added up, without a shuffle.
    """
    place = [*by, "i", "j"]
    entries = F.sort_array(F.collect_list(F.struct("neighbor", "weight")))
    return (mirror_pairs(grouped_pairs(counts, by, group_size), place).groupBy(*place, "name").agg(F.map_from_entries(entries).alias("adj"))
            .select(*by, "name", F.expr("j * (j + 1) div 2 + i").cast("int").alias("piece"), "adj"))


def adjacency_maps(pieces: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """One row per (period, name) with a map ``adj`` of every neighbour to the pair's weight, range-partitioned by them."""
    owner = [*by, "name"]
    entries = F.sort_array(F.flatten(F.collect_list(F.map_entries("adj"))))
    return pieces.repartitionByRange(*owner).groupBy(*owner).agg(F.map_from_entries(entries).alias("adj"))


def map_pieces(entries: DataFrame, by: Sequence[str] = PERIOD, piece_entries: int = MAP_PIECE) -> DataFrame:
    """Entries (by..., name, entry, weight) as maps ``adj``, a large one in several rows of about ``piece_entries`` each.

    One map of a hub can outgrow a row; its pieces can be written, read and
    opened apart. ``piece`` numbers them.
    """
    owner = [*by, "name"]
    large = (entries.groupBy(*owner).agg(F.count(F.lit(1)).alias("entries")).where(F.col("entries") > piece_entries)
             .select(*owner, F.ceil(F.col("entries") / piece_entries).alias("pieces")))
    placed = entries.join(large, owner, "left").withColumn(
        "piece", F.pmod(F.xxhash64("entry"), F.coalesce("pieces", F.lit(1))).cast("int"))
    pairs = F.sort_array(F.collect_list(F.struct("entry", "weight")))
    return placed.groupBy(*owner, "piece").agg(F.map_from_entries(pairs).alias("adj"))


def open_maps(maps: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """One row (by..., name, entry, weight) for each entry of the maps, whole or in pieces."""
    return maps.select(*by, "name", F.explode("adj").alias("entry", "weight"))


PUBLISH_MAP_TABLES_SQL = f"""
SELECT 'community' AS kind, year, month, name, neighbor AS entry, weight FROM ({COMMUNITY_GRAPH_MONTHLY_SQL}) AS g
UNION ALL
SELECT 'user', year, month, author, community, n FROM ({ACTIVITY_COUNTS_SQL}) AS c WHERE community IS NOT NULL
"""


def top_neighbors(graph: DataFrame, k: int = 30, by: Sequence[str] = ("year",),
                  score: str = "weight") -> DataFrame:
    """The ``k`` most similar neighbours per (period, name): ``score`` descending, then neighbor descending.

    Taken from the long table, never from a map: the row_number filter lets
    every task keep only its first k rows per community before the shuffle,
    so a hub community with a huge neighbourhood never moves whole.
    """
    by = list(by)
    order = Window.partitionBy(*by, "name").orderBy(F.col(score).desc(), F.col("neighbor").desc())
    return (graph.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select(*by, "name", "position", "neighbor", "weight", "shared_users"))


TOP_NEIGHBORS_SQL = f"""
SELECT year, name, position, neighbor, weight, shared_users FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, name ORDER BY weight DESC, neighbor DESC) AS INTEGER)
              AS position
  FROM ({COMMUNITY_GRAPH_YEARLY_SQL}) AS g) AS t
WHERE position <= 30
"""


def community_top_contributors(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active authors per (year, community): count descending, then author."""
    counts = (activity.where(F.col("community").isNotNull())
              .groupBy("year", "community", "author").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("year", "community").orderBy(F.col("n").desc(), F.col("author").asc())
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("year", "community", "position", "author", "n"))


COMMUNITY_TOP_CONTRIBUTORS_SQL = f"""
SELECT year, community, position, author, n FROM (
  SELECT year, community, author, n,
         CAST(row_number() OVER (PARTITION BY year, community ORDER BY n DESC, author ASC) AS INTEGER)
           AS position
  FROM (SELECT year, community, author, CAST(count(*) AS BIGINT) AS n FROM ({ACTIVITY_SQL}) AS a
        WHERE community IS NOT NULL GROUP BY year, community, author) AS c) AS t
WHERE position <= 10
"""


def community_growth(activity: DataFrame) -> DataFrame:
    """Activity rows per community and month, next to the preceding calendar month's rows."""
    counts = (activity.where(F.col("community").isNotNull())
              .groupBy("community", "year", "month").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("idx", month_index("year", "month")))
    prev = counts.select("community", (F.col("idx") + 1).alias("idx"), F.col("n").alias("prev_n"))
    return (counts.join(prev, ["community", "idx"], "left")
            .select("community", "year", "month", "n",
                    F.coalesce("prev_n", F.lit(0)).cast("bigint").alias("prev_n"),
                    (F.col("n") - F.coalesce("prev_n", F.lit(0))).cast("bigint").alias("change")))


COMMUNITY_GROWTH_SQL = f"""
WITH c AS (SELECT community, year, month, CAST(count(*) AS BIGINT) AS n, year * 12 + month - 1 AS idx
           FROM ({ACTIVITY_SQL}) AS a WHERE community IS NOT NULL GROUP BY community, year, month)
SELECT c.community, c.year, c.month, c.n, CAST(coalesce(p.n, 0) AS BIGINT) AS prev_n,
       CAST(c.n - coalesce(p.n, 0) AS BIGINT) AS change
FROM c LEFT JOIN c AS p ON p.community = c.community AND p.idx + 1 = c.idx
"""


def user_breadth(counts: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Per (period, author): distinct communities, the pairs they add, and activity rows in them."""
    by = list(by)
    return (counts.where(F.col("community").isNotNull())
            .groupBy(*by, "author")
            .agg(F.count(F.lit(1)).alias("communities"), F.sum("n").alias("activity_rows"))
            .select(*by, "author", "communities",
                    (F.col("communities") * (F.col("communities") - 1) / 2).cast("bigint").alias("pairs"),
                    "activity_rows"))


USER_BREADTH_SQL = f"""
SELECT year, month, author, CAST(count(*) AS BIGINT) AS communities,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pairs, CAST(sum(n) AS BIGINT) AS activity_rows
FROM ({ACTIVITY_COUNTS_SQL}) AS c WHERE community IS NOT NULL GROUP BY year, month, author
"""


def community_active_users(clean_posts_df: DataFrame, clean_comments_df: DataFrame) -> DataFrame:
    """Per (period, community): distinct active authors, posts and comments."""
    rows = (clean_posts_df.select(*PERIOD, "community", "author", F.lit(1).alias("p"), F.lit(0).alias("c"))
            .unionByName(clean_comments_df.select(*PERIOD, "community", "author",
                                                  F.lit(0).alias("p"), F.lit(1).alias("c")))
            .where(F.col("community").isNotNull()))
    return rows.groupBy(*PERIOD, "community").agg(
        F.count_distinct("author").alias("active_users"),
        F.sum("p").cast("bigint").alias("posts"), F.sum("c").cast("bigint").alias("comments"))


COMMUNITY_ACTIVE_USERS_SQL = f"""
WITH r AS (SELECT year, month, community, author, 1 AS p, 0 AS c FROM ({CLEAN_POSTS_SQL}) AS x
           UNION ALL
           SELECT year, month, community, author, 0, 1 FROM ({CLEAN_COMMENTS_SQL}) AS y)
SELECT year, month, community, CAST(count(DISTINCT author) AS BIGINT) AS active_users,
       CAST(sum(p) AS BIGINT) AS posts, CAST(sum(c) AS BIGINT) AS comments
FROM r WHERE community IS NOT NULL GROUP BY year, month, community
"""
