"""The directed reply graph between users and measures taken on it.

An edge runs from a commenter to the author of the post commented on, within
one period: a comment only meets posts of the same month's dump. Comments are
reduced to distinct (period, author, community, post) first, so many comments
on one post make one edge, while comments on two posts of one poster make two
parallel edges. Edges are a bag and are never deduplicated afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import edge_line, edge_line_token
from threadloom.functions.periods import edge_file_month, edge_file_year
from threadloom.operators.clean import CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL, distinct_comments
from threadloom.schemas import PERIOD


def reply_edges(clean_posts_df: DataFrame, clean_comments_df: DataFrame) -> DataFrame:
    """Edges (year, month, src, dst): distinct commenters matched to same-period posts.

    The join key is (year, month, post id); the community is not compared, and
    a post present in k clean rows gives k edges. A post with very many
    commenters is a skewed join key; adaptive execution splits that partition.
    """
    comments = (distinct_comments(clean_comments_df)
                .select(*PERIOD, "id", F.col("author").alias("src")))
    posts = (clean_posts_df.where(F.col("id").isNotNull())
             .select(*PERIOD, "id", F.col("author").alias("dst")))
    return comments.join(posts, [*PERIOD, "id"], "inner").select(*PERIOD, "src", "dst")


REPLY_EDGES_SQL = f"""
SELECT c.year, c.month, c.author AS src, p.author AS dst
FROM (SELECT DISTINCT year, month, author, community, id FROM ({CLEAN_COMMENTS_SQL}) AS cc) AS c
JOIN ({CLEAN_POSTS_SQL}) AS p
  ON c.year = p.year AND c.month = p.month AND c.id = p.id
"""


def link_weights(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """One row per distinct link with its edge count ``w`` and share ``p`` of the source's edges."""
    by = list(by)
    w = edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = w.groupBy(*by, "src").agg(F.sum("w").alias("out_edges"))
    return (w.join(out, [*by, "src"])
            .select(*by, "src", "dst", "w", (F.col("w") / F.col("out_edges")).alias("p")))


LINK_WEIGHTS_SQL = f"""
SELECT year, month, src, dst, CAST(count(*) AS BIGINT) AS w,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month, src) AS p
FROM ({REPLY_EDGES_SQL}) AS e
GROUP BY year, month, src, dst
"""


def edge_lines_of(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Edges as text lines 'src dst', one per edge row, keeping the period columns."""
    return edges.select(*by, edge_line("src", "dst").alias("value"))


EXPORT_EDGE_LISTS_SQL = f"""
SELECT year, month, src || ' ' || dst AS value FROM ({REPLY_EDGES_SQL}) AS e
"""


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Edges from text lines: period from the 'edges/YYYY_MM/' folder, src and dst from the text.

    A line is split at runs of white space; lines without two non-empty leading
    pieces (lone tokens, empty lines, leading white space) are dropped and
    further pieces are ignored.
    """
    parsed = lines.select(edge_file_year("file").alias("year"), edge_file_month("file").alias("month"),
                          edge_line_token("value", 0).alias("src"), edge_line_token("value", 1).alias("dst"))
    return parsed.where((F.col("src") != "") & (F.col("dst") != ""))


PARSE_EDGE_LINES_SQL = """
SELECT year, month, src, dst FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(file, 'edges/(\\d{4})_(\\d{2})/', 1), '') AS INTEGER) AS year,
         TRY_CAST(NULLIF(regexp_extract(file, 'edges/(\\d{4})_(\\d{2})/', 2), '') AS INTEGER) AS month,
         string_split_regex(value, '\\s+')[1] AS src,
         string_split_regex(value, '\\s+')[2] AS dst
  FROM edge_lines) AS t
WHERE src <> '' AND dst <> ''
"""


def user_degrees(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Per period and user: out-edges, in-edges and self-loops, parallel edges counted."""
    by = list(by)
    ends = edges.select(*by, F.col("src").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                        (F.col("src") == F.col("dst")).cast("int").alias("s")).unionByName(
        edges.select(*by, F.col("dst").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                     F.lit(0).alias("s")))
    return ends.groupBy(*by, "name").agg(
        F.sum("o").cast("bigint").alias("out_edges"), F.sum("i").cast("bigint").alias("in_edges"),
        F.sum("s").cast("bigint").alias("self_loops"))


USER_DEGREES_SQL = f"""
WITH e AS ({REPLY_EDGES_SQL}),
ends AS (
  SELECT year, month, src AS name, 1 AS o, 0 AS i, CASE WHEN src = dst THEN 1 ELSE 0 END AS s FROM e
  UNION ALL
  SELECT year, month, dst AS name, 0, 1, 0 FROM e)
SELECT year, month, name, CAST(sum(o) AS BIGINT) AS out_edges, CAST(sum(i) AS BIGINT) AS in_edges,
       CAST(sum(s) AS BIGINT) AS self_loops
FROM ends GROUP BY year, month, name
"""


def reply_degree_histogram(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Per period, how many sources have each out-degree (edge rows per source)."""
    by = list(by)
    deg = edges.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("out_degree"))
    return deg.groupBy(*by, "out_degree").agg(F.count(F.lit(1)).alias("users"))


REPLY_DEGREE_HISTOGRAM_SQL = f"""
SELECT year, month, out_degree, CAST(count(*) AS BIGINT) AS users
FROM (SELECT year, month, src, CAST(count(*) AS BIGINT) AS out_degree
      FROM ({REPLY_EDGES_SQL}) AS e GROUP BY year, month, src) AS d
GROUP BY year, month, out_degree
"""


def reply_reciprocity(edges: DataFrame, by: Sequence[str] = PERIOD) -> DataFrame:
    """Per period: edge rows, self-loops, distinct directed pairs and mutual user pairs.

    Each distinct pair is keyed by its unordered form {u, v}; a pair is mutual
    when both directions occur, which a group over the unordered key sees
    without joining the edges to themselves.
    """
    by = list(by)
    totals = edges.groupBy(*by).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"))
    directed = (edges.where(F.col("src") != F.col("dst")).select(*by, "src", "dst").distinct()
                .select(*by, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")))
    unordered = directed.groupBy(*by, "u", "v").agg(F.count(F.lit(1)).alias("directions"))
    per_period = unordered.groupBy(*by).agg(
        F.sum("directions").cast("bigint").alias("pairs"),
        F.count_if(F.col("directions") == 2).alias("mutual_pairs"))
    return (totals.join(per_period, by, "left")
            .select(*by, "edges", "self_loops",
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    F.coalesce("mutual_pairs", F.lit(0)).cast("bigint").alias("mutual_pairs")))


REPLY_RECIPROCITY_SQL = f"""
WITH e AS ({REPLY_EDGES_SQL}),
t AS (SELECT year, month, CAST(count(*) AS BIGINT) AS edges,
             CAST(sum(CASE WHEN src = dst THEN 1 ELSE 0 END) AS BIGINT) AS self_loops
      FROM e GROUP BY year, month),
d AS (SELECT DISTINCT year, month, src, dst FROM e WHERE src <> dst),
m AS (SELECT d1.year, d1.month, count(*) AS mutual FROM d d1 JOIN d d2
        ON d1.year = d2.year AND d1.month = d2.month AND d1.src = d2.dst AND d1.dst = d2.src
      WHERE d1.src < d1.dst GROUP BY d1.year, d1.month),
p AS (SELECT year, month, count(*) AS pairs FROM d GROUP BY year, month)
SELECT t.year, t.month, t.edges, t.self_loops, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       CAST(coalesce(m.mutual, 0) AS BIGINT) AS mutual_pairs
FROM t LEFT JOIN p ON t.year = p.year AND t.month = p.month
       LEFT JOIN m ON t.year = m.year AND t.month = m.month
"""


def sample_fraction_key(seed: int, name: str | Column) -> Column:
    """A value in [0, 1) fixed by (seed, name): the top 53 bits of a 64-bit hash."""
    c = F.col(name) if isinstance(name, str) else name
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), c), 11) / F.lit(float(2 ** 53))


def sample_reply_graph(edges: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Edges whose two ends are both sampled users; a user is sampled when its hash falls below ``fraction``.

    The choice depends only on (seed, name), so the same users are kept in every
    period and every run, and the edges among them are kept whole.
    """
    keep_src = sample_fraction_key(seed, "src") < F.lit(float(fraction))
    keep_dst = sample_fraction_key(seed, "dst") < F.lit(float(fraction))
    return edges.where(keep_src & keep_dst)
