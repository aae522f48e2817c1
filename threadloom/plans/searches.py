"""Searches answered from published tables.

``publish_search_tables`` computes the tables once from the dumps: every
user's rank history by name, and every community's most similar communities
by year and name. The searches then read only the buckets that hold the names
they ask for, in the same run or in later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators import communities as cm, serving
from threadloom.operators.ranks import DEFAULT_YEARS, RANK_HISTORY_SQL
from threadloom.sources import published

NEIGHBORS = "year int, name string, neighbors array<struct<neighbor: string, weight: bigint>>"


@dataclass(frozen=True)
class SearchTables:
    """Rank histories keyed by name, and the most similar communities keyed by year and name."""
    history: published.PublishedTable
    neighbors: published.PublishedTable


def listed_neighbors(graph: DataFrame, k: int = 30) -> DataFrame:
    """One row for each (year, name) with its ``k`` most similar communities, the most similar first."""
    rows = F.sort_array(F.collect_list(F.struct("position", "neighbor", "weight")))
    listed = F.transform(rows, lambda r: F.struct(r["neighbor"].alias("neighbor"), r["weight"].alias("weight")))
    return cm.top_neighbors(graph, k).groupBy("year", "name").agg(listed.alias("neighbors"))


def publish_search_tables(history: DataFrame, graph: DataFrame, root: str, k: int = 30,
                          rows_per_bucket: int = published.ROWS_PER_BUCKET) -> None:
    """Publish new versions of both tables from a rank history and a yearly community graph."""
    for df, name, keys in ((history, "rank_history", ["name"]), (listed_neighbors(graph, k), "neighbors", ["year", "name"])):
        published.publish(df.persist(), f"{root}/{name}", keys, rows_per_bucket)
        df.unpersist()


def read_search_tables(spark: SparkSession, root: str, years: Sequence[int] = DEFAULT_YEARS) -> SearchTables | None:
    """The newest published tables under ``root``; None until both are published."""
    columns = ", ".join(["name string", *(f"average_{y} double" for y in years)])
    history = published.read_published(spark, f"{root}/rank_history", ["name"], columns)
    neighbors = published.read_published(spark, f"{root}/neighbors", ["year", "name"], NEIGHBORS)
    return SearchTables(history, neighbors) if history and neighbors else None


def find_users(tables: SearchTables, requests: DataFrame) -> DataFrame:
    """The rank history of every requested user, once for each name."""
    return tables.history.matching(requests.select("name"))


def find_communities(tables: SearchTables, requests: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Each community request with its status, year, name and list of neighbours (NULL unless the status is 'ok')."""
    checked = serving.validate_community_requests(requests, years)
    found = tables.neighbors.matching(checked.select("year", "name"))
    status = (F.when(F.col("status") != "valid", F.col("status")).when(F.col("neighbors").isNull(), F.lit("not_found"))
              .otherwise(F.lit("ok")))
    return checked.join(found, ["year", "name"], "left").select("request_id", status.alias("status"), "year", "name", "neighbors")


def answer_searches(tables: SearchTables, user_requests: DataFrame, community_requests: DataFrame,
                    years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """One row for each request of both forms; columns that a form or status does not fill are NULL."""
    averages = [f"average_{y}" for y in years]
    users = find_users(tables, user_requests).withColumn("found", F.lit(True))
    answered = (user_requests.select("request_id", "name").join(users, "name", "left")
                .select(F.lit("user").alias("form"), "request_id", F.when(F.col("found"), "ok").otherwise("not_found").alias("status"),
                        F.lit(None).cast("int").alias("year"), "name", *averages, F.lit(None).cast("array<string>").alias("similar")))
    communities = find_communities(tables, community_requests, years)
    return answered.unionByName(communities.select(
        F.lit("community").alias("form"), "request_id", "status", "year", "name",
        *[F.lit(None).cast("double").alias(c) for c in averages], F.col("neighbors.neighbor").alias("similar")))


ANSWER_SEARCHES_SQL = f"""
WITH h AS ({RANK_HISTORY_SQL}), s AS ({serving.SIMILAR_COMMUNITIES_SQL})
SELECT 'user' AS form, r.request_id, CASE WHEN h.name IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CAST(NULL AS INTEGER) AS year, r.name, {", ".join(f"h.average_{y}" for y in DEFAULT_YEARS)}, CAST(NULL AS VARCHAR[]) AS similar
FROM user_requests AS r LEFT JOIN h ON h.name = r.name
UNION ALL
SELECT 'community', request_id, status, any_value(year), any_value(name), {", ".join("NULL" for _ in DEFAULT_YEARS)},
       CASE WHEN status = 'ok' THEN list(neighbor ORDER BY position) END
FROM s GROUP BY request_id, status
"""
