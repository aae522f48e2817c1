"""Answers to user and community searches, a whole table of requests at a time.

Requests are data: they are joined against the served tables and are never
placed into query text, so quotes and semicolons are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.communities import TOP_NEIGHBORS_SQL, top_neighbors
from threadloom.operators.ranks import DEFAULT_YEARS, RANK_HISTORY_SQL


def lookup_users(history: DataFrame, requests: DataFrame, name_col: str = "name") -> DataFrame:
    """History rows whose name equals a requested name exactly; repeats answer once."""
    names = requests.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull())
    return history.join(names, "name", "left_semi")


def lookup_profiles(profiles: DataFrame, requests: DataFrame, name_col: str = "name") -> DataFrame:
    """Monthly profiles of requested users, as (name, year, month, profile)."""
    names = requests.select(F.col(name_col).alias("author")).where(F.col("author").isNotNull())
    return (profiles.join(names, "author", "left_semi")
            .select(F.col("author").alias("name"), "year", "month", "profile"))


def validate_community_requests(requests: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Split 'YYYY:name' requests into year and name, with a status.

    'rejected' if the text holds ';', else 'bad_year' if its first four
    characters are not one of ``years``, else 'valid'. The name is everything
    from the sixth character on: the fifth is a separator, whatever it is.
    """
    text = F.col("request")
    head = F.substring(text, 1, 4)
    status = (F.when(text.contains(";"), F.lit("rejected"))
              .when(~head.isin([str(int(y)) for y in years]), F.lit("bad_year"))
              .otherwise(F.lit("valid")))
    valid = status == F.lit("valid")
    return (requests.select("request_id", "request", status.alias("status"))
            .select("request_id", "status",
                    F.when(valid, head.cast("int")).alias("year"),
                    F.when(valid, F.substring(text, 6, 1 << 30)).alias("name")))


def similar_communities(graph: DataFrame, requests: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                        k: int = 30) -> DataFrame:
    """For each community request, its ``k`` most similar communities of that year, or why there are none.

    Only the requested (year, name) neighbourhoods are ranked: the graph is
    semi-joined to the valid requests before the top-k window.
    """
    checked = validate_community_requests(requests, years)
    valid = checked.where(F.col("status") == "valid")
    wanted = valid.select("year", "name").distinct()
    top = top_neighbors(graph.join(wanted, ["year", "name"], "left_semi"), k)
    answered = (valid.join(top, ["year", "name"], "left")
                .select("request_id",
                        F.when(F.col("position").isNull(), F.lit("not_found")).otherwise(F.lit("ok")).alias("status"),
                        "year", "name", "position", "neighbor", "weight"))
    refused = (checked.where(F.col("status") != "valid")
               .select("request_id", "status", "year", "name",
                       F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("neighbor"),
                       F.lit(None).cast("bigint").alias("weight")))
    return answered.unionByName(refused)


VALIDATE_COMMUNITY_REQUESTS_SQL = f"""
SELECT request_id, status,
       CASE WHEN status = 'valid' THEN CAST(substring(request, 1, 4) AS INTEGER) END AS year,
       CASE WHEN status = 'valid' THEN substring(request, 6) END AS name
FROM (SELECT request_id, request,
             CASE WHEN contains(request, ';') THEN 'rejected'
                  WHEN substring(request, 1, 4) NOT IN ({", ".join(f"'{y}'" for y in DEFAULT_YEARS)})
                    THEN 'bad_year'
                  ELSE 'valid' END AS status
      FROM community_requests) AS r
"""


LOOKUP_USERS_SQL = f"""
SELECT * FROM ({RANK_HISTORY_SQL}) AS h
WHERE name IN (SELECT name FROM user_requests WHERE name IS NOT NULL)
"""

RANK_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT name, {y} AS year, average_{y} AS avg_rank FROM ({LOOKUP_USERS_SQL}) AS u" for y in DEFAULT_YEARS)

SIMILAR_COMMUNITIES_SQL = f"""
WITH v AS ({VALIDATE_COMMUNITY_REQUESTS_SQL}), t AS ({TOP_NEIGHBORS_SQL})
SELECT v.request_id, CASE WHEN t.position IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       v.year, v.name, t.position, t.neighbor, t.weight
FROM v LEFT JOIN t ON v.year = t.year AND v.name = t.name
WHERE v.status = 'valid'
UNION ALL
SELECT request_id, status, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER),
       CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
FROM v WHERE status <> 'valid'
"""
