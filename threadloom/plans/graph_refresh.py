"""Keeping the yearly community graph current from the months that are delivered.

Beside the graph, the monthly activity counts are stored. A delivered month
changes the counts of the users who are active in it, and only the pairs of
their communities are added up again: as they were before the delivery and as
they are after it. The differences are then added to the stored weights.

A delivery is prepared in a folder of its own, noted in a log, and only then
copied into the two tables. A run that was stopped is completed by the next
one, so counts and graph always belong together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators import communities as cm
from threadloom.operators.clean import ACTIVITY_SQL
from threadloom.schemas import PERIOD
from threadloom.session import materialize, scratch_path
from threadloom.sources import sinks

COUNTS = "year int, month int, author string, community string, n bigint"
GRAPH = "year int, name string, neighbor string, weight bigint, shared_users bigint"
# Each pair a < b of the delivered years, before and after a delivery.
PAIRS = "year int, a string, b string, old_weight bigint, weight bigint, old_shared_users bigint, shared_users bigint"
LOG = "number int, folder string, months array<array<int>>, done boolean"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return sinks.read_stored(spark, path, schema) if sinks.path_exists(spark, path) else spark.createDataFrame([], schema)


def _log(spark: SparkSession, root: str) -> list:
    path = f"{root}/deliveries"
    return spark.read.schema(LOG).json(path).collect() if sinks.path_exists(spark, path) else []


def _note(spark: SparkSession, root: str, number: int, folder: str, months: Sequence[Sequence[int]], done: bool) -> None:
    rows = [(number, folder, [list(m) for m in months], done)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").json(f"{root}/deliveries")


def _both_ways(pairs: DataFrame) -> DataFrame:
    return cm.mirror_pairs(pairs, ["year", "old_weight", "old_shared_users"]).select(
        "year", "name", "neighbor", "old_weight", "weight", "old_shared_users", "shared_users")


def complete_deliveries(spark: SparkSession, root: str) -> int:
    """Copy a prepared delivery that was not finished into the tables; returns the number of the last one."""
    log = _log(spark, root)
    done = {e.number for e in log if e.done}
    for entry in sorted((e for e in log if not e.done and e.number not in done), key=lambda e: e.number):
        years = sorted({(year,) for year, _ in entry.months})
        current = sinks.read_stored(spark, f"{entry.folder}/pairs", PAIRS).where("shared_users > 0")
        sinks.write_keyed(_both_ways(current).select("year", "name", "neighbor", "weight", "shared_users"), f"{root}/graph",
                          ["name", "neighbor"], ["year"], periods=years, ranged=False)
        sinks.write_keyed(sinks.read_stored(spark, f"{entry.folder}/counts", COUNTS), f"{root}/counts", ["author"], PERIOD, periods=entry.months)
        _note(spark, root, entry.number, entry.folder, entry.months, True)
    return max((e.number for e in log), default=0)


def changed_pairs(stored: DataFrame, delivered: DataFrame, months: Iterable[Sequence[int]]) -> DataFrame:
    """How much the delivery adds to each pair a < b: (year, a, b, weight, shared_users), pairs without a change left out.

    ``stored`` and ``delivered`` are monthly activity counts; the delivered
    months replace those of the same name.
    """
    months = sorted({tuple(m) for m in months})
    replaced = F.struct(*PERIOD).isin([F.struct(*[F.lit(v).alias(c) for c, v in zip(PERIOD, m)]) for m in months])
    years = sinks.in_periods(stored, ["year"], sorted({(y,) for y, _ in months}))
    touched = delivered.select("year", "author").unionByName(years.where(replaced).select("year", "author")).distinct()
    rows = (years.join(touched, ["year", "author"], "left_semi")
            .select("year", "author", "community", F.col("n").alias("before"), F.when(replaced, 0).otherwise(F.col("n")).alias("after"))
            .unionByName(delivered.select("year", "author", "community", F.lit(0).alias("before"), F.col("n").alias("after"))))
    counts = rows.groupBy("year", "author", "community").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))

    def both(when: str):
        return F.col(f"a_{when}") * F.col(f"b_{when}")

    pairs = cm.paired_communities(counts, ["year"], ["before", "after"])
    return (pairs.groupBy("year", "i", "j", "a", "b").agg(
        F.sum(both("after") - both("before")).alias("weight"),
        F.sum((both("after") > 0).cast("long") - (both("before") > 0).cast("long")).alias("shared_users"))
        .where("weight <> 0 OR shared_users <> 0").drop("i", "j"))


def deliver_months(delivered: DataFrame, root: str, months: Iterable[Sequence[int]]) -> DataFrame:
    """Bring the tables under ``root`` up to date with the monthly counts of ``months``; returns the pairs that changed.

    Delivering a month again replaces its activity. Years without a delivered
    month are not touched.
    """
    spark, months = delivered.sparkSession, sorted({tuple(m) for m in months})
    number = complete_deliveries(spark, root) + 1
    delivered = materialize(delivered)
    graph = sinks.in_periods(_stored(spark, f"{root}/graph", GRAPH), ["year"], sorted({(y,) for y, _ in months}))
    added = changed_pairs(_stored(spark, f"{root}/counts", COUNTS), delivered, months)
    folder = scratch_path(spark, "delivery")
    old = graph.where("name < neighbor").withColumnsRenamed({"name": "a", "neighbor": "b", "weight": "old_weight", "shared_users": "old_shared_users"})
    pairs = old.join(added, ["year", "a", "b"], "full").na.fill(0, ["old_weight", "weight", "old_shared_users", "shared_users"])
    pairs.select("year", "a", "b", "old_weight", (F.col("old_weight") + F.col("weight")).alias("weight"),
                 "old_shared_users", (F.col("old_shared_users") + F.col("shared_users")).alias("shared_users")).write.parquet(f"{folder}/pairs")
    delivered.select(*PERIOD, "author", "community", "n").write.parquet(f"{folder}/counts")
    _note(spark, root, number, folder, months, False)
    complete_deliveries(spark, root)
    return _both_ways(sinks.read_stored(spark, f"{folder}/pairs", PAIRS).where("weight <> old_weight OR shared_users <> old_shared_users"))


_DELIVERED = f"""
SELECT year, max(month) AS month FROM (
  SELECT CAST(regexp_extract(dump, '_(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS year, CAST(regexp_extract(dump, '_(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS month
  FROM (SELECT dump FROM raw_posts UNION ALL SELECT dump FROM raw_comments) AS d) AS p GROUP BY year
"""
_EARLIER_SQL = cm.COMMUNITY_GRAPH_YEARLY_SQL.replace(
    ACTIVITY_SQL, f"SELECT * FROM ({ACTIVITY_SQL}) AS x WHERE (year, month) NOT IN (SELECT (year, month) FROM ({_DELIVERED}) AS l)")
# The change that the last month of each year makes.
REFRESH_COMMUNITY_GRAPH_SQL = f"""
SELECT g.year, g.name, g.neighbor, coalesce(o.weight, 0) AS old_weight, g.weight,
       coalesce(o.shared_users, 0) AS old_shared_users, g.shared_users
FROM ({cm.COMMUNITY_GRAPH_YEARLY_SQL}) AS g LEFT JOIN ({_EARLIER_SQL}) AS o USING (year, name, neighbor)
WHERE o.weight IS DISTINCT FROM g.weight
"""
