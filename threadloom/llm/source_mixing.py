"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Targets share the corpus among sources by weight, where no source may be
repeated more than a few times. The mix consists of blocks of equal length.
They go to the sources, and within a source to its shards, by highest
quotients (votes over 1, 3, 5, ...), which gives every shard an integer quota.
A shard's documents stand in a seeded order, cut into blocks: a quota beyond
the shard's length takes whole passes over it, and the rest takes its first
blocks.

Everything here is a DataFrame expression; the tables of sources and shards
have a row for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Add a weight to each source: the given ones in turn, by code point, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def capped_targets(sources: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Add the target of each source (source_size, weight): its share of the sum of all sizes by weight.

    A target stops at ``most_repeats`` times the source's size and the excess
    goes to the others by weight, until none is above. With the sources in the
    order of that limit over weight, those that reach it come first, and the
    first that does not fixes the level of all others.
    """
    limit = most_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = sources.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.col("weight") * F.col("level") < limit
    level = F.max(F.when(free, F.col("level"))).over(everything)
    return levels.withColumn("target", F.when(free, F.col("weight") * level).otherwise(limit)).drop("level")


def apportion(parties: DataFrame, groups: Sequence[str], party: Sequence[str], votes: str, seats: str,
              output: str) -> DataFrame:
    """Give each group's seats to its parties by highest quotients: votes over 1, 3, 5, ...

    Rounding votes over the standard divisor seats all quotients above one
    level. Of equal quotients those of the first parties win. What is missing to (or beyond) the group's number of seats is given
    by the next highest (taken by the lowest) quotients, of which each party
    needs only as many as its share of them.
    """
    group = Window.partitionBy(*groups)
    rounded = (parties.withColumn("_all", F.sum(votes).over(group))
               .withColumn("_had", F.when(F.col("_all") > 0, F.floor(F.col(votes) * F.col(seats) / F.col("_all") + 0.5))
                           .otherwise(0).cast("long"))
               .withColumn("_open", F.when(F.col("_all") > 0, F.col(seats) - F.sum("_had").over(group)).otherwise(0))
               .withColumn("_parties", F.count(F.lit(1)).over(group))
               .withColumn("_place", F.row_number().over(group.orderBy(*party))))
    number = F.ceil(F.col(votes) * (F.abs("_open") + F.col("_parties")) / F.col("_all")) + 1
    step = F.explode(F.when(F.col("_open") == 0, F.array(F.lit(0)))
                     .otherwise(F.sequence(F.lit(1), number.cast("int"))))
    adding = F.col("_open") > 0
    quotient = F.col(votes) / F.when(adding, 2 * (F.col("_had") + F.col("_step")) - 1).otherwise(
        2 * (F.col("_had") - F.col("_step") + 1) - 1)
    usable = adding | (F.col("_step") <= F.col("_had"))
    order = Window.partitionBy(*groups).orderBy((~usable).cast("int"), F.when(adding, -quotient).otherwise(quotient),
                                                F.when(adding, F.col("_place")).otherwise(-F.col("_place")), "_step")
    chosen = (rounded.withColumn("_step", step)
              .withColumn("_moved", ((F.row_number().over(order) <= F.abs("_open")) & (F.col("_step") > 0)).cast("long")))
    kept = [c for c in parties.columns if c not in (*groups, *party)]
    return (chosen.groupBy(*dict.fromkeys([*groups, *party]))
            .agg(*[F.first(c).alias(c) for c in kept],
                 (F.first("_had") + F.signum(F.first("_open")) * F.sum("_moved")).cast("long").alias(output)))


def mix_sources(df: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, block: int = 128,
                shard_words: int = 20_000_000, seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (``id_col``, source, size, source_size, target, taken), one row for
    each row of ``df``. The size is the number of words, 0 for a null text, and
    documents without words are never taken. A null source is a source. Only
    the document at the end of a shard's last block is taken in part.
    """
    sized = materialize(df.select(F.col(id_col).alias("id"), F.col(source).alias("source"),
                                  F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = capped_targets(cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
                             most_repeats)
    sources = sources.withColumn("_blocks", F.round(F.sum("source_size").over(Window.partitionBy()) / block).cast("long"))
    sources = materialize(apportion(sources, ["_blocks"], ["source"], "target", "_blocks", "quota")
                          .select("source", "source_size", "target", "quota"))

    order = F.xxhash64("id", F.lit(seed))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    placed = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("id", "d.source", "size", "source_size", "target", "quota",
                      F.pmod(F.xxhash64("id", F.lit(seed + 1)), shards).alias("shard")))
    quotas = apportion(placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size")),
                       ["source", "quota"], ["shard"], "shard_size", "quota", "shard_quota")
    own = Window.partitionBy("source", "shard").orderBy(order, "id").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.drop("quota").withColumn("end", F.sum("size").over(own))
    words = F.least(F.col("shard_quota") * block, most_repeats * F.col("shard_size"))
    passes = F.floor(words / F.greatest("shard_size", F.lit(1)))
    rest = words - passes * F.col("shard_size")
    first = F.least("size", F.greatest(F.lit(0), rest - (F.col("end") - F.col("size"))))
    return (ends.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))
                                 & (F.col("d.shard") == F.col("q.shard")))
            .select(F.col("id").alias(id_col), F.col("d.source").alias("source"), "size", "source_size", "target",
                    (passes * F.col("size") + first).cast("long").alias("taken")))


def mixed_documents(df: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, rounded to whole documents."""
    taken = (mix_sources(df, id_col, **settings)
             .select(F.col(id_col).alias("_mixed"),
                     F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
                     .cast("int").alias("_copies"))
             .groupBy("_mixed").agg(F.max("_copies").alias("_copies")).where("_copies > 0"))
    return (df.join(taken, df[id_col] == taken["_mixed"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns))
