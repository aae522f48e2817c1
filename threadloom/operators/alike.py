"""Users who are active in the same communities to the same degree.

Two users are as alike as the cosine of their activity vectors over
communities. Every searched user is compared with all others, and most of them
share a community, so there are far more similarities than users. They never
become rows: a task compares one block of searched users with one block of
users and keeps the best of each searched user. Only vectors and these best
users move between tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.operators.clean import ACTIVITY_SQL
from threadloom.operators.recommend import dense_ids
from threadloom.session import materialize

# Users, and searched users, that are compared in one task.
USERS_PER_SPLIT = 100_000
ASKED_PER_SPLIT = 5_000
# So many blocks of users at least, for enough tasks.
LEAST_SPLITS = 24
# Similarities that a task holds at once.
CELLS = 8_000_000
# Users that a task compares first, for a bound that the next ones must reach.
FIRST_USERS = 256
# Communities with more similarities than this are added up one by one, the others together.
LARGE_COMMUNITY = 2_000
# Similarities are compared in these steps.
STEP = 1e-9


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a table's vectors as (row, community, n), by community."""
    sizes = pc.list_value_length(vectors["own"]).to_numpy()
    own, n = (pc.list_flatten(vectors[c]).to_numpy() for c in ("own", "n"))
    order = np.argsort(own, kind="stable")
    return np.repeat(np.arange(len(sizes)), sizes)[order], own[order], n[order].astype(np.float64)


def _dot_products(rows: np.ndarray, own: np.ndarray, n: np.ndarray, asked: tuple[np.ndarray, np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Products of users' vectors (rows, own, n) and searched users' ones, both by community, as a matrix."""
    columns, theirs, m = asked
    dots = np.zeros(shape)
    low, high = np.searchsorted(theirs, own, "left"), np.searchsorted(theirs, own, "right")
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    ends = np.append(starts[1:], len(own))
    large = (ends - starts) * (high - low)[starts] > LARGE_COMMUNITY
    for start, end in zip(starts[large], ends[large]):
        of = slice(low[start], high[start])
        dots[np.ix_(rows[start:end], columns[of])] += np.outer(n[start:end], m[of])
    few = np.flatnonzero(~np.repeat(large, ends - starts) & (high > low))
    times = (high - low)[few]
    at = np.arange(times.sum()) + np.repeat(low[few] - np.cumsum(times) + times, times)
    np.add.at(dots.reshape(-1), np.repeat(rows[few], times) * shape[1] + columns[at], np.repeat(n[few], times) * m[at])
    return dots


def most_alike(users: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` of ``users`` most like each of ``asked``, as (name, neighbor, similarity).

    Both have the columns author, own (communities), n (activity there) and
    squares (sum of n * n). Users are taken in the order of their names, so one
    who only equals the k-th best so far comes too late.
    """
    users = users.take(pc.sort_indices(users["author"]))
    rows, own, n = _entries(users)
    wanted, squares, theirs = _entries(asked), users["squares"].to_numpy(), asked["squares"].to_numpy()
    same = pc.index_in(asked["author"], value_set=users["author"].combine_chunks()).fill_null(-1).to_numpy()
    bound = np.full(len(asked), -STEP)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    done = 0
    while done < len(users):
        end = min(len(users), done + min(max(done, FIRST_USERS), max(1, CELLS // len(asked))))
        part = (rows >= done) & (rows < end)
        dots = _dot_products(rows[part] - done, own[part], n[part], wanted, (end - done, len(asked)))
        itself = np.flatnonzero((same >= done) & (same < end))
        dots[same[itself] - done, itself] = 0
        user, name = np.nonzero(dots > np.maximum(np.outer(np.sqrt(squares[done:end]), (bound + 0.4 * STEP) * np.sqrt(theirs)), 0))
        score = dots[user, name] / np.sqrt(squares[done:end][user] * theirs[name])
        name, user, score = (np.concatenate(x) for x in zip(best, (name, user + done, score)))
        steps = np.floor(score / STEP + 0.5)
        order = np.lexsort((user, -steps, name))
        name, user, score, steps = name[order], user[order], score[order], steps[order]
        place = np.arange(len(name)) - np.searchsorted(name, name)
        bound[name[place == k - 1]] = steps[place == k - 1] * STEP
        best = tuple(x[place < k] for x in (name, user, score))
        done = end
    name, user, score = best
    return pa.table({"name": asked["author"].take(pa.array(name)), "neighbor": users["author"].take(pa.array(user)), "similarity": score})


def similar_users(counts: DataFrame, requests: DataFrame, k: int = 30, users_per_split: int = USERS_PER_SPLIT,
                  asked_per_split: int = ASKED_PER_SPLIT) -> DataFrame:
    """The ``k`` users most like each requested one, as (name, position, neighbor, similarity).

    ``counts`` holds (author, community, n). Similarities are compared rounded
    to nine decimals, equal ones by name. No task compares more than about
    ``users_per_split`` users with ``asked_per_split`` requested ones.
    """
    n = materialize(counts.where("author IS NOT NULL AND community IS NOT NULL").select("author", "community", "n"))
    entries = F.collect_list(F.struct("idx", "n"))
    users = materialize(n.join(dense_ids(n, "community"), "community").groupBy("author")
                        .agg(entries.alias("e"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"))
                        .select("author", F.col("e.idx").alias("own"), F.col("e.n").alias("n"), "squares"))
    asked = materialize(users.join(requests.select(F.col("name").alias("author")).distinct(), "author", "left_semi")
                        .select(*[F.col(c).alias(c) for c in users.columns]))
    parts = max(LEAST_SPLITS, math.ceil(users.count() / users_per_split))
    blocks = max(1, math.ceil(asked.count() / asked_per_split))

    def dealt(vectors: DataFrame, own: str, pieces: int, other: str, copies: int) -> DataFrame:
        """Each vector in its own piece, once for every piece of the other side."""
        return (vectors.withColumn(own, F.pmod(F.xxhash64("author"), F.lit(pieces)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).repartition(parts * blocks, "part", "block"))

    def compare(users: pa.Table, asked: pa.Table) -> pa.Table:
        if len(users) and len(asked):
            return most_alike(users, asked, k)
        return pa.table({"name": pa.array([], pa.string()), "neighbor": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})

    found = (dealt(users, "part", parts, "block", blocks).groupBy("part", "block")
             .cogroup(dealt(asked, "block", blocks, "part", parts).groupBy("part", "block"))
             .applyInArrow(compare, "name string, neighbor string, similarity double"))
    order = Window.partitionBy("name").orderBy(F.round("similarity", 9).desc(), F.col("neighbor"))
    return (found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("name", "position", "neighbor", F.least("similarity", F.lit(1.0)).alias("similarity")))


SIMILAR_USERS_SQL = f"""
WITH n AS (SELECT author, community, count(*) AS n FROM ({ACTIVITY_SQL}) AS a WHERE community IS NOT NULL GROUP BY author, community),
l AS (SELECT author, sum(n * n) AS sq FROM n GROUP BY author),
p AS (SELECT x.author AS name, y.author AS neighbor, sum(x.n * y.n) AS dot FROM n AS x JOIN n AS y USING (community)
      WHERE x.author <> y.author AND x.author IN (SELECT name FROM user_requests) GROUP BY x.author, y.author),
s AS (SELECT p.name, p.neighbor, dot / sqrt(CAST(a.sq AS DOUBLE) * b.sq) AS similarity
      FROM p JOIN l AS a ON a.author = p.name JOIN l AS b ON b.author = p.neighbor)
SELECT name, position, neighbor, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY name ORDER BY round(similarity, 9) DESC, neighbor) AS INTEGER) AS position FROM s) AS r
WHERE position <= 30
"""
