"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact confirmation.

A document is the set of its distinct five-word shingles. Documents whose sets
have a Jaccard similarity of at least 0.75 are linked, and each group that
links connect keeps its smallest document.

1. Documents with equal sets form a class; only the smallest of each class goes on.
2. MinHash signatures are cut into bands; classes that agree on a band share a bucket.
3. Every bucket member is compared with the bucket's smallest member. This is
   linear in the size of the bucket and joins most of a large group of copies.
4. In buckets that still hold several components, all members of different
   components are compared, in blocks of bounded size, so that no pair of a
   bucket is left out and no task gets a whole bucket.

A comparison reads the signatures batch by batch and stops as soon as the
posterior probability that the similarity reaches the threshold falls below
``miss``. What survives is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.textbatch import (map_texts, mix, shingle_hashes, span_hashes, text_buffers, text_slices,
                                      word_spans)
from threadloom.session import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Percent of similarity that links, shingle length, bands and their rows, hashes per batch, miss chance, block size."""
    percent: int = 75
    words: int = 5
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss: float = 1e-4
    block: int = 512

    def hash_parameters(self) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng(7)
        n = self.bands * self.rows
        return (random.integers(0, 2**32, n, dtype=np.uint32)[:, None],
                (random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None])

    def least_matches(self) -> list[tuple[int, int]]:
        """For each batch's end, the fewest equal hashes with which a pair may still reach the threshold.

        With a uniform prior the similarity after m of n equal hashes is
        Beta(m + 1, n - m + 1); it reaches t with the chance that a
        Binomial(n + 1, t) draw is at most m.
        """
        t, out = self.percent / 100, []
        for n in range(self.batch, self.bands * self.rows + 1, self.batch):
            chance, m = 0.0, -1
            while chance < self.miss:
                m += 1
                chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            out.append((n, m))
        return out


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def _shingles(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    data = _lower(data)
    starts, ends, rows = word_spans(data, at)
    return shingle_hashes(span_hashes(data, starts, ends), rows, words)


def shingle_signatures(df: DataFrame, text: str, settings: NearDuplicateSettings, keep: list[str]) -> DataFrame:
    """Add the size of each text's shingle set, a digest of the set, and its MinHash signature (null when empty)."""
    shift, factor = settings.hash_parameters()

    def compute(data: np.ndarray, at: np.ndarray):
        shingles, rows = _shingles(data, at, settings.words)
        sizes, digests, signatures = [], [], []
        for a, b in zip(rows[:-1], rows[1:]):
            own = np.unique(shingles[a:b])
            sizes.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            low = own.astype(np.uint32)
            parts = [((low[i:i + 2048] ^ shift) * factor).min(axis=1) for i in range(0, len(own), 2048)]
            signatures.append(np.min(parts, axis=0).tobytes() if parts else None)
        return sizes, digests, signatures

    return map_texts(df, text, "n_shingles long, shingle_digest binary, signature binary", compute, keep)


def _band_keys(classes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """One row (bucket, id) for each class and band."""
    width = 4 * settings.rows

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            raw = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
            hashes = raw.reshape(len(ids), settings.bands, settings.rows).astype(np.uint64)
            key = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), hashes.shape[:2]).copy()
            for j in range(settings.rows):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[:, :, j] + np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(ids, settings.bands))], ["bucket", "id"])

    assert width * settings.bands == 4 * settings.bands * settings.rows
    return classes.select("id", "signature").mapInArrow(run, "bucket long, id long")


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def verify_pairs(pairs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The rows (a, b) whose texts reach the similarity.

    ``pairs`` has a, b, their signatures (sig_a, sig_b) and texts (text_a, text_b).
    """
    steps = settings.least_matches()

    def run(batches):
        for rows, _, _ in text_slices(batches, "text_a"):
            one, other = _signature_matrix(rows.column("sig_a")), _signature_matrix(rows.column("sig_b"))
            alive, matches, done = np.arange(len(one)), np.zeros(len(one), np.int64), 0
            for n, least in steps:
                matches[alive] += (one[alive, done:n] == other[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            rows = rows.take(pa.array(alive))
            sets = [_shingles(*text_buffers(rows.column(c)), settings.words) for c in ("text_a", "text_b")]
            linked = [_similar(*(np.unique(s[at[i]:at[i + 1]]) for s, at in sets), settings.percent)
                      for i in range(rows.num_rows)]
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _verify_blocks(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links between members of different components, for each block pair (bucket, low, high) of a bucket.

    Of the links found only those that join components of the block pair are
    returned, so the result is no larger than the input.
    """
    steps = settings.least_matches()

    def compare(key, table):
        low, high = key[1].as_py(), key[2].as_py()
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        own = table["own"].to_numpy()
        signatures = _signature_matrix(table["signature"].combine_chunks())
        texts = table["text"].combine_chunks()
        parent = {c: c for c in table["component"].to_pylist()}
        labels = table["component"].to_pylist()
        sets: dict[int, np.ndarray] = {}

        def root(c):
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        def shingles(i):
            if i not in sets:
                sets[i] = np.unique(_shingles(*text_buffers(texts.slice(i, 1)), settings.words)[0])
            return sets[i]

        left = np.flatnonzero(own == low)
        right = np.flatnonzero(own == high)
        component = table["component"].to_numpy()
        links = []
        for i in left:
            alive = right[(component[right] != component[i]) & ((low != high) | (ids[right] > ids[i]))]
            matches, done = np.zeros(len(ids), np.int64), 0
            for n, least in steps:
                matches[alive] += (signatures[alive, done:n] == signatures[i, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            for j in alive[np.argsort(-matches[alive], kind="stable")]:
                a, b = root(labels[i]), root(labels[j])
                if a != b and _similar(shingles(i), shingles(j), settings.percent):
                    parent[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return members.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b); a component is named by its smallest id.

    Each step takes the smallest label among an id's neighbours and then the
    label of that label, so labels travel in doubling strides.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        step = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                              F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        step = materialize(step.join(jump, "via").select("id", "old", F.least("via", "far").alias("component")))
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text",
                    settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """Give every document the size of its shingle set, its component and whether it is the one kept.

    Returns (``id_col``, n_shingles, component_id, kept), one row for each row
    of ``df``. Ids are integers and unique. Words are runs free of ASCII white
    space, with A-Z in lower case. A text of fewer words than a shingle has
    its whole sequence as its one shingle; a null, empty or blank text has
    none, links with nothing and is kept.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sets = materialize(shingle_signatures(rows, "text", settings, ["id"]))
    classes = (sets.where("signature IS NOT NULL").groupBy("shingle_digest")
               .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies")))
    classes = materialize(classes)
    single = sets.join(classes.select(F.col("class").alias("id")), "id", "left_semi").select("id", "signature")

    bands = _band_keys(single, settings)
    leaders = bands.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    buckets = materialize(bands.join(leaders.select("bucket", "leader"), "bucket"))
    involved = buckets.select("id").distinct()
    texts = materialize(rows.join(involved, "id", "left_semi").join(sets.select("id", "signature"), "id"))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("signature").alias(f"sig_{name}"),
                            F.col("text").alias(f"text_{name}"))

    pairs = buckets.where("leader < id").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(verify_pairs(pairs.join(side("a"), "a").join(side("b"), "b"), settings))
    found = connected_components(links)

    placed = buckets.join(found, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = (placed.groupBy("bucket")
             .agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count(F.lit(1)).alias("n"))
             .where("first < last")
             .select("bucket", F.ceil(F.col("n") / settings.block).cast("int").alias("blocks")))
    members = (placed.join(mixed, "bucket")
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("bucket", "id", "component", "own", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high")))
    more = _verify_blocks(members.join(texts, "id"), settings)
    joined = links.union(more)
    components = connected_components(joined)

    named = (classes.join(components.withColumnRenamed("id", "class"), "class", "left")
             .select("shingle_digest", F.coalesce("component", "class").alias("component")))
    return (sets.select("id", "n_shingles", "shingle_digest").join(named, "shingle_digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
