"""Byte-pair encoding and decoding with a minimal acyclic transducer of frequent words.

The corpus's most frequent words are compiled, with their token ids as output,
into an automaton in which words share their beginnings and their endings.
Each arc carries the number of words that sort before it, so that the sum along
a word's path is the word's place in the table of outputs. The automaton is a
flat file that every Python worker of a machine maps into memory. Words that it
lacks are merged by the vocabulary's ranks, so the ids are exact for any text.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.llm.textbatch import text_slices
from threadloom.llm.token_words import IdTable, SliceEncoder, WordVocabulary, text_pieces, token_strings, word_ids
from threadloom.session import materialize, scratch_path

SLICE_BYTES = 4 << 20
_PARTS = (("arcs", np.int64), ("targets", np.int32), ("before", np.int32), ("final", np.uint8),
          ("starts", np.int32), ("ids", np.int32))


class WordTransducer:
    """Looks up many words at once; built by ``compile`` or mapped from a file."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @classmethod
    def compile(cls, outputs: dict[bytes, Sequence[int]]) -> WordTransducer:
        """Add the words in order; a state whose words are complete merges with its equal, if there is one."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []
        path: list[tuple[list, list]] = [([False], [])]

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                final, arcs = path.pop()
                state = (final[0], tuple(arcs))
                number = states.setdefault(state, len(states))
                if number == len(sizes):
                    sizes.append(final[0] + sum(sizes[to] for _, to in arcs))
                if path:
                    path[-1][1].append((previous[len(path) - 1], number))

        previous, words = b"", sorted(outputs)
        for word in words:
            shared = len(os.path.commonprefix((previous, word)))
            close(shared)
            path += [([False], []) for _ in word[shared:]]
            path[-1][0][0] = True
            previous = word
        close(-1)
        arcs, targets, before = [], [], []
        for number, (final, own) in enumerate(states):
            place = int(final)
            for byte, to in own:
                arcs.append(number << 8 | byte)
                targets.append(to)
                before.append(place)
                place += sizes[to]
        values = [outputs[w] for w in words]
        return cls({"arcs": np.array(arcs, np.int64), "targets": np.array(targets, np.int32),
                    "before": np.array(before, np.int32), "final": np.array([f for f, _ in states], np.uint8),
                    "starts": np.cumsum([0, *map(len, values)]).astype(np.int32),
                    "ids": np.array([k for v in values for k in v], np.int32)})

    def to_bytes(self) -> bytes:
        """The sizes of the parts as 64-bit integers, then the parts, largest items first."""
        sizes = np.array([len(self.parts[name]) for name, _ in _PARTS], np.int64)
        order = sorted(_PARTS, key=lambda p: -np.dtype(p[1]).itemsize)
        return sizes.tobytes() + b"".join(self.parts[name].astype(kind).tobytes() for name, kind in order)

    @classmethod
    def map_file(cls, path: str) -> WordTransducer:
        raw = np.memmap(path, np.uint8, "r")
        at = 8 * len(_PARTS)
        sizes = dict(zip([name for name, _ in _PARTS], raw[:at].view(np.int64)))
        parts = {}
        for name, kind in sorted(_PARTS, key=lambda p: -np.dtype(p[1]).itemsize):
            end = at + int(sizes[name]) * np.dtype(kind).itemsize
            parts[name], at = raw[at:end].view(kind), end
        return cls(parts)

    def places(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's place in the table of outputs, -1 for words that the automaton lacks."""
        arcs = self.parts["arcs"]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.parts["final"]) - 1)  # the root is the last state
        place, out = np.zeros(len(words), np.int64), np.full(len(words), -1)
        alive, depth = np.flatnonzero(lengths > 0), 0
        while len(alive) and len(arcs):
            wanted = state[alive] << 8 | data[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            found = arcs[arc] == wanted
            alive, arc, depth = alive[found], arc[found], depth + 1
            place[alive] += self.parts["before"][arc]
            state[alive] = self.parts["targets"][arc]
            over = lengths[alive] == depth
            ended = alive[over]
            out[ended] = np.where(self.parts["final"][state[ended]], place[ended], -1)
            alive = alive[~over]
        return out


def frequent_words(df: DataFrame, text: str, definition: str, words: int) -> list[str]:
    """The most frequent words of all texts, at most ``words`` of them.

    Words are taken in classes of about equal frequency. A class that no
    longer fits is left out whole, so the driver receives no more than the
    result, whatever the number of tasks.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]):
        vocabulary, counts = WordVocabulary(shared.value), Counter()

        def totals():
            own = Counter()
            for unit, n in counts.items():
                for word in vocabulary.words(unit) if isinstance(unit, str) else ():
                    own[word] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())],
                                              ["word", "n"])

        for rows, _, _ in text_slices(batches, text, SLICE_BYTES):
            pieces, order, _ = text_pieces(vocabulary, rows.column(text))
            for piece, n in zip(pieces, np.bincount(order, minlength=len(pieces)).tolist()):
                if n:
                    counts[piece] += n
            if len(counts) > 500_000:
                yield totals()
        yield totals()

    counted = materialize(df.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                          .withColumn("class", F.floor(F.log2("n") * 64)))
    least, taken = None, 0
    for r in sorted(counted.groupBy("class").count().collect(), reverse=True):
        taken += r["count"]
        if taken > words:
            break
        least = r["class"]
    return [] if least is None else [r.word for r in counted.where(F.col("class") >= least).select("word").collect()]


def publish_transducer(spark: SparkSession, transducer: WordTransducer) -> str:
    """Write the automaton to shared storage and have Spark hand it to every machine; returns its file name."""
    name = f"words-{uuid.uuid4().hex}.fst"
    folder = scratch_path(spark, "transducer")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(transducer.to_bytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(df: DataFrame, definition: str, text: str = "text", keep: Sequence[str] | None = None,
                 lexicon: int = 60_000, output: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text (none for null), without the vocabulary's template tokens.

    ``definition`` is the vocabulary's JSON text and ``lexicon`` the number of
    frequent words to compile. Special strings inside a text become their ids.
    """
    frequent = [w.encode() for w in frequent_words(df, text, definition, lexicon)]
    ids, bounds = WordVocabulary(definition).merge(frequent)
    outputs = {w: ids[a:b].tolist() for w, a, b in zip(frequent, bounds[:-1], bounds[1:])}
    file = publish_transducer(df.sparkSession, WordTransducer.compile(outputs))
    shared = df.sparkSession.sparkContext.broadcast(definition)
    passed = [f for f in df.schema if f.name.lower() != output.lower() and (keep is None or f.name in keep)]
    schema = T.StructType([*passed, T.StructField(output, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterable[pa.RecordBatch]):
        vocabulary, transducer = WordVocabulary(shared.value), WordTransducer.map_file(SparkFiles.get(file))

        def look_up(vocabulary: WordVocabulary, words: Sequence[str | int]) -> IdTable:
            places = transducer.places([w.encode() if isinstance(w, str) else b"" for w in words])
            rest = np.flatnonzero(places < 0)
            merged = word_ids(vocabulary, [words[i] for i in rest])
            ids, known = transducer.parts["ids"], np.maximum(places, 0)
            starts = transducer.parts["starts"].astype(np.int64)
            begin, size = starts[known], starts[np.minimum(known + 1, len(starts) - 1)] - starts[known]
            begin[rest], size[rest] = len(ids) + merged.starts, merged.sizes
            return IdTable(np.concatenate((ids, merged.ids)), begin, size)

        encoder = SliceEncoder(vocabulary, look_up)
        for rows, _, _ in text_slices(batches, text, SLICE_BYTES):
            table = encoder.encode(rows.column(text))
            column = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(table.sizes))), pa.int32()),
                                              pa.array(table.ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in passed), column], schema.names)

    needed = [c for c in df.columns if c == text or c in {f.name for f in passed}]
    return df.select(*needed).mapInArrow(run, schema)


def decode_ids(df: DataFrame, definition: str, ids: str = "token_ids", keep: Sequence[str] | None = None,
               output: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids: the tokens as the vocabulary writes them, joined by blanks."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    passed = [f for f in df.schema if f.name.lower() != output.lower() and (keep is None or f.name in keep)]
    schema = T.StructType([*passed, T.StructField(output, T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]):
        tokens = pa.array(token_strings(shared.value), pa.string())
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                lists = rows.column(ids)
                written = pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), tokens.take(lists.flatten()))
                column = pc.fill_null(pc.binary_join(written, " "), "")
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in passed), column], schema.names)

    return df.select(*[c for c in df.columns if c == ids or c in {f.name for f in passed}]).mapInArrow(run, schema)
