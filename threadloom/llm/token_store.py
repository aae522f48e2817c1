"""Token-id files with a fixed number of bits for each id.

A file holds the ids of consecutive documents:

    magic            8 bytes, ``TLTOKEN1``
    header           5 little-endian 64-bit integers: bits of an id, ids of a block, documents, ids, blocks
    document ids     64-bit integers
    document starts  64-bit integers: ids before each document, then the number of all ids
    block offsets    64-bit integers: bytes before each block, then the length of the blocks
    blocks           ids packed from their lowest bit on; each block starts at a byte

An id takes the minimum of bits that the vocabulary needs. Any range of ids can
be read by unpacking only its blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.llm.bpe_transducer import SLICE_BYTES
from threadloom.llm.shared_files import read_all, write_new
from threadloom.llm.textbatch import text_slices
from threadloom.llm.token_words import SliceEncoder, WordVocabulary
from threadloom.session import materialize, scratch_path

MAGIC = b"TLTOKEN1"
BLOCK = 4096
NO_ID = -2**63


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, one after the other without gaps, the last byte filled with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack_bits(data: np.ndarray, bits: int, number: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", number).astype(np.int64)
    single = np.unpackbits(data, count=number * bits, bitorder="little").reshape(number, bits)
    return single.astype(np.int64) @ (np.int64(1) << np.arange(bits))


def file_parts(documents: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int, block: int = BLOCK) -> list[bytes]:
    """The content of a file with these documents, each of so many ids."""
    blocks = [pack_bits(ids[i:i + block], bits) for i in range(0, len(ids), block)]
    header = np.array([bits, block, len(documents), len(ids), len(blocks)])
    starts, offsets = np.cumsum([0, *lengths]), np.cumsum([0, *map(len, blocks)])
    return [MAGIC, *(np.asarray(x).astype("<i8").tobytes() for x in (header, documents, starts, offsets)), *blocks]


class TokenFile:
    """Random access to the ids of a file's documents."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self.bits, self.block, documents, _, blocks = np.frombuffer(content, "<i8", 5, 8).tolist()
        self.documents = np.frombuffer(content, "<i8", documents, 48)
        self.starts = np.frombuffer(content, "<i8", documents + 1, 48 + 8 * documents)
        at = 56 + 16 * documents
        self.offsets = np.frombuffer(content, "<i8", blocks + 1, at)
        self.data = np.frombuffer(content, np.uint8, offset=at + 8 * (blocks + 1))

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from number ``first`` up to, not including, ``last``."""
        parts, total = [np.zeros(0, np.int64)], int(self.starts[-1])
        for b in range(first // self.block, -(-last // self.block) if last > first else 0):
            begin = b * self.block
            own = unpack_bits(self.data[self.offsets[b]:self.offsets[b + 1]], self.bits, min(self.block, total - begin))
            parts.append(own[max(0, first - begin):last - begin])
        return np.concatenate(parts)

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


def write_tokens(df: DataFrame, definition: str, folder: str | None = None, id_col: str = "doc_id", text: str = "text",
                 end_id: int | None = None, file_ids: int = 4_000_000) -> DataFrame:
    """Encode whole texts and write their ids in ascending order of ``id_col``.

    ``definition`` is the JSON text of a word-level byte-pair vocabulary;
    ``end_id`` closes every document. A null text has no ids of its own, and a
    row without an id stands first. Files end with the document that takes them
    beyond ``file_ids`` ids. Returns one row for each file: file, first_id,
    n_ids and start, the number of ids in the files before it.
    """
    folder = folder or scratch_path(df.sparkSession, "tokens")
    shared = df.sparkSession.sparkContext.broadcast(definition)
    closing = [] if end_id is None else [end_id]

    def run(batches: Iterable[pa.RecordBatch]):
        vocabulary = WordVocabulary(shared.value)
        encoder = SliceEncoder(vocabulary)
        bits = max((vocabulary.size - 1).bit_length(), *(k.bit_length() for k in closing), 1)
        held: list[tuple] = []
        size = number = 0

        def flush():
            nonlocal held, size, number
            documents, lengths, ids = (np.concatenate(x) for x in zip(*held))
            path = write_new(folder, ".tokens", file_parts(documents, lengths, ids, bits))
            row = [[path], [int(documents[0])], [number], [size]]
            held, size, number = [], 0, number + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                ["file", "first_id", "part", "n_ids"])

        for rows, _, _ in text_slices(batches, "text", SLICE_BYTES):
            table = encoder.encode(rows.column("text"))
            ids, lengths = table.ids, table.sizes
            if closing:
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            held.append((rows.column("id").to_numpy(), lengths, ids))
            size += len(ids)
            if size >= file_ids:
                yield flush()
        if held:
            yield flush()

    ordered = (df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = materialize(ordered.mapInArrow(run, "file string, first_id long, part long, n_ids long"))
    before = Window.orderBy("first_id", "part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "first_id", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read the files that ``write_tokens`` returned: (``id_col``, start, n_tokens, ids_crc32) of each document.

    start counts the ids of all documents before it, and ids_crc32 is the
    checksum of the document's ids as little-endian 32-bit integers.
    """
    names = [id_col, "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(read_all(row["file"]))
                starts = file.starts.tolist()
                sums = []
                for first in range(0, len(file.documents), 1000):
                    bounds = starts[first:first + 1001]
                    ids = file.ids(bounds[0], bounds[-1]).astype("<u4")
                    sums += [zlib.crc32(ids[a - bounds[0]:b - bounds[0]]) for a, b in zip(bounds, bounds[1:])]
                missing = file.documents == NO_ID
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.documents, pa.int64(), mask=missing), pa.array(file.starts[:-1] + row["start"]),
                     pa.array(np.diff(file.starts)), pa.array(sums, pa.int64())], names)

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")
