"""Web archives (WARC 1.1) whose records are compressed with a shared Zstandard dictionary.

The dictionary is built from archived pages. Every archive starts with it, in a
skippable frame, so that the file can be read alone; each record is a frame of
its own and can be read without the others. Pages with equal payloads are
stored once, by the page of the smallest id; the others are revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.models import hash_sample
from threadloom.llm.shared_files import read_all, write_new
from threadloom.llm.textbatch import text_slices
from threadloom.session import materialize, scratch_path

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary(pages: DataFrame, html: str = "html", size: int = 64_000, sample: int = 1_000,
                     seed: int = 5) -> bytes:
    """A dictionary from about ``sample`` pages, those with the smallest hashes; empty if they are too few to learn from.

    A page longer than 64,000 characters gives a piece of that length from
    anywhere in it, so at most 256,000 bytes a page are collected.
    """
    order = F.xxhash64(html, F.lit(seed))
    start = F.pmod(F.xxhash64(html, F.lit(seed + 1)), F.greatest(F.length(html) - 64_000, F.lit(0)) + 1).cast("int") + 1
    chosen = hash_sample(pages.where(F.length(html) > 0), order, sample)
    pieces = chosen.groupBy(order.alias("order")).agg(F.min(F.substring(html, start, F.lit(64_000))).alias("piece"))
    samples = [r.piece.encode() for r in sorted(pieces.collect())]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (ValueError, zstandard.ZstdError):
        return b""


def _record(kind: str, name: str, headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>"]
    lines += [f"{k}: {v}" for k, v in headers if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, refers_to_url: str | None,
                date: str) -> bytes:
    """The response record of a page, or its revisit record, which leaves the payload out."""
    clean = [x and re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", x) for x in (url, refers_to_url)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Date", date), ("WARC-Target-URI", clean[0]), ("Content-Type", "application/http;msgtype=response"),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    name = f"{RECORD_NAME}{'' if page is None else page}"
    if refers_to is None:
        return _record("response", name, headers, http + payload)
    headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{RECORD_NAME}{refers_to}>"),
                ("WARC-Refers-To-Target-URI", clean[1])]
    return _record("revisit", name, headers, http)


def _frames(archive: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of each frame, found from the sizes of its blocks."""
    at = 0
    while at < len(archive):
        begin = at
        if struct.unpack_from("<I", archive, at)[0] & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + struct.unpack_from("<I", archive, at + 4)[0]
        else:
            head = archive[at:at + 18]
            at += zstandard.frame_header_size(head)
            last = False
            while not last:
                block = int.from_bytes(archive[at:at + 3], "little")
                last = bool(block & 1)
                at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            at += 4 * zstandard.get_frame_parameters(head).has_checksum
        yield begin, at


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive, with nothing needed but its own bytes."""
    reader = zstandard.ZstdDecompressor()
    for begin, end in _frames(archive):
        if struct.unpack_from("<I", archive, begin)[0] == DICTIONARY_FRAME:
            if end > begin + 8:
                reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(archive[begin + 8:end]))
            continue
        head, _, rest = reader.decompress(archive[begin:end]).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url: str = "url",
                   html: str = "html", least_revisit: int = 0, date: str = "2024-01-01T00:00:00Z",
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write a record for each page and return one row (file, n_records) for each archive.

    The payload is the page in UTF-8, empty for null. Pages with equal payloads
    of at least ``least_revisit`` bytes revisit the one with the smallest id. An
    archive is closed when its records exceed ``archive_bytes`` compressed.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html"))
    dictionary = spark.sparkContext.broadcast(build_dictionary(rows))
    rows = rows.withColumn("key", F.sha1(F.encode("html", "UTF-8")))
    first = (rows.where(F.octet_length("html") >= least_revisit).groupBy("key")
             .agg(F.min(F.struct("id", "url")).alias("first"), F.max("id").alias("last"))
             .where("last > first.id").select("key", "first"))
    marked = (rows.join(first, "key", "left")
              .select("id", "url", "html", F.when(F.col("first.id") != F.col("id"), F.col("first")).alias("first"))
              .select("id", "url", "html", F.col("first.id").alias("refers_to"), F.col("first.url").alias("refers_to_url")))

    def run(batches: Iterable[pa.RecordBatch]):
        learned = dictionary.value
        writer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(learned) if learned else None, write_checksum=True)
        lead = [struct.pack("<II", DICTIONARY_FRAME, len(learned)) + learned,
                writer.compress(_record("warcinfo", "urn:archive", [("WARC-Date", date), (
                    "Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))]
        parts, size = [], 0

        def flush():
            path = write_new(folder, ".warc.zst", lead + parts)
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(parts)], pa.int64())], ["file", "n_records"])

        for slice_, _, _ in text_slices(batches, "html"):
            for r in slice_.to_pylist():
                parts.append(writer.compress(page_record(r["id"], r["url"], r["html"].encode(), r["refers_to"],
                                                         r["refers_to_url"], date)))
                size += len(parts[-1])
            if size > archive_bytes:
                yield flush()
                parts, size = [], 0
        if parts:
            yield flush()

    return materialize(marked.mapInArrow(run, "file string, n_records long"))


def read_archives(archives: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Read archives back: (``id_col``, payload_bytes, payload_digest, record_type, refers_to) of each page record.

    A response's payload must have the digest that its record names.
    """
    kinds = pa.schema([(id_col, pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").removeprefix(RECORD_NAME)
        return int(number) if number else None

    def entry(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
        return page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To"))

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for file in batch.column("file").to_pylist():
                found = [entry(h, b) for h, b in read_records(read_all(file)) if h["WARC-Type"] != "warcinfo"]
                columns = zip(*found) if found else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    spread = archives.repartition(max(1, archives.count()), "file")
    return spread.mapInArrow(run, f"`{id_col}` long, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long")
