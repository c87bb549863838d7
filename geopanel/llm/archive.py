"""Web archives as seekable Zstandard bundles.

A bundle holds WARC records, grouped into frames that decompress on their own, and ends in a seek table. An index
maps each record to its frame and its offset inside that frame, so one record is read by unpacking one frame.
Bundles are kept as rows of a Parquet table, which any file system that Spark reaches can hold; the ``body`` of a
row is the complete file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.session import materialize
from geopanel.sources.tables import read_table

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 22
SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
BUNDLE_SCHEMA = "name string, body binary, records array<struct<record_id string, frame int, offset long, length long>>"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame that decoders skip: packed and unpacked size of every frame, then the footer."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SEEK_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, FOOTER_MAGIC)


def frame_places(body: bytes) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of each frame, from the seek table alone."""
    count, _, magic = struct.unpack("<IBI", body[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("not a seekable bundle: the seek table is missing")
    places, start = [], 0
    for packed, size in struct.iter_unpack("<II", body[len(body) - 9 - 8 * count : len(body) - 9]):
        places.append((start, packed, size))
        start += packed
    return places


def read_frame(body: bytes, frame: int) -> bytes:
    start, packed, size = frame_places(body)[frame]
    return zstandard.ZstdDecompressor().decompress(body[start : start + packed], max_output_size=size)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """One WARC record. A revisit names the record that holds its payload instead of repeating it."""
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}", "X-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload) if refers_to is None else 0),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(0x21, 0x7F))).replace("%", ""))
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return name, f"WARC/1.1\r\n{lines}\r\n".encode() + (payload if refers_to is None else b"") + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of the records that stand in ``data`` one after another."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        yield head, data[end + 4 : end + 4 + size]
        at = end + 8 + size


class _Bundle:
    def __init__(self) -> None:
        self.body, self.frames, self.records, self.waiting = bytearray(), [], [], bytearray()

    def add(self, name: str, record: bytes) -> None:
        self.records.append({"record_id": name, "frame": len(self.frames), "offset": len(self.waiting), "length": len(record)})
        self.waiting += record
        if len(self.waiting) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.waiting:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.waiting))
            self.frames.append((len(packed), len(self.waiting)))
            self.body += packed
            self.waiting = bytearray()

    def row(self) -> pa.RecordBatch:
        self.end_frame()
        body = bytes(self.body) + seek_table(self.frames)
        name = f"{hashlib.sha1(body).hexdigest()}.warc.zst"
        kind = pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([body], pa.binary()), pa.array([self.records], kind)], ["name", "body", "records"])


def write_bundles(spark: SparkSession, pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page row and return the table of bundles that was written.

    Of pages with equal content of at least ``min_revisit_bytes``, the one with the largest id is stored and the
    others revisit it; rows that repeat that id are stored too. A null page is an empty payload, a null id gets an
    empty record name, and an empty table gives no bundle. A page is never split, so a bundle is as long as
    ``BUNDLE_BYTES`` or its last page asks.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    )
    copies = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    copies = materialize(spark, copies.where("n > 1").drop("n"), "page-copies")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = _Bundle()
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, html, refers_to = (c[i].as_py() for c in batch.columns)
                bundle.add(*_record(page_id, url, html.encode(), refers_to, date))
                if len(bundle.body) >= BUNDLE_BYTES:
                    yield bundle.row()
                    bundle = _Bundle()
        if bundle.records:
            yield bundle.row()

    rows = pages.join(copies, "digest", "left").select("page_id", "url", "html", refers)
    return materialize(spark, rows.mapInArrow(archive, BUNDLE_SCHEMA), "warc-bundles")


def _page_id(name: str | None) -> int | None:
    return int(name[10:-1]) if name and len(name) > 11 else None


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundles, with the payload of those that hold one; stored payloads must match their digest."""
    from urllib.parse import unquote

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for body in batch.column("body"):
                body = body.as_py()
                for frame in range(len(frame_places(body))):
                    rows = []
                    for head, content in parse_records(read_frame(body, frame)):
                        digest, stored = head["WARC-Payload-Digest"][5:], head["WARC-Type"] == "response"
                        if stored and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
                            raise ValueError(f"record {head['WARC-Record-ID']} does not match its digest")
                        url = head.get("WARC-Target-URI")
                        rows.append((
                            _page_id(head["WARC-Record-ID"]), None if url is None else unquote(url), int(head["X-Payload-Length"]), digest,
                            head["WARC-Type"], _page_id(head.get("WARC-Refers-To")), content if stored else None,
                        ))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return bundles.select("body").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages of ``root``, read the archive back and list its records."""
    return read_bundles(write_bundles(spark, read_table(spark, root, "pages"), date)).drop("payload")
