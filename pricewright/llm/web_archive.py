"""Web archives as seekable Zstandard bundles.

Pages are written as WARC 1.1 records. A few records at a time go into one
Zstandard frame; frames are independent, and a seek table after the last one
lists their sizes (the public seekable format, which plain Zstandard readers
skip). The index names, for every record, its bundle, its frame and its place
in the unpacked frame, so one page is read by unpacking one frame.

Pages with equal payloads are stored once: the others are revisit records
that refer to it. A task writes its bundles under names of its own, and the
index lists only those of tasks that finished: a task that runs again leaves
at most files that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared_files import shared_url
from pricewright.llm.work_tables import WorkTables

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20
# Shorter payloads are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 1000
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
RECORD_TIME = "1970-01-01T00:00:00Z"

INDEX = "page_id bigint, bundle string, frame int, frame_start bigint, frame_bytes bigint, record_offset bigint, record_bytes bigint"
RECORDS = "page_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, payload_digest string, payload binary"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def one_line(text: str) -> str:
    return " ".join(text.split())


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit (with the same headers and no payload)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_name(page_id)}"]
    head += [f"WARC-Target-URI: {one_line(url)}"] if url is not None else []
    head += [f"WARC-Date: {RECORD_TIME}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an unpacked frame, or of one record cut out of it."""
    at = 0
    named = lambda name: int(name[10:-1]) if len(name) > 11 else None
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at : end - 4].decode().split("\r\n")[1:])
        body_end = end + int(head["Content-Length"])
        payload_at = data.index(b"\r\n\r\n", end) + 4
        http = dict(line.split(": ", 1) for line in data[end : payload_at - 4].decode().split("\r\n")[1:])
        revisit = head["WARC-Type"] == "revisit"
        payload = None if revisit else data[payload_at:body_end]
        digest = base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
        if not revisit and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != int(http["Content-Length"])):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield {
            "page_id": named(head["WARC-Record-ID"]),
            "record_type": head["WARC-Type"],
            "refers_to": named(head["WARC-Refers-To"]) if revisit else None,
            "url": head.get("WARC-Target-URI"),
            "payload_bytes": int(http["Content-Length"]),
            "payload_digest": digest,
            "payload": payload,
        }
        at = body_end + 4


class BundleWriter:
    """Writes one bundle, frame by frame; ``index`` holds a row for each record of the frames written."""

    def __init__(self, folder: str):
        self.url = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = pyarrow.fs.FileSystem.from_uri(self.url)
        files.create_dir(posixpath.dirname(path), recursive=True)
        self.out, self.packer = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.start, self.pending, self.places, self.pending_bytes = 0, [], [], 0
        self.index: list[dict] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, self.pending_bytes, len(record)))
        self.pending.append(record)
        self.pending_bytes += len(record)
        if self.pending_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.pending:
            return
        frame = self.packer.compress(b"".join(self.pending))
        self.out.write(frame)
        for page_id, offset, size in self.places:
            self.index.append(
                {"page_id": page_id, "bundle": self.url, "frame": len(self.frames), "frame_start": self.start}
                | {"frame_bytes": len(frame), "record_offset": offset, "record_bytes": size}
            )
        self.frames.append((len(frame), self.pending_bytes))
        self.start += len(frame)
        self.pending, self.places, self.pending_bytes = [], [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def as_table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32())] + [(c, pa.int64()) for c in ("frame_start", "frame_bytes", "record_offset", "record_bytes")])
RECORDS_ARROW = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def write_bundles(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    writer = None
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
            writer = writer or BundleWriter(folder)
            writer.add(page_id.as_py(), warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py()))
            if writer.start >= BUNDLE_BYTES:
                writer.close()
                yield as_table(writer.index, INDEX_ARROW)
                writer = None
    if writer:
        writer.close()
        yield as_table(writer.index, INDEX_ARROW)


def unpack(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompressobj().decompress(frame)


def read_frames(bundle: str) -> Iterator[bytes]:
    """Unpacked frames of a bundle, found through its seek table."""
    files, path = pyarrow.fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as source:
        size = source.size()
        source.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{bundle} has no seek table")
        source.seek(size - 9 - 8 * frames)
        sizes = list(struct.iter_unpack("<II", source.read(8 * frames)))
        source.seek(0)
        for packed, unpacked in sizes:
            frame = unpack(source.read(packed))
            if len(frame) != unpacked:
                raise ValueError(f"damaged frame in {bundle}")
            yield frame


def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.column(0).to_pylist():
            for frame in read_frames(bundle):
                yield as_table(list(parse_records(frame)), RECORDS_ARROW)


def with_payload(pages: DataFrame) -> DataFrame:
    """The pages with digest and size of their payloads."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.withColumns({"digest": F.sha1(html), "size": F.octet_length(html)})


def revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, digest, size, refers_to) of payloads that another page with a larger page_id holds too."""
    payloads = with_payload(pages.where("page_id is not null")).select("page_id", "digest", "size")
    payloads = payloads.where(F.col("size") >= least_bytes)
    shared = payloads.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return payloads.join(shared, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "digest", "size", "refers_to")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write every page of (page_id, url, html) as a record under ``folder`` and return the lazy index rows.

    Run the result once, by writing it: each run writes the bundles anew. A
    null page is an empty payload. Rows repeating a page_id are records of
    their own, each with its own payload.
    """
    pages = pages.select("page_id", "url", "html")
    known = revisits(pages, least_bytes).distinct()
    records = with_payload(pages).join(known, ["page_id", "digest", "size"], "left").select("page_id", "url", "html", "refers_to")
    return records.mapInArrow(partial(write_bundles, folder), INDEX)


def read_archive(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names; each payload is checked against its digest."""
    bundles = index.select("bundle").distinct()
    # the list is tiny, but each bundle is work for a task of its own
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read_bundles, RECORDS)


def read_page(entry) -> dict:
    """One record by its index row: unpacks only the frame that holds it."""
    files, path = pyarrow.fs.FileSystem.from_uri(entry["bundle"])
    with files.open_input_file(path) as source:
        source.seek(entry["frame_start"])
        frame = unpack(source.read(entry["frame_bytes"]))
    return next(parse_records(frame[entry["record_offset"] : entry["record_offset"] + entry["record_bytes"]]))


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared work folder, then read the bundles back; payloads stay in the bundles."""
    tables = WorkTables(spark, "web-archive")
    index = tables.write("index", write_archive(pages, shared_url(spark, tables.path("bundles"))))
    return read_archive(index).drop("payload", "url")
