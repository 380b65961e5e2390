"""Files of token ids, packed to the fewest bits that the vocabulary needs.

A file holds the ids of many documents, one after the other. Ids are packed in
blocks: 50,257 different ids take 16 bits each instead of 32. Layout, all
numbers little-endian:

    blocks             each packs BLOCK_IDS ids (the last one what is left), first id in the lowest bits
    block offsets      8 bytes per block: where it begins
    document ids       8 bytes per document
    document ends      8 bytes per document: how many ids the file holds up to its end
    ids known          1 byte per document: 0 if its id is NULL
    footer             number of blocks, documents and ids (8 bytes each), bits per id (4 bytes), 4 bytes "TOKB"

Any run of ids is read by unpacking only the blocks that hold it.

Documents are put in order of doc_id, in ranges of which each becomes a file.
The list of files, with the number of ids in each, places every document in
the sequence of all ids. A task names its file anew each time it runs and the
list holds only those of tasks that finished, so a lost executor leaves at
most files that nothing refers to.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.sequence_packing import HIDDEN_BYTES, as_bytes
from pricewright.llm.shared_files import shared_url
from pricewright.llm.word_arrays import text_blocks
from pricewright.llm.work_tables import WorkTables

BLOCK_IDS = 1 << 14
FOOTER = struct.Struct("<QQQI4s")
MAGIC = b"TOKB"
END_OF_TEXT = 0
# Text that one file is made of, and ids that a reader unpacks at a time.
FILE_TEXT_BYTES = 64 << 20
READ_IDS = 1 << 20

FILES = "file int, url string, documents bigint, ids bigint"
FILES_ARROW = pa.schema([("file", pa.int32()), ("url", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
DIGESTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
DIGESTS_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below ``2 ** bits`` one after the other, the first in the lowest bits."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents to one file; only unfinished blocks and the document table stay in memory."""

    def __init__(self, url: str, bits: int):
        self.url, self.bits = url, bits
        files, path = pyarrow.fs.FileSystem.from_uri(url)
        files.create_dir(posixpath.dirname(path), recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.pending, self.waiting, self.written, self.position = [], 0, 0, 0
        self.blocks: list[int] = []
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.waiting += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.written + self.waiting)
        if self.waiting >= 16 * BLOCK_IDS:
            self._write_blocks(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate([*self.pending, np.zeros(0, "<u4")])
        for start in range(0, count, BLOCK_IDS):
            packed = pack_ids(ids[start : min(start + BLOCK_IDS, count)], self.bits)
            self.blocks.append(self.position)
            self.out.write(packed)
            self.position += len(packed)
        self.pending, self.waiting, self.written = [ids[count:]], len(ids) - count, self.written + count

    def close(self) -> None:
        self._write_blocks(self.waiting)
        known = np.array([d is not None for d in self.doc_ids], np.uint8)
        for table in (
            np.array(self.blocks, "<u8"), np.array([d or 0 for d in self.doc_ids], "<i8"), np.array(self.ends, "<u8"), known
        ):
            self.out.write(table.tobytes())
        self.out.write(FOOTER.pack(len(self.blocks), len(self.ends), self.written, self.bits, MAGIC))
        self.out.close()


class TokenFile:
    """A file of packed ids, open for reading at any place."""

    def __init__(self, url: str):
        files, path = pyarrow.fs.FileSystem.from_uri(url)
        self.source = files.open_input_file(path)
        size = self.source.size()
        blocks, documents, self.size, self.bits, magic = FOOTER.unpack(self._bytes(size - FOOTER.size, FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{url} is not a file of token ids")
        at = size - FOOTER.size - 17 * documents - 8 * blocks
        self.blocks = np.frombuffer(self._bytes(at, 8 * blocks) + struct.pack("<Q", at), "<u8").astype(np.int64)
        tables = self._bytes(at + 8 * blocks, 17 * documents)
        self.doc_ids = np.frombuffer(tables, "<i8", documents)
        self.ends = np.frombuffer(tables, "<u8", documents, 8 * documents).astype(np.int64)
        self.known = np.frombuffer(tables, np.uint8, documents, 16 * documents).astype(bool)

    def _bytes(self, start: int, count: int) -> bytes:
        return self.source.read_at(count, start)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to, but not including, ``end``."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        data = self._bytes(int(self.blocks[first]), int(self.blocks[last] - self.blocks[first]))
        # full blocks end on whole bytes, so several in a row unpack as one
        count = min(last * BLOCK_IDS, self.size) - first * BLOCK_IDS
        return unpack_ids(data, self.bits, count)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document."""
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))

    def runs(self) -> Iterator[tuple[int, int]]:
        """Documents (first, last + 1) in groups of about ``READ_IDS`` ids; a longer one is a group of its own."""
        first = 0
        while first < len(self.ends):
            start = self.ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, start + READ_IDS, "right")))
            yield first, last
            first = last


# Letters, digits and spaces of Latin script, and how the tokenizer splits such text; each piece is encoded on its own.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \xa0"
PIECE = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
LATIN_TEXT = re.compile("[\t-\r -~\xa0-ɏ‐-‧€]*")
KNOWN_PIECES, LONG_PIECE = 1 << 19, 100
# How the vocabulary writes bytes: printable ones as themselves, the others, in order, as the characters from 256 on.
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(HIDDEN_BYTES)}


class TextEncoder(dict):
    """Token ids of texts; pieces of Latin text that come again are looked up, not encoded again."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text cannot contain control tokens, only their spelling
        self.model = self.tokenizer.model
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()

    def __missing__(self, piece: str) -> bytes:
        named = piece.encode().decode("latin-1").translate(BYTE_NAMES)
        ids = as_bytes([token.id for token in self.model.tokenize(named)])
        if len(piece) <= LONG_PIECE:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if LATIN_TEXT.fullmatch(text):
            return np.frombuffer(b"".join(map(self.__getitem__, PIECE.findall(text))), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    return TextEncoder(path)


def _write_file(folder: str, tokenizer_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, writer, end = text_encoder(tokenizer_path), None, np.array([END_OF_TEXT], "<u4")
    for batch in batches:
        doc_ids = batch.column("doc_id").to_pylist()
        for texts in text_blocks(batch.column("text")):
            for i in range(texts.size):
                writer = writer or TokenFileWriter(f"{folder}/{uuid.uuid4().hex}.tokens", encoder.bits)
                text = texts.text(i).tobytes().decode(errors="replace")
                writer.add(doc_ids[texts.first + i], np.concatenate([encoder.encode(text), end]))
    if writer:
        writer.close()
        row = {"file": TaskContext.get().partitionId(), "url": writer.url, "documents": len(writer.ends), "ids": writer.written}
        yield pa.RecordBatch.from_pylist([row], schema=FILES_ARROW)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Tokenize every text of (doc_id, text) into files under ``folder``; the lazy result lists them.

    Run the result once, by storing it: each run writes the files anew. Files
    and the documents in them are in order of doc_id, NULLs first; rows that
    share a doc_id are documents of their own, in a fixed order. A NULL text
    is empty: its document is the end mark alone. Bytes that are not UTF-8
    become replacement characters.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, math.ceil(text_bytes / FILE_TEXT_BYTES))
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(files, *order).sortWithinPartitions(*order)
    return ordered.mapInArrow(partial(_write_file, shared_url(spark, folder), tokenizer_path), FILES)


def _read_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["url"])
            if file.size != row["ids"]:
                raise ValueError(f"{row['url']} is damaged")
            starts = np.concatenate([[0], file.ends[:-1]])
            for first, last in file.runs():
                origin = int(starts[first])
                ids = file.ids(origin, int(file.ends[last - 1]))
                places = zip((starts[first:last] - origin).tolist(), (file.ends[first:last] - origin).tolist())
                columns = [
                    pa.array(file.doc_ids[first:last], mask=~file.known[first:last]),
                    pa.array(starts[first:last] + row["start"]),
                    pa.array(file.ends[first:last] - starts[first:last]),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in places], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=DIGESTS_ARROW)


def read_token_digests(files: DataFrame) -> DataFrame:
    """Every document of the listed files: its place in the sequence of all ids, its length and its checksum."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInArrow(_read_digests, DIGESTS)


def token_file_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write all documents as token files in the shared work folder, then read them back."""
    tables = WorkTables(docs.sparkSession, "token-files")
    files = tables.write("files", write_token_files(docs, tables.path("ids"), tokenizer_path))
    return read_token_digests(files)


def byte_tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
