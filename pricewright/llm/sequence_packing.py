"""Best-fit packing of tokenized documents into training sequences.

Documents are tokenized and, where longer than a sequence, cut into pieces.
Packing works in bulk-synchronous rounds: pieces and open gaps are sorted by
size, every piece looks up its successor (the smallest gap that holds it),
longer pieces win where several want the same gap, the gaps are updated, and
the next round begins.

Pieces of one length are interchangeable, and so are gaps of one size. So the
rounds run on counts per size: at most one entry per possible length, however
many documents there are. Each piece then finds its place by its rank among
the pieces of its length. Those ranks are counted where the pieces are
written; no task and no group ever holds all pieces of a length.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.work_tables import WorkTables
from pricewright.llm.word_arrays import text_blocks

CAPACITY = 2048
END_OF_TEXT = 0
# How the tokenizer's vocabulary marks tokens that end a word.
WORD_END = "</w>"
# Longer words are left to the tokenizer, whose time does not grow with their square.
SHORT_WORD = 100

# Lower-case letters and digits of Latin script, and how the tokenizer splits text into words.
LETTERS, DIGITS = "a-zªµºß-öø-ɏ", "0-9²³¹¼½¾"
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\\s{LETTERS}{DIGITS}]+")
# Characters beyond Latin script and common punctuation, and the start of the tokenizer's special tokens.
OTHER_TEXT = re.compile("[^\t-\r -~\u00a0-\u024f\u2010-\u2027\u20ac]|<\\|")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, block int, place bigint"
PIECES_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    + [("ids", pa.binary()), ("block", pa.int32()), ("place", pa.int64())]
)


def token_bytes(token: str) -> bytes:
    """The bytes that a token stands for, a space for the end of a word.

    Byte-level vocabularies write printable bytes as themselves, and the others, in order, as the characters from 256 on.
    """
    return bytes(HIDDEN_BYTES[ord(c) - 256] if ord(c) > 255 else ord(c) for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)


HIDDEN_BYTES = [*range(33), *range(127, 161), 173]


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, for a byte-level tokenizer with word ends that drops white space and case.

    Ids of its vocabulary grow in the order in which merges apply, so they
    serve as ranks for a faster merge. That takes texts in Latin script; the
    tokenizer itself takes all others.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ranks = {token_bytes(token): id_ for token, id_ in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.merges = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        lower = text.lower()
        if not OTHER_TEXT.search(lower):
            words = WORD.findall(lower)
            if max(map(len, words), default=0) <= SHORT_WORD:
                return as_bytes(self.merges.encode_ordinary(" ".join([*words, ""])))
        return as_bytes(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    return WordTokenizer(path)


def cut_texts(path: str, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, block = word_tokenizer(path), TaskContext.get().partitionId()
    seen, end = defaultdict(int), as_bytes([END_OF_TEXT])
    for batch in batches:
        for texts in text_blocks(batch.column("text")):
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id")[texts.first : texts.first + texts.size].to_pylist()):
                ids = tokenizer.encode(texts.text(i).tobytes().decode(errors="replace")) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, part, block, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES_ARROW)], schema=PIECES_ARROW)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each document, its end marked by id 0.

    A null text is empty and has one piece, the end mark. ``block`` and
    ``place`` number the pieces of each length within a task; store the result
    before packing it, so that these numbers stay.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(cut_texts, tokenizer_path, capacity), PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Rows of (length, first rank, pieces, first sequence, offset): piece number
    ``first rank + i`` of that length goes to sequence ``first sequence + i``.
    """
    left, ranks = {n: c for n, c in counts.items() if c}, defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size -> runs of (first sequence, sequences)
    plan, sequences = [], 0

    def put(length: int, gap: int, pieces: int, opened: dict) -> None:
        while pieces:
            first, size = gaps[gap].pop()
            used = min(size, pieces)
            if size > used:
                gaps[gap].append((first + used, size - used))
            plan.append((length, ranks[length], used, first, capacity - gap))
            ranks[length] += used
            left[length] -= used
            pieces -= used
            if gap > length:
                opened[gap - length].append((first, used))
        if not gaps[gap]:
            del gaps[gap]

    while left:
        # shorter pieces wait: they still fit into what the longer ones leave
        longest = max(left)
        wave = np.array(sorted((n for n in left if 2 * n > longest), reverse=True))
        sizes, opened = np.array(sorted(gaps)), defaultdict(list)
        successor = np.searchsorted(sizes, wave)
        for length, at in zip(wave.tolist(), successor.tolist()):
            if at < len(sizes) and (gap := int(sizes[at])) in gaps:
                put(length, gap, min(left[length], sum(n for _, n in gaps[gap])), opened)
        if successor[0] == len(sizes):  # no gap holds the longest pieces: they open sequences, filled with their like
            length, each = longest, capacity // longest
            new = -(-left[length] // each)
            gaps[capacity].append((sequences, new))
            sequences += new
            put(length, capacity, min(new, left[length]), opened)
        for gap, runs in opened.items():
            gaps[gap].extend(runs)
        left = {n: c for n, c in left.items() if c}
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored pieces; their other columns stay.

    Sequences are filled from offset 0 without gaps between pieces.
    """
    spark = pieces.sparkSession
    # at most ``capacity`` rows
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    places = spark.createDataFrame(plan or [], "of_length long, first_rank long, pieces long, first_sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    blocks = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # one row of at most ``capacity`` numbers for each task that wrote pieces: the pieces, with their ids, stay where they are
    blocks = blocks.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    ranked = pieces.join(F.broadcast(blocks), "block").withColumn("rank", F.col("before")[F.col("length")] + F.col("place"))
    # the plan's size depends on the capacity alone
    here = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    placed = ranked.join(F.broadcast(places), here)
    kept = [c for c in pieces.columns if c not in ("block", "place")]
    return placed.select(*kept, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences, as rows of their pieces: each with its place, its token ids and their checksum.

    ``ids`` holds little-endian unsigned 32-bit numbers. The pieces of a
    sequence follow each other in one partition, so their ids, strung together
    as they are read, are the sequence.
    """
    tables = WorkTables(docs.sparkSession, "sequence-packing")
    pieces = tables.write("pieces", tokenized_pieces(docs, tokenizer_path, capacity), compression="zstd")
    packed = pack_pieces(pieces, capacity).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")
