"""Removal of passages that another document has too, by sorted suffixes.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller doc_id. Matches never cross documents, and all are judged on
the texts as they came.

Every string of 50 bytes is represented by the smallest hash among its
substrings of 16 bytes, its key. Equal strings have equal keys, and
neighbouring strings mostly share theirs, so a document is a series of runs,
one key each. Hashes of the runs are sorted first:

- A run that a smaller document has as a whole goes as a whole.
- A key whose runs are all equal, or that only one run has, needs no more.
- The others, mostly at the edges of passages, are brought together by key
  with the text they cover, and their suffixes are sorted: strings that match
  stand next to each other. Tasks take ranges of keys and documents, in chunks
  of fixed size. Where a frequent key spans several chunks, what each chunk
  leaves open is settled by string, so no task holds a whole key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.suffix_order import common_prefix_reaches, suffix_array
from pricewright.llm.word_arrays import ODD, SpanHasher, TextBlock, mixed, text_blocks

LENGTH, SEED_LENGTH = 50, 16
LONGEST_RUN = 64
CHUNK_BYTES = 4 << 20
GROUP_BITS = np.uint64((1 << 40) - 1)
SEPARATOR = 0xFF  # in no UTF-8 text

RUNS = "key bigint, doc_id bigint, start bigint, passage binary"
SPANS = "doc_id bigint, start bigint, stop bigint"
OPEN_SPANS = SPANS + ", string bigint"


def string_keys(text: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, the smallest hash of the SEED_LENGTH-byte strings in it."""
    seeds = len(text) - SEED_LENGTH + 1
    words = np.ndarray((len(text) - 7,), "<u8", np.ascontiguousarray(text), strides=(1,))
    low = mixed(words[:seeds] * ODD + words[SEED_LENGTH - 8 : seeds + SEED_LENGTH - 8])
    width, have = LENGTH - SEED_LENGTH + 1, 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return low


@dataclass
class Runs:
    """Runs of a text's strings that share a key, at most LONGEST_RUN strings each."""

    key: np.ndarray
    start: np.ndarray
    stop: np.ndarray  # after the last byte that the run covers
    content: np.ndarray  # 64-bit hash of the bytes it covers


def short_hashes(content: np.ndarray) -> np.ndarray:
    """The upper half of the hashes: enough to choose what to compare, not to tell that runs are equal."""
    return (content >> 32).astype(np.int32)


def key_runs(block: TextBlock) -> tuple[Runs, np.ndarray]:
    """The runs of all texts of a block, at places in the block, and the first run of each text."""
    keys, starts, stops, counts = [], [], [], [0]
    for i in range(block.size):
        text = block.text(i)
        found = 0
        if len(text) >= LENGTH:
            own = string_keys(text)
            new = np.append(True, own[1:] != own[:-1])
            begun = np.flatnonzero(new)
            if len(own) > LONGEST_RUN:  # long runs of one key are cut
                place = np.arange(len(own)) - np.repeat(begun, np.diff(np.append(begun, len(own))))
                begun = np.flatnonzero(place % LONGEST_RUN == 0)
            keys.append(own[begun])
            starts.append(begun + block.bounds[i])
            stops.append(np.append(begun[1:], len(own)) + block.bounds[i] + LENGTH - 1)
            found = len(begun)
        counts.append(found)
    key, start, stop = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (keys, starts, stops))
    content = SpanHasher(block.data)(start, stop).view(np.int64)
    return Runs(key.astype(np.uint64), start, stop, content), np.cumsum(counts)


def key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, key, doc_id) of each run; copies of a text met before in the task are left out.

    Runs are only grouped by key here, so its lower bytes do: keys that agree
    in them cost a comparison. The zeros next to doc_id pack well.
    """
    seen: dict[bytes, int] = {}
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for block in text_blocks(batch.column("text")):
            runs, bounds = key_runs(block)
            docs = ids[block.first : block.first + block.size]
            fresh = np.zeros(block.size, bool)
            for i, doc in enumerate(docs.tolist()):
                digest = hashlib.blake2b(block.text(i), digest_size=16).digest()
                if seen.get(digest, doc + 1) > doc:
                    seen[digest], fresh[i] = doc, True
            chosen = np.repeat(fresh, np.diff(bounds))
            keys = (runs.key[chosen] & GROUP_BITS).view(np.int64)
            columns = runs.content[chosen], keys, np.repeat(docs, np.diff(bounds))[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["content", "key", "doc_id"])


def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, content, whole) of runs to look at, from rows sorted by key, content and doc_id.

    ``whole``: a smaller document has the run too. Otherwise the document is
    the first with this run, and its key has other runs to compare it with.
    Groups may span batches; one row is held back, however large they are.
    """
    last_key = last_content = first_doc = None
    waiting: list[tuple[int, int]] = []  # the first run of a key with no other run so far
    for batch in batches:
        if not batch.num_rows:
            continue
        content, key, doc = (column.to_numpy() for column in batch.columns)
        new_key = np.append(key[0] != last_key, key[1:] != key[:-1])
        new_run = new_key | np.append(content[0] != last_content, content[1:] != content[:-1])
        at = np.maximum.accumulate(np.where(new_run, np.arange(len(key)), -1))
        firsts = np.where(at >= 0, doc[at], -1 if first_doc is None else first_doc)
        whole = ~new_run & (doc > firsts)
        # a first run counts once its key has a second one: further runs do at once
        group = np.cumsum(new_key)
        runs_of_key = np.bincount(group, new_run, group[-1] + 1)
        open_ = new_run & (~new_key | (runs_of_key[group] > 1))
        extra = waiting if not new_key[0] and runs_of_key[group[0]] > 0 else []
        if new_key.any() or extra:
            waiting = []
        start = int(np.flatnonzero(new_key)[-1]) if new_key.any() else None
        if start is not None and runs_of_key[group[-1]] == 1:
            waiting = [(int(doc[start]), int(content[start]))]
        last_key, last_content, first_doc = key[-1], content[-1], firsts[-1]
        chosen = whole | open_
        docs = np.append(doc[chosen], np.array([d for d, _ in extra], np.int64))
        found = np.append(content[chosen], np.array([c for _, c in extra], np.int64))
        flags = np.append(whole[chosen], np.zeros(len(extra), bool))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(found), pa.array(flags)], names=["doc_id", "content", "whole"])


def among(hashes: np.ndarray, wanted: pa.ListArray, first: int, bounds: np.ndarray) -> np.ndarray:
    """Marks the runs of each text whose hash is in that text's list."""
    found = np.zeros(len(hashes), bool)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        values = wanted[first + i].values
        if values is not None and len(values) and b > a:
            found[a:b] = np.isin(hashes[a:b], values.to_numpy())
    return found


def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs to compare, with the bytes they cover."""
    for batch in batches:
        ids, wanted = batch.column("doc_id").to_numpy(), batch.column("open")
        for block in text_blocks(batch.column("text")):
            runs, bounds = key_runs(block)
            at = np.flatnonzero(among(short_hashes(runs.content), wanted, block.first, bounds))
            text = np.searchsorted(bounds, at, "right") - 1
            raw = block.data.tobytes()
            passages = [raw[a:b] for a, b in zip(runs.start[at].tolist(), runs.stop[at].tolist())]
            columns = [runs.key[at].view(np.int64), ids[block.first + text], runs.start[at] - block.bounds[text]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(passages, pa.binary())], names=["key", "doc_id", "start", "passage"])


def repeated_spans(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, passages: list[bytes]) -> pa.RecordBatch:
    """Spans of the passages whose strings also stand in a smaller document, for rows sorted by key and document.

    The first and the last key may have rows in other chunks or tasks. Their
    strings that no smaller document of this chunk has are returned too, with
    a hash by which to compare them with the other chunks' strings.
    """
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(p, len(numbers)) for p in passages])
    _, first_row = np.unique(which, return_index=True)
    text = np.frombuffer(bytes([SEPARATOR]).join(numbers), np.uint8)
    sizes = np.array([len(p) for p in numbers])
    begins = np.cumsum(sizes + 1) - sizes - 1
    strings = sizes - LENGTH + 1  # in each distinct passage
    offsets = np.cumsum(strings) - strings
    owner = np.repeat(np.arange(len(sizes)), strings)
    places = np.arange(len(owner)) - offsets[owner] + begins[owner]
    number = np.full(len(text), -1)
    number[places] = np.arange(len(places))
    # equal strings are neighbours in suffix order
    order = suffix_array(text)
    order = order[number[order] >= 0]
    same = common_prefix_reaches(text, order, LENGTH)
    at = np.flatnonzero(~same)
    least = np.empty(len(order), np.int64)
    least[number[order]] = np.repeat(np.minimum.reduceat(docs[first_row][owner[number[order]]], at), np.diff(np.append(at, len(order))))
    # for each row, its strings that a smaller document has, as runs
    count = strings[which]
    row = np.repeat(np.arange(len(which)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    string = offsets[which][row] + step
    gone = least[string] < docs[row]
    open_ = ~gone & ((keys == keys[0]) | (keys == keys[-1]))[row]
    hashes = np.zeros(len(row), np.int64)
    if open_.any():
        wanted, at = np.unique(string[open_], return_inverse=True)
        hashes[open_] = SpanHasher(text)(places[wanted], places[wanted] + LENGTH).view(np.int64)[at]
    chosen = gone | open_
    row, step, hashes, open_ = row[chosen], step[chosen], hashes[chosen], open_[chosen]
    new = np.append(True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1) | (hashes[1:] != hashes[:-1]) | (open_[1:] != open_[:-1]))[: len(row)]
    last = np.append(new[1:], True)[: len(row)]
    spans = [docs[row[new]], starts[row[new]] + step[new], starts[row[last]] + step[last] + LENGTH]
    return pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in spans), pa.array(hashes[new], mask=~open_[new])], names=["doc_id", "start", "stop", "string"])


def span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0

    def sorted_out() -> pa.RecordBatch:
        rows = pa.Table.from_batches(pending)
        return repeated_spans(*(rows[c].to_numpy() for c in ("key", "doc_id", "start")), rows["passage"].to_pylist())

    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            pending.append(batch.slice(at, 4096))
            size += pending[-1].nbytes
            if size >= CHUNK_BYTES:
                yield sorted_out()
                pending, size = [], 0
    if pending:
        yield sorted_out()


def settle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that go, from rows sorted by string and document: settled ones, and strings that a smaller document has."""
    last = first_doc = None
    for batch in batches:
        settled = batch.column("string").is_null()
        yield batch.filter(settled).select(["doc_id", "start", "stop"])
        rest = batch.filter(pc.invert(settled))
        if rest.num_rows:
            string, doc = rest.column("string").to_numpy(), rest.column("doc_id").to_numpy()
            new = np.append(string[0] != last, string[1:] != string[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            firsts = np.where(at >= 0, doc[at], doc[0] if first_doc is None else first_doc)
            last, first_doc = string[-1], firsts[-1]
            yield rest.filter(pa.array(doc > firsts)).select(["doc_id", "start", "stop"])


def cut_text(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int, int]:
    """What is left without the spans, how many bytes go, and in how many runs."""
    if not len(starts):
        return text, 0, 0
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > stops[:-1])
    starts, stops = starts[new], stops[np.append(new[1:], True)]
    kept = [text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)])]
    return b"".join(kept), int((stops - starts).sum()), len(starts)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, copies = batch.column("spans"), batch.column("is_copy").to_pylist()
        for block in text_blocks(batch.column("text")):
            runs, bounds = key_runs(block)
            whole, rows = among(runs.content, batch.column("whole"), block.first, bounds), []
            for i in range(block.size):
                text, span, own = block.text(i).tobytes(), spans[block.first + i].values, slice(bounds[i], bounds[i + 1])
                starts, stops = (np.sort(c[own][whole[own]] - block.bounds[i]) for c in (runs.start, runs.stop))
                if copies[block.first + i] and len(text) >= LENGTH:
                    starts, stops = np.array([0]), np.array([len(text)])
                elif span is not None and len(span):
                    starts, stops = np.append(starts, span.field("start").to_numpy()), np.append(stops, span.field("stop").to_numpy())
                rows.append((*cut_text(text, starts, stops), len(text)))
            kept, removed, cuts, size = zip(*rows)
            part = batch.column("doc_id")[block.first : block.first + block.size]
            columns = [part, pa.array(kept, pa.binary()), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(cuts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of each document, ``kept`` being its remaining bytes.

    Null texts are empty. Rows without a doc_id lose nothing and take nothing
    from others. Rows that repeat a doc_id do not match each other. A cut may
    fall inside a character, so what is kept is bytes, not text.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    # copies of a whole text go as a whole; they need no sorting
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    digests = named.select("doc_id", digest.alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))

    keys = named.mapInArrow(key_batches, "content bigint, key bigint, doc_id bigint").repartition("key").sortWithinPartitions("key", "content", "doc_id")
    matches = keys.mapInArrow(match_batches, "doc_id bigint, content bigint, whole boolean")
    short = F.shiftright("content", 32).cast("int")
    matches = matches.groupBy("doc_id").agg(F.collect_list(F.when(F.col("whole"), F.col("content"))).alias("whole"), F.collect_list(F.when(~F.col("whole"), short)).alias("open"))
    # both uses of the matches and of the texts read the same columns, so that Spark shuffles each only once
    matched = named.join(matches, "doc_id", "left").select("doc_id", "text", "whole", "open")
    runs = matched.mapInArrow(run_batches, RUNS)
    found = runs.repartitionByRange("key", "doc_id", "start").sortWithinPartitions("key", "doc_id").mapInArrow(span_batches, OPEN_SPANS)
    found = found.repartition(F.coalesce("string", F.xxhash64("doc_id", "start"))).sortWithinPartitions("string", "doc_id")
    spans = found.mapInArrow(settle_batches, SPANS).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    marked = matched.join(spans, "doc_id", "left").join(copies, "doc_id", "left")
    marked = marked.select("doc_id", "text", "whole", "open", "spans", F.coalesce(F.array_contains("copied", digest), F.lit(False)).alias("is_copy"))
    nothing = [F.lit(None).cast("array<bigint>"), F.lit(None).cast("array<int>"), F.lit(None).cast("array<struct<start:bigint,stop:bigint>>"), F.lit(False)]
    marked = marked.union(texts.where("doc_id is null").select("doc_id", "text", *nothing))
    return marked.mapInArrow(cut_batches, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def passage_report(docs: DataFrame) -> DataFrame:
    """Sizes before and after the cut, with a digest of what is kept."""
    return cut_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
