"""Phrases whose words stand together far more often than chance would have it.

Counting every phrase of a corpus takes memory in proportion to the corpus,
though few phrases are frequent. So the texts are read twice:

1. All phrases are hashed and split by hash into partitions. Each partition
   keeps a Misra-Gries summary: where it holds too many entries, all counts
   shrink by the same amount and those at zero go. With a capacity above the
   partition's occurrences divided by ``least``, the counts shrink by less
   than ``least`` in all, so every phrase with ``least`` occurrences survives.
   Summaries merge in any order.
2. The survivors, some of them rare, form a filter of one bit per hash.
   Phrases that pass it are counted exactly, as texts.

Scores follow from the exact counts with Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.word_arrays import LOWER, SpanHasher, TextBlock, find_words, mixed, run_hashes, text_blocks
from pricewright.llm.work_tables import WorkTables
from pricewright.operators.skew import salted_join

MAX_WORDS = 5
LEAST_COUNT = 100
NO_LANGUAGE = "und"

# Words are what spaces and tabs leave over; no phrase runs across the other marks.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
IN_WORD = ~BREAKS
IN_WORD[[9, 32]] = False

# Phrase hashes that a task collects before it sends their counts on.
BUFFERED = 1 << 22
# Occurrences that a partition is meant to hold, and the fewest partitions.
PARTITION_MASS, LEAST_PARTITION_BITS = 1 << 28, 6
# The filter has 16 bits for each entry that the summaries may hold, within these bounds (128 KB to 64 MB).
LEAST_FILTER_BITS, MOST_FILTER_BITS = 20, 29

COUNTS = "part int, mass bigint, hashes binary, counts binary"
COUNTS_ARROW = pa.schema([("part", pa.int32()), ("mass", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
SLICES = "part int, bits binary"
PHRASES = "lang string, words int, phrase string, n bigint"
PHRASES_ARROW = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


class PhraseBlock:
    """The phrases of a block of texts, by length: where each begins, and its hash together with its language."""

    def __init__(self, block: TextBlock, languages: np.ndarray):
        self.data = LOWER[block.data]
        self.words = find_words(TextBlock(block.first, self.data, block.bounds), IN_WORD)
        self.word_hashes = SpanHasher(self.data)(self.words.start, self.words.end)
        self.language = languages[self.words.text]
        # words with the same stretch number have neither a mark nor the end of a text between them
        marks = np.concatenate([[0], np.cumsum(BREAKS[self.data])])[self.words.start]
        self.stretch = marks + self.words.text

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each phrase of ``length`` words."""
        hashes = run_hashes(self.word_hashes, length)
        whole = self.stretch[: len(hashes)] == self.stretch[length - 1 :]
        first = np.flatnonzero(whole)
        return first, mixed(hashes[first] ^ self.language[first])


def language_codes(languages: list[str]) -> dict[str, np.uint64]:
    """A hash for each language, the same in every task."""
    data = [np.frombuffer(language.encode(), np.uint8) for language in languages]
    return {language: SpanHasher(d)(np.array([0]), np.array([len(d)]))[0] for language, d in zip(languages, data)}


def phrase_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseBlock, list[str]]]:
    """Blocks of phrases with the language of each text."""
    codes: dict[str, np.uint64] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        codes |= language_codes(list(set(languages) - codes.keys()))
        for block in text_blocks(batch.column("text")):
            of_block = languages[block.first : block.first + block.size]
            yield PhraseBlock(block, np.array([codes[language] for language in of_block], np.uint64)), of_block


def _hash_counts(part_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase hash occurs, cut into partitions by its first bits; the next 32 bits tell phrases apart."""
    buffer, buffered = [], 0

    def flush() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        bounds = np.searchsorted(hashes >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1))
        short = ((hashes << np.uint64(part_bits)) >> np.uint64(32)).astype(np.uint32)
        rows = [
            {"part": part, "mass": int(counts[a:b].sum()), "hashes": short[a:b].tobytes(), "counts": counts[a:b].astype(np.uint32).tobytes()}
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
            if b > a
        ]
        # the masses go ahead, so that a partition knows its capacity before the counts arrive
        rows += [{"part": row["part"], "mass": -row["mass"], "hashes": None, "counts": None} for row in rows]
        return pa.RecordBatch.from_pylist(rows, schema=COUNTS_ARROW)

    for block, _ in phrase_blocks(batches):
        for length in range(1, MAX_WORDS + 1):
            hashes = block.of_length(length)[1]
            buffer.append(hashes)
            buffered += len(hashes)
        if buffered >= BUFFERED:
            yield flush()
            buffer, buffered = [], 0
    if buffered:
        yield flush()


class Summary:
    """A Misra-Gries summary: of all keys added, those that may occur ``least`` times."""

    def __init__(self, mass: int, least: int):
        self.capacity, self.least = mass // least + 1, least
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.shrunk = 0  # by how much counts may be too low
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting_keys = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.waiting_keys += len(keys)
        if self.waiting_keys > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c.astype(np.int64) for _, c in self.waiting]])
        self.waiting, self.waiting_keys = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            self.shrunk += int(excess)
            left = self.counts > excess
            self.keys, self.counts = self.keys[left], self.counts[left] - excess

    def survivors(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.shrunk >= self.least]


def _filter_slices(least: int, slice_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each partition's part of the filter: one bit for each value that its survivors' first bits take."""
    part, mass, summary = None, 0, None

    def finish() -> pa.RecordBatch:
        bits = np.zeros(1 << slice_bits, np.uint8)
        bits[summary.survivors() >> np.uint32(32 - slice_bits)] = 1
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                if part is not None:
                    yield finish()
                part, mass, summary = row["part"], 0, None
            if row["mass"] < 0:
                mass -= row["mass"]
            else:
                summary = summary or Summary(mass, least)
                summary.add(np.frombuffer(row["hashes"], np.uint32), np.frombuffer(row["counts"], np.uint32))
    if part is not None:
        yield finish()


def frequent_hash_filter(texts: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """A bit for each value of the first ``bits`` bits of a phrase hash, set for all phrases with ``least`` occurrences.

    Its size depends on that of the corpus, up to 64 MB; beyond, it lets more
    rare phrases through, which the exact counts then drop.
    """
    # a phrase needs a word and what ends it, so there are at most this many
    most = MAX_WORDS * ((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2 + 1)
    part_bits = max(LEAST_PARTITION_BITS, math.ceil(math.log2(most / PARTITION_MASS)) if most > PARTITION_MASS else 0)
    filter_bits = min(max(LEAST_FILTER_BITS, math.ceil(math.log2(16 * most / least + 1)), part_bits + 3), MOST_FILTER_BITS)
    counts = texts.mapInArrow(partial(_hash_counts, part_bits), COUNTS)
    sorted_counts = counts.repartition(1 << part_bits, "part").sortWithinPartitions("part", F.col("mass") > 0)
    slices = sorted_counts.mapInArrow(partial(_filter_slices, least, filter_bits - part_bits), SLICES)
    width = 1 << (filter_bits - part_bits - 3)
    found = np.zeros(1 << (filter_bits - 3), np.uint8)
    for row in slices.toLocalIterator():  # together one filter of bounded size
        found[row["part"] * width : (row["part"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return found, filter_bits


def gather(data: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return data[np.arange(int(sizes.sum())) + np.repeat(start - before, sizes)]


def phrase_texts(block: PhraseBlock, first: np.ndarray, length: int) -> pa.Array:
    """Phrases as texts, their words joined by single spaces."""
    words = (first[:, None] + np.arange(length)).ravel()
    start, sizes = block.words.start[words], (block.words.end - block.words.start)[words] + 1
    joined = gather(np.append(block.data, np.uint8(32)), start, sizes)
    ends = np.cumsum(sizes)
    joined[ends - 1] = 32
    bounds = np.concatenate([[0], ends.reshape(-1, length)[:, -1]])
    kept = np.ones(len(joined), bool)
    kept[bounds[1:] - 1] = False  # no space after the last word
    offsets = (bounds - np.arange(len(bounds))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(joined[kept].tobytes())])


def _count_phrases(passing: Broadcast, filter_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, how often each phrase occurs that passes the filter, and under length 0 the number of all words."""
    bits = passing.value
    for block, languages in phrase_blocks(batches):
        of_text = np.array(languages, object)
        for length in range(1, MAX_WORDS + 1):
            first, hashes = block.of_length(length)
            slot = hashes >> np.uint64(64 - filter_bits)
            through = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            _, at, counts = np.unique(hashes[through], return_index=True, return_counts=True)
            at = first[through][at]
            columns = [of_text[block.words.text[at]], np.full(len(at), length, np.int32), phrase_texts(block, at, length), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PHRASES_ARROW)], schema=PHRASES_ARROW)
        words = dict.fromkeys(languages, 0)
        for language, n in zip(languages, block.words.counts().tolist()):
            words[language] += n
        rows = [{"lang": language, "words": 0, "phrase": "", "n": n} for language, n in words.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=PHRASES_ARROW)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Exact counts of all phrases of one to five words with at least ``least`` occurrences in their language.

    (lang, words, phrase, n); rows with ``words`` 0 hold each language's
    number of words. A NULL text has no words, a NULL language is 'und'.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    found, filter_bits = frequent_hash_filter(texts, least)
    passing = docs.sparkSession.sparkContext.broadcast(found)
    counts = texts.mapInArrow(partial(_count_phrases, passing, filter_bits), PHRASES)
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _whole(c: str, digits: int) -> Column:
    return F.col(c).cast(f"decimal({digits},0)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase of two or more words with the score of its weakest cut.

    A cut splits a phrase in two; its score compares how often both parts
    stand together with how often they would by chance. Products are exact
    decimals, as they may exceed 64 bits.
    """
    key = F.concat_ws("\t", "lang", "phrase")
    known = counts.where("words > 0").select(key.alias("part"), F.col("n").alias("of_part"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    head, tail = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - words)")
    parts = cuts.withColumn("text", F.explode(F.array(*[F.struct(F.lit(is_head).alias("is_head"), of.alias("of")) for is_head, of in ((True, head), (False, tail))])))
    parts = parts.select("lang", "phrase", "words", "a", "k", "text.is_head", F.concat_ws("\t", "lang", "text.of").alias("part"))
    # many phrases begin or end with the same word
    found = salted_join(parts, known, "part").groupBy("lang", "phrase", "words", "a", "k").agg(
        F.max(F.when(F.col("is_head"), F.col("of_part"))).alias("l"), F.max(F.when(~F.col("is_head"), F.col("of_part"))).alias("r")
    )
    totals = counts.where("words = 0").select(F.col("lang").alias("of_lang"), F.col("n"))
    together = found.join(totals, F.col("lang") == F.col("of_lang")).withColumns(
        {"together": F.lit(1000).cast("decimal(4,0)") * _whole("a", 17) * _whole("n", 17), "apart": _whole("l", 19) * _whole("r", 19)}
    )
    weakest = F.min(F.struct(F.expr("together div apart").alias("score"), "k", "l", "r", "n")).alias("cut")
    return together.groupBy("lang", "phrase", "words", "a").agg(weakest).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score"
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, and
    ``n`` all words of the language. A phrase is left out if a longer one with
    at least ``covered_percent`` of its occurrences contains it. Ties go to the
    more frequent phrase, then to the smaller one.
    """
    tables = WorkTables(docs.sparkSession, "collocations")
    counts = tables.write("counts", phrase_counts(docs, least))
    longer = counts.where("words > 2").withColumn("word", F.split("phrase", " "))
    longer = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
    inside = longer.select(F.col("lang").alias("in_lang"), F.array_join(F.slice("word", F.col("first"), F.col("size")), " ").alias("inner"), "n")
    inside = inside.groupBy("in_lang", "inner").agg(F.max("n").alias("of_longer"))
    scored = scored_phrases(counts)
    covered = (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("inner")) & (F.col("of_longer") * 100 >= F.col("a") * covered_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(inside, covered, "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
