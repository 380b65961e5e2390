"""Near duplicates: an n-gram Jaccard join by rare-first prefix filtering.

A document is its set of distinct 5-word shingles. Two documents link when
they share at least three quarters of all shingles they have.

All sets are put in one order, rare shingles first. If two sets are that
similar, they share a shingle among the first quarter of each, their prefix;
only prefixes are shuffled and joined. How frequent a shingle is comes from
counts over the whole corpus in a table of fixed size; it orders the sets but
never decides a link. Pairs are ruled out by their lengths, by where the
shared shingle stands in both sets, by how many they share there, and by
counts of both sets over ranges of the rest. What is left is verified on the
full sets, once per pair.

Groups matter here, not pairs, so large groups of near copies are not joined
each with each. First every document is compared with a few others, each the
first to hold some shingles of its prefix. Only documents that are still in different groups are
then compared with each other, which leaves no link between groups unseen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.components import smallest_reachable
from pricewright.llm.sorted_groups import shared_keys
from pricewright.llm.word_arrays import LOWER, SpanHasher, TextBlock, find_words, mixed, run_hashes, text_blocks
from pricewright.llm.work_tables import WorkTables

SHINGLE_WORDS = 5
PERCENT = 75
# Shingle counts of the whole corpus are kept in so many slots, 4 bytes each.
COUNT_BITS, COUNT_PARTS = 18, 16
# Bits that say which documents are in candidate pairs; when they fill up, more sets than needed are read.
FILTER_BITS = 1 << 25
RANGE_EDGES = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)

# Set sizes fall into classes, so many for each factor of e; only classes that can link are joined.
SIZE_CLASSES = 25

# In the first round, a document is compared with so many others; the second round leaves none out.
FIRST_TRIES = 3

PROFILE = "doc_id bigint, n_shingles bigint, set_key bigint, part int, counts binary"
MEMBERS = "shingle bigint, doc_id bigint, n int, place int"
PREFIXES = MEMBERS + ", common bigint"
STARS = MEMBERS + ", centre bigint, centre_n int, centre_place int"


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """The distinct shingles of each text, hashed; a text of fewer words has one, its whole sequence."""
    block = TextBlock(block.first, LOWER[block.data], block.bounds)
    words = find_words(block)
    each = SpanHasher(block.data)(words.start, words.end)
    shingles, found = run_hashes(each, SHINGLE_WORDS), []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            found.append(np.unique(shingles[first : last - SHINGLE_WORDS + 1]))
        else:
            found.append(run_hashes(each[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return found


def set_key(shingles: np.ndarray) -> int:
    """One number for a set, equal for equal sets."""
    return int(np.bitwise_xor.reduce(mixed(shingles * np.uint64(3) + np.uint64(len(shingles)))).view(np.int64)) if len(shingles) else 0


def slot_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of each set, then the task's shingle counts in COUNT_PARTS rows without a document."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    names = [f.split()[0] for f in PROFILE.split(", ")]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = shingle_sets(block)
            counts += np.bincount(slot_of(np.concatenate(sets)), minlength=len(counts))
            n = len(sets)
            columns = [batch.column("doc_id")[block.first : block.first + n], pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array([set_key(s) for s in sets], pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    if counts.any():
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, COUNT_PARTS)]
        empty = pa.nulls(COUNT_PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            found = np.frombuffer(zlib.decompress(counts), np.int64)
            sums[part] = sums[part] + found if part in sums else found
    if sums:
        packed = [zlib.compress(s.tobytes(), 1) for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])


def shingle_counts(profile: DataFrame) -> np.ndarray:
    """Shingle counts of the corpus per slot; a table of fixed size, whatever the corpus."""
    parts = profile.where("part is not null").select("part", "counts").repartition(COUNT_PARTS, "part").mapInArrow(add_counts, "part int, counts binary")
    found = {row["part"]: np.frombuffer(zlib.decompress(bytes(row["counts"])), np.int64) for row in parts.collect()}
    empty = np.zeros((1 << COUNT_BITS) // COUNT_PARTS, np.int64)
    return np.concatenate([found.get(part, empty) for part in range(COUNT_PARTS)])


def prefix_size(n: int) -> int:
    """How many of the first shingles of two linked sets must meet: all but the least overlap, and one."""
    return n - -(-PERCENT * n // 100) + 1


def prefix_batches(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix shingles of each distinct set that the task meets.

    ``common`` is how often the shingles of the prefix occur on average. Of a
    group of near copies, the text that the others were made from has most.
    """
    by_count = np.argsort(counts, kind="stable")
    ranks, sorted_counts = np.argsort(by_count, kind="stable").astype(np.uint64), counts[by_count]
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text")):
            rows = []
            for i, shingles in enumerate(shingle_sets(block)):
                key = (len(shingles), set_key(shingles))
                if len(shingles) and key not in seen:
                    seen.add(key)
                    order = (ranks[slot_of(shingles)] << np.uint64(64 - COUNT_BITS)) | (shingles & np.uint64((1 << (64 - COUNT_BITS)) - 1))
                    size = prefix_size(len(shingles))
                    first = np.sort(np.partition(order, size - 1)[:size]) if size < len(order) else np.sort(order)
                    common = int(sorted_counts[slot_of(first)].mean())
                    rows.append((first, *(np.full(len(first), v) for v in (ids[block.first + i], len(shingles))), np.arange(len(first)), np.full(len(first), common)))
            if rows:
                shingle, doc, n, place, common = (np.concatenate(c) for c in zip(*rows))
                columns = [pa.array(shingle.view(np.int64)), pa.array(doc.astype(np.int64)), pa.array(n.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(common)]
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "doc_id", "n", "place", "common"])


def star_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose shingle two or more documents share, each with the first document of its group."""
    return shared_keys(batches, [f.split()[0] for f in STARS.split(", ")])


def may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Length and positional filter for two sets that share the shingle at these places."""
    smaller, larger = F.least(n, other_n), F.greatest(n, other_n)
    most = F.least(place, other_place) + 1 + F.least(n - place, other_n - other_place) - 1
    return (100 * smaller >= PERCENT * larger) & ((100 + PERCENT) * most >= PERCENT * (n + other_n))


def candidate_bits(pairs: DataFrame) -> np.ndarray:
    """A bit for each document in a pair, at a place drawn from its id; of fixed size."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(place, 5).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 32 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bits


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block.first : block.first + block.size], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets link. Counts over ranges rule most pairs out before the sets are merged."""
    if not len(a) or not len(b):
        return False
    need = PERCENT * (len(a) + len(b))
    in_ranges = [np.diff(np.concatenate([[0], np.searchsorted(s, RANGE_EDGES), [len(s)]])) for s in (a, b)]
    if (100 + PERCENT) * int(np.minimum(*in_ranges).sum()) < need:
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return (100 + PERCENT) * int((b[at] == a).sum()) >= need


def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_pylist() for c in ("left", "right"))
        found = [linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.bool_())], names=["a", "b", "links"])


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the full sets of each pair; only the sets of documents in pairs are shuffled."""
    bits = candidate_bits(pairs)
    spark = docs.sparkSession
    if not bits.any():
        return spark.createDataFrame([], "a bigint, b bigint, links boolean")

    def in_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy(zero_copy_only=False)
            chosen = (bits[place >> 5] >> (place & 31).astype(np.uint32)) & 1
            yield from set_batches([batch.filter(pa.array(chosen.astype(bool)))])

    placed = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place"))
    sets = placed.mapInArrow(in_pairs, "doc_id bigint, shingles binary")
    # both sides grow with the corpus, so they are always merged by key, here and below
    left = pairs.hint("merge").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.hint("merge").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(verify_batches, "a bigint, b bigint, links boolean")


def nearest_centres(stars: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document and the few group centres with which it shares most prefix shingles."""
    met = stars.where(F.col("doc_id") != F.col("centre")).where(may_link(F.col("n"), F.col("place"), F.col("centre_n"), F.col("centre_place")))
    met = met.groupBy("doc_id", "centre").agg(F.count("*").alias("shared"), F.max("n").alias("n"), F.max("centre_n").alias("centre_n"))
    met = met.where(enough_shared(F.col("shared"), F.greatest("n", "centre_n"), F.col("n") + F.col("centre_n")))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("shared"), "centre"))
    return met.withColumn("place", place).where(F.col("place") <= FIRST_TRIES).select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))


def enough_shared(shared: Column, larger: Column, total: Column) -> Column:
    """Whether two sets can link that share so many prefix shingles, given the larger size and the sum.

    Of two sets, take the one whose prefix ends first in the common order. All
    that the sets share lies in both prefixes or in the rest of that set. So
    what its rest cannot hold must be among the shared prefix shingles.
    """
    rest = F.ceil(larger * PERCENT / 100) - 1
    return (100 + PERCENT) * (shared + rest) >= PERCENT * total


def size_class(n: Column) -> Column:
    return F.floor(F.log(n) * SIZE_CLASSES)


def partner_classes(n: Column, shared: Column) -> Column:
    """Size classes of the sets that a set can link with if it shares at most so many prefix shingles.

    It solves ``enough_shared`` for the size of the other set: first for sets
    up to the same size, then for larger ones. With few shared shingles, only
    sets of clearly other sizes are left, or none.
    """
    most = (100 + PERCENT) * (shared + F.ceil(n * PERCENT / 100) - 1) / PERCENT - n
    least = 100 * (PERCENT * n - (100 + PERCENT) * shared) / PERCENT**2
    ranges = [(n * PERCENT / 100, F.least(n, most)), (F.greatest(n, least), n * 100 / PERCENT)]
    slack = 1e-9  # for rounding at the ends
    classes = [F.when(low <= high * (1 + slack), F.sequence(size_class(low * (1 - slack)), size_class(F.greatest(low, high) * (1 + slack)))) for low, high in ranges]
    return F.array_distinct(F.concat(*[F.coalesce(c, F.array().cast("array<bigint>")) for c in classes]))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    ``component_id`` is the smallest doc_id that links reach. Case matters
    only beyond ASCII. A text without words has no shingles and no links. Rows
    without a doc_id have no component. Rows that repeat a doc_id with other
    texts are one document as far as links go.
    """
    spark: SparkSession = docs.sparkSession
    tables = WorkTables(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    profile = tables.write("profile", texts.mapInArrow(profile_batches, PROFILE))
    counts = shingle_counts(profile)
    sets = profile.where("part is null").select("doc_id", "n_shingles", "set_key")

    prefixes = named.mapInArrow(partial(prefix_batches, counts), PREFIXES).repartition("shingle")
    prefixes = prefixes.sortWithinPartitions("shingle", F.desc("common"), "doc_id").drop("common")
    stars = tables.write("stars", prefixes.mapInArrow(star_batches, STARS))
    tried = tables.write("tried", verified(named, tables.write("pairs", nearest_centres(stars).distinct())))

    # documents with equal sets link without being compared
    copies = sets.where("n_shingles > 0 and doc_id is not null")
    first = copies.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    equal = copies.join(first, ["n_shingles", "set_key"]).select("a", F.col("doc_id").alias("b")).where("a <> b")
    edges = tables.write("edges", tried.where("links").select("a", "b").unionByName(equal).distinct())
    groups = smallest_reachable(edges, tables, "first")

    pairs = across_groups(stars, groups, tables).join(tried.select("a", "b"), ["a", "b"], "left_anti")
    more = tables.write("more", verified(named, tables.write("rest", pairs)).where("links").select("a", "b"))
    if not more.isEmpty():
        groups = smallest_reachable(edges.unionByName(more), tables, "all")
    return sets.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def across_groups(stars: DataFrame, groups: DataFrame, tables: WorkTables) -> DataFrame:
    """Pairs that share a prefix shingle and are still in different groups.

    For each shingle, the group with most documents is only compared with the
    others, not within itself. And two documents only meet at their first
    shared shingle, counting from the one that fewest documents hold: if they
    link, enough shingles of both must follow it. The join itself goes by
    shingle and size class, so pages that share a template but too little else
    do not meet.
    """
    members = stars.select("shingle", "doc_id", "n", "place").join(groups.hint("merge"), "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id"))
    by_group = members.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    held = by_group.groupBy("shingle").agg(F.max_by("component", "size").alias("main"), F.count("*").alias("groups"), F.sum("size").alias("held"))
    met = members.join(held.where("groups > 1").hint("merge"), "shingle")
    following = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("held"), F.desc("shingle")))
    met = tables.write("met", met.withColumn("following", following).select("shingle", "doc_id", "n", "place", "component", "main", "following"))
    probes = met.where("component <> main").select("shingle", *[F.col(c).alias(f"p_{c}") for c in ("doc_id", "n", "place", "component", "following")])
    probes = probes.withColumn("class", F.explode(partner_classes(F.col("p_n"), F.col("p_following"))))
    pairs = probes.join(met.withColumn("class", size_class(F.col("n"))), ["shingle", "class"]).where("p_component <> component and (component = main or p_doc_id < doc_id)")
    pairs = pairs.where(may_link(F.col("p_n"), F.col("p_place"), F.col("n"), F.col("place")))
    pairs = pairs.where(enough_shared(F.least("following", "p_following"), F.greatest("n", "p_n"), F.col("n") + F.col("p_n")))
    return pairs.select(F.least("p_doc_id", "doc_id").alias("a"), F.greatest("p_doc_id", "doc_id").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id."""
    others = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
