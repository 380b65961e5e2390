"""Ranking documents by the words that they share with a query.

Documents are read in blocks. Each block gets bit-sliced Bloom signatures: a
document sets a few of its bits for each of its terms, and the bits are stored
by position, as one bitmap over the block's documents for each. ANDing a
term's bitmaps shows at once which documents may hold it; some do not, but
none that does is missed. The summed weights of the terms that a document may
hold, times the most that any single occurrence count of it is worth, bound
its score from above. Only documents whose bound reaches the tenth-best score
so far are scored exactly, so the result is that of scoring all of them.

Documents with similarly many distinct terms share signatures of a size made
for them. Queries are taken in groups of bounded size, each read against all
documents; the tasks send on their own best documents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.word_arrays import IS_LETTER, LOWER, SpanHasher, TextBlock, find_words, text_blocks
from pricewright.llm.work_tables import WorkTables

# Terms are runs of ASCII letters, digits and characters beyond ASCII.
IN_TERM = IS_LETTER.copy()
IN_TERM[48:58] = True

TOP = 10
QUERIES_PER_PASS = 1000
# Signature bits for each distinct term, and where the two bits of a term are read from its hash.
BITS_PER_TERM, SECOND_BIT = 8, np.uint64(22)
NO_ID = np.iinfo(np.int64).min

TERM_COUNTS = "term int, n bigint"
DOCUMENTS, ALL_TERMS = -1, -2  # rows of the counts that are not about a query's term
HITS = "query int, doc_id bigint, score bigint"


@dataclass
class Queries:
    """Some queries and their terms; each term is known by its 64-bit hash."""

    keys: list[tuple]  # the id of each query
    terms: np.ndarray  # distinct hashes, ascending
    of_query: np.ndarray  # places in ``terms``, query after query
    repeats: np.ndarray  # how often the query holds that term
    starts: np.ndarray  # where each query begins in ``of_query``

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some hashes are terms of a query, and which terms these are."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == hashes)
        return known, at[known]


class TermBlock:
    """The terms of a block of texts."""

    def __init__(self, block: TextBlock):
        data = LOWER[block.data]
        self.words = find_words(TextBlock(block.first, data, block.bounds), IN_TERM)
        self.hashes = SpanHasher(data)(self.words.start, self.words.end)
        self.sizes = self.words.counts()


def make_queries(rows: list[tuple]) -> Queries | None:
    """Queries of (id, text); those without terms find nothing and are left out."""
    found = []
    for block in text_blocks(pa.array([text for _, text in rows], pa.string())):
        terms = TermBlock(block)
        for i in np.flatnonzero(terms.sizes):
            hashes, repeats = np.unique(terms.hashes[terms.words.bounds[i] : terms.words.bounds[i + 1]], return_counts=True)
            found.append((rows[block.first + i][0], hashes, repeats))
    if not found:
        return None
    keys, hashes, repeats = zip(*found)
    terms, of_query = np.unique(np.concatenate(hashes), return_inverse=True)
    starts = np.cumsum([0, *map(len, hashes)])[:-1]
    return Queries(list(keys), terms, of_query, np.concatenate(repeats).astype(np.int64), starts)


def _count_terms(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of this task's documents hold each term of the queries, and how many documents and terms there are."""
    holding, documents, total = np.zeros(len(queries.terms), np.int64), 0, 0
    for batch in batches:
        for block in map(TermBlock, text_blocks(batch.column("text"))):
            known, term = queries.places(block.hashes)
            pairs = np.unique(block.words.text[known] * len(queries.terms) + term)
            holding += np.bincount(pairs % len(queries.terms), minlength=len(queries.terms))
            documents += int(np.count_nonzero(block.sizes))
            total += len(block.hashes)
    terms = np.flatnonzero(holding)
    columns = [pa.array([*terms, DOCUMENTS, ALL_TERMS], pa.int32()), pa.array([*holding[terms], documents, total], pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "n"])


@dataclass
class Corpus:
    """What scores need to know of the whole corpus."""

    documents: int
    terms: int
    weights: np.ndarray  # of each term of the queries

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        """How much a document's number of terms dampens their counts: 100 for average length."""
        return 25 + 75 * sizes * self.documents // self.terms


def corpus_statistics(texts: DataFrame, queries: Queries) -> Corpus:
    """Count documents, terms, and the documents that hold each term of the queries."""
    sums = texts.mapInArrow(partial(_count_terms, queries), TERM_COUNTS).groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in sums.collect()}  # no more rows than the queries have terms
    documents = counts.get(DOCUMENTS, 0)
    weight = lambda df: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    weights = np.array([weight(counts.get(term, 0)) for term in range(len(queries.terms))], np.int64)
    return Corpus(documents, max(counts.get(ALL_TERMS, 0), 1), weights)


def occurrence_worth(count: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term are worth in a document; it grows with the count."""
    return 1_000_000_000 * count // (1000 * count + 8 * length_factor)


def term_presence(bits_log2: int, document: np.ndarray, hashes: np.ndarray, documents: int, terms: np.ndarray) -> np.ndarray:
    """For each of ``terms`` and each document, 1 if the document's signature allows for the term.

    The signatures are made from (document, hash) pairs and sliced: one bitmap
    over the documents for each bit.
    """
    mask = np.uint64((1 << bits_log2) - 1)
    bits = np.zeros((1 << bits_log2, documents), bool)
    for slot in (hashes & mask, (hashes >> SECOND_BIT) & mask):
        bits[slot, document] = True
    slices = np.packbits(bits, axis=1)
    both = slices[terms & mask] & slices[(terms >> SECOND_BIT) & mask]
    return np.unpackbits(both, axis=1, count=documents)


class Search:
    """The best documents seen so far for each query."""

    def __init__(self, queries: Queries, corpus: Corpus, top: int):
        self.queries, self.corpus, self.top = queries, corpus, top
        self.scores = np.zeros((len(queries.keys), top), np.int64)
        self.doc_ids = np.full((len(queries.keys), top), np.iinfo(np.int64).max)
        self.scored = 0

    def sums(self, of_term: np.ndarray) -> np.ndarray:
        """Per query and document, the sum over the query's terms of a table of (term, document)."""
        each = of_term[self.queries.of_query] * self.queries.repeats[:, None]
        return np.add.reduceat(each, self.queries.starts, axis=0)

    def bounds(self, block: TermBlock, length_factor: np.ndarray) -> np.ndarray:
        """No document scores more than this, per query and document of the block."""
        # the last 44 bits tell the terms of one document apart; where they don't, bounds only grow
        keys = np.sort((block.words.text.astype(np.uint64) << np.uint64(44)) | (block.hashes >> np.uint64(20)))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        repeats = np.diff(np.append(first, len(keys)))
        document, hashes = (keys[first] >> np.uint64(44)).astype(int), keys[first] & np.uint64((1 << 44) - 1)
        distinct, most = np.bincount(document, minlength=len(block.sizes)), np.zeros(len(block.sizes), np.int64)
        np.maximum.at(most, document, repeats)

        found = np.zeros((len(self.queries.keys), len(block.sizes)), np.int64)
        size_class = np.ceil(np.log2(np.maximum(distinct, 1) * BITS_PER_TERM)).astype(int)
        place = np.zeros(len(distinct), int)
        for bits_log2 in np.unique(size_class[distinct > 0]):
            members = np.flatnonzero((size_class == bits_log2) & (distinct > 0))
            place[members] = np.arange(len(members))
            of_members = (size_class[document] == bits_log2)
            present = term_presence(bits_log2, place[document[of_members]], hashes[of_members], len(members), self.queries.terms >> np.uint64(20))
            found[:, members] = self.sums(present * self.corpus.weights[:, None])
        return found * occurrence_worth(most, length_factor)

    def add(self, doc_ids: np.ndarray, block: TermBlock) -> None:
        """Take the documents of a block into account."""
        if not len(block.hashes):
            return
        length_factor = self.corpus.length_factor(block.sizes)
        # an equal score can still win by a smaller id
        open_documents = (self.bounds(block, length_factor) >= np.maximum(self.scores[:, -1:], 1)).any(axis=0)
        rescored = np.flatnonzero(open_documents)
        if not len(rescored):
            return
        self.scored += len(rescored)
        place = np.cumsum(open_documents) - 1
        inside = open_documents[block.words.text]
        known, term = self.queries.places(block.hashes[inside])
        pairs, count = np.unique(place[block.words.text[inside][known]] * len(self.queries.terms) + term, return_counts=True)
        document, term = np.divmod(pairs, len(self.queries.terms))
        of_term = np.zeros((len(self.queries.terms), len(rescored)), np.int64)
        of_term[term, document] = self.corpus.weights[term] * occurrence_worth(count, length_factor[rescored][document])
        scores = np.concatenate([self.scores, self.sums(of_term)], axis=1)
        ids = np.concatenate([self.doc_ids, np.broadcast_to(doc_ids[rescored], (len(scores), len(rescored)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.top]
        self.scores, self.doc_ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _search(queries: Queries, corpus: Corpus, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = Search(queries, corpus, top)
    for batch in batches:
        doc_ids = batch.column("doc_id").fill_null(int(NO_ID)).to_numpy()
        for block in text_blocks(batch.column("text")):
            search.add(doc_ids[block.first : block.first + block.size], TermBlock(block))
    query, rank = np.nonzero(search.scores)
    doc_ids = search.doc_ids[query, rank]
    columns = [pa.array(query, pa.int32()), pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(search.scores[query, rank])]
    yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of (doc_id, text) for each item of (item_id, text): item_id, rank, doc_id, score.

    Equal scores rank by ascending doc_id, NULL first. Documents that share no
    term with an item are not returned for it, so an item may have fewer, or
    none if its text has no terms. Copies of an item count once; an id with
    several texts has a ranking for each.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "lexical-search")
    texts = docs.select("doc_id", "text")
    rows = ((row["item_id"], row["text"]) for row in items.select("item_id", "text").distinct().toLocalIterator())
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = []
    while group := list(islice(rows, QUERIES_PER_PASS)):
        queries = make_queries(group)
        if queries is None:
            continue
        hits = texts.mapInArrow(partial(_search, queries, corpus_statistics(texts, queries), top), HITS)
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(queries.keys)), f"of int, item_id {dict(items.dtypes)['item_id']}")
        named = ranked.join(F.broadcast(names), F.col("query") == F.col("of"))  # no more than QUERIES_PER_PASS rows
        found.append(tables.write(f"group{len(found)}", named.select("item_id", "rank", "doc_id", "score")))
    if found:
        return reduce(DataFrame.unionAll, found)
    return spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id bigint, score bigint")
