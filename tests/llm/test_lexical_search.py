"""Search results against scoring every document with Python's integers."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import lexical_search as search
from pricewright.llm.word_arrays import text_blocks

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, top=10):
    held = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    sizes = {doc_id: sum(c.values()) for doc_id, c in held.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held.items():
            if not sizes[doc_id]:
                continue
            m = 25 + 75 * sizes[doc_id] * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text)
                if counts[t]
            )
            scores += [(-score, doc_id)] if score > 0 else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


def made_up_texts(seed, count):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "日本", "x_y", "A-b", "the", "the", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(draw.choices(words, weights, k=draw.choice([0, 1, 4, 50, 50, 900]))) for _ in range(count)]


@pytest.mark.parametrize("top", [1, 10])
def test_search_equals_scoring_everything(spark, documents, monkeypatch, odd_texts, top):
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 7)
    texts = [*odd_texts, *made_up_texts(1, 500)]
    texts += texts[100:130]  # equal scores
    items = [*enumerate(made_up_texts(2, 16)), (16, None), (17, "..."), (18, "absent"), (19, "one two one")]
    docs = documents(texts).withColumnsRenamed({"source": "rank", "lang": "query"}).repartition(3)
    got = search.search_documents(docs, spark.createDataFrame(items + items[:2], "item_id long, text string"), top)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(enumerate(texts), items, top))


def test_given_tables_equal_scoring_everything(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    rows = lambda df: [tuple(r) for r in df.collect()]
    expected = plain_search(rows(read("documents").select("doc_id", "text")), rows(read("benchmark").select("item_id", "text")))
    assert sorted(map(tuple, search.search_documents(read("documents"), read("benchmark")).collect())) == sorted(expected)


def test_bounds_hold_and_spare_most_documents():
    texts = made_up_texts(3, 3000)
    queries = search.make_queries([(0, "w300 w301 w302"), (1, "w250 w399 été")])
    columns = [pa.array(texts[i : i + 300]) for i in range(0, len(texts), 300)]
    counts = {r["term"]: r["n"] for r in next(search._count_terms(queries, iter([pa.record_batch([pa.array(texts)], ["text"])]))).to_pylist()}
    weights = np.array([math.floor(1000 * math.log((2 * counts[-1] + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(queries.terms))])
    corpus = search.Corpus(counts[-1], counts[-2], weights)
    found = search.Search(queries, corpus, 10)
    for first, column in enumerate(columns):
        for block in text_blocks(column):
            terms_of = search.TermBlock(block)
            bounds = found.bounds(terms_of, corpus.length_factor(terms_of.sizes))
            exact = search.Search(queries, corpus, block.size)
            exact.add(np.arange(block.size), terms_of)
            for query in range(2):
                scored = exact.scores[query] > 0
                assert (bounds[query][exact.doc_ids[query][scored]] >= exact.scores[query][scored]).all()
            found.add(np.arange(block.size) + 300 * first, terms_of)
    assert found.scored < len(texts) / 3


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a c"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b"), (None, "c")], "item_id string, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in search.search_documents(docs, items).collect()]
    assert sorted(got, key=str) == [("q", 1, None), ("q", 2, 3), (None, 1, 3)]
    assert search.search_documents(docs.where("false"), items).count() == 0
    assert search.search_documents(docs, items.where("false")).count() == 0
