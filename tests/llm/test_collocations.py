"""Phrase mining against plain counting with Python's integers."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricewright.llm import collocations as mining


def plain_collocations(rows, least, top=2000):
    """(lang, rank, phrase, a, l, r, n, score), from counts of every phrase."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and frequent[(p[0], *p[i:j])] <= a}
    ranked = []
    for p, a in frequent.items():
        cuts = [(1000 * a * n[p[0]] // (f[p[:k]] * f[p[0], *p[k:]]), k) for k in range(2, len(p))]
        score, k = min(cuts)
        if p not in covered:
            ranked.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[:k]], f[p[0], *p[k:]]))
    found, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(ranked):
        rank[lang] += 1
        if rank[lang] <= top:
            found.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return found


def made_up_texts(seed, texts=120):
    draw = random.Random(seed)
    words = ["the", "The", "of", "a", "new", "york", "New", "city", "été", "x-1", "<b>", "😀", *[f"w{i}" for i in range(60)]]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " \x0b", ";x"]
    phrases = ["new york city hall", "of the", "a b a b a b", "once upon a time there"]
    rows = []
    for i in range(texts):
        parts = [draw.choice(phrases) if draw.random() < 0.15 else draw.choice(words) for _ in range(draw.choice([0, 3, 80, 300]))]
        rows.append((draw.choice(["en", "en", "en", "fr", None, "und"]), "".join(p + draw.choice(marks) for p in parts)))
    return rows + [("en", None), (None, ""), ("de", "only one")] + rows[:10]


@pytest.mark.parametrize("least, top", [(20, 2000), (5, 7)])
def test_mining_equals_plain_counting(spark, monkeypatch, least, top):
    monkeypatch.setattr(mining, "BUFFERED", 1000)
    rows = made_up_texts(least)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(6)
    got = mining.collocations(docs, least, top=top).collect()
    expected = plain_collocations(rows, least, top)
    assert len(expected) > 10
    assert sorted(map(tuple, got)) == sorted(expected)


def test_given_documents_equal_plain_counting(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    expected = plain_collocations(((r.lang, r.text) for r in docs.select("lang", "text").collect()), 100)
    assert expected and sorted(map(tuple, mining.collocations(docs).collect())) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_a_small_summary_keeps_every_frequent_key(seed):
    draw = np.random.default_rng(seed)
    keys = np.concatenate([draw.integers(0, 1 << 31, 50_000), np.repeat(np.arange(40), draw.integers(80, 130, 40))]).astype(np.uint32)
    keys = draw.permutation(keys)
    summary = mining.Summary(len(keys), 100)
    for part in np.array_split(keys, 30):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= 100]) <= set(summary.survivors())
    assert summary.shrunk < 100


def test_scores_may_pass_64_bits(spark):
    n = 10**15
    rows = [("en", 0, "", n), ("en", 1, "a", 3 * 10**12), ("en", 1, "b", 10**12 + 7), ("en", 2, "a b", 10**12)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    assert mining.scored_phrases(counts).first().score == 1000 * 10**12 * n // (3 * 10**12 * (10**12 + 7))


def test_texts_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert mining.collocations(docs).count() == 0
    assert mining.collocations(docs.where("false")).count() == 0
