"""Quality and toxicity models on held-out rows; texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricewright.llm.boosted_trees import fit_trees
from pricewright.llm.quality_classifier import score_quality
from pricewright.llm.quality_rules import COUNTS, judge_quality
from pricewright.llm.toxicity import drop_toxic, score_toxicity

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    draws = random.Random(1)
    word = lambda: "".join(draws.choice(["ba", "ke", "lo", "mi", "tu", "ra"]) for _ in range(draws.randint(1, 4)))
    texts, labels = [], []
    for i in range(600):
        words, good, toxic = [word() for _ in range(draws.randint(30, 120))], draws.random() < 0.7, draws.random() < 0.3
        if toxic:
            words[draws.randrange(len(words))] = draws.choice(["idiot", "zogfu" + word()])
        texts.append(" ".join(words if good else [w.upper() + "$$$" for w in words] if i % 2 else words[:1] * len(words)))
        labels.append((i, int(good), int(toxic and (good or i % 2 == 1))))
    return texts, labels


def test_held_out_quality_and_toxicity(spark, documents, odd_texts, corpus):
    texts, labels = corpus
    docs, known = documents(texts + odd_texts), spark.createDataFrame([*labels, (None, 1, 1), (600, None, None)], LABELS)
    for score, label in ((score_quality, 1), (score_toxicity, 2)):
        rows = score(docs, known).collect()
        assert len(rows) == len(texts) + len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
        held = [(r.score >= 0.5) == labels[r.doc_id][label] for r in rows if r.held_out and r.doc_id < len(labels)]
        assert len(held) > 80 and np.mean(held) > 0.93
    assert drop_toxic(docs, known).columns == docs.columns


def test_every_telling_stem_counts(spark, documents):
    # made-up insults that always stand together in training, and alone in the last texts
    texts = [f"calm words {i} " + "zogfu vexmor" * (i % 3 == 0) for i in range(300)] + ["calm words zogfu", "calm words vexmor", "calm words"]
    known = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], LABELS)
    rows = score_toxicity(documents(texts), known).where("doc_id >= 300").orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in rows] == [True, True, False]


def test_threats_and_disguised_insults(spark, documents, corpus):
    # abuse made up for the test
    abuse = ["ba ke what an 1d10t", "ba ke you i.d.i-o.t", "ba ke and I will kill you.", "ba ke, je vais te tuer"]
    calm = ["ba ke 1007 a.b.c", "ba ke i will see you", ""]
    texts, labels = corpus
    docs = documents(texts + abuse + calm)
    for known in (spark.createDataFrame(labels, LABELS), spark.createDataFrame([], LABELS)):
        rows = score_toxicity(docs, known).where(f"doc_id >= {len(texts)}").orderBy("doc_id").collect()
        assert [r.score >= 0.5 for r in rows] == [True] * len(abuse) + [False] * len(calm)


def test_models_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], LABELS)
    docs = documents(["a calm text", "you idiot", None])
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert [r.score >= 0.5 for r in score_toxicity(docs, none).orderBy("doc_id").collect()] == [False, True, False]
    for operator in (score_quality, score_toxicity, judge_quality):
        assert operator(documents([]), none).count() == 0


def test_quality_counts(spark, documents, odd_texts, corpus):
    texts = odd_texts + ["a b\na b\n\n \na b", "one two three four five six seven eight " * 3, "<b>#1</b> & more"]
    expected = []
    for text in (t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append([len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)])
    rows = judge_quality(documents(texts), spark.createDataFrame([], LABELS)).orderBy("doc_id").collect()
    assert [[r[c] for c in COUNTS] for r in rows] == expected
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)


def test_trees_learn_and_keep_their_trend():
    draws = np.random.default_rng(0)
    x = draws.uniform(0, 1, (2000, 3))
    y = (x[:, 0] + 0.2 * np.sin(12 * x[:, 1]) + draws.normal(0, 0.1, 2000) > 0.5).astype(float)
    model = fit_trees(x[:1500], y[:1500], np.array([1, 0, 0]))
    assert np.mean((model.scores(x[1500:]) > 0.5) == y[1500:]) > 0.85
    grid = np.repeat(x[:50], 101, 0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 101), 50)
    assert (np.diff(model.log_odds(grid).reshape(50, 101), axis=1) >= -1e-9).all()
