"""Exact copies, near copies and repeated passages against brute force, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricewright.llm import repeated_passages
from pricewright.llm.exact_duplicates import drop_duplicates, duplicate_groups, mark_duplicates
from pricewright.llm.near_duplicates import PERCENT, drop_near_duplicates, enough_shared, near_duplicate_groups, partner_classes, size_class
from pricewright.llm.repeated_passages import LENGTH, cut_repeated_passages


def test_exact_copies(spark, documents, odd_texts):
    texts = odd_texts + ["p" * 40 + end for end in "aabbc"] + ["p" * 700 + end for end in "xyx"]
    docs = documents(texts)
    got = {r.doc_id: r for r in mark_duplicates(docs).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    left = drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(plain))


def test_rows_that_repeat_a_doc_id(spark):
    rows = [(1, "a" * 50), (1, "a" * 50), (1, "b" * 50), (2, "b" * 50), (None, "a" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert duplicate_groups(docs).count() == 4
    marked = mark_duplicates(docs).collect()
    assert len(marked) == 5 and sum(r.kept for r in marked) == 3
    assert drop_duplicates(docs).count() == 3


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_components(sets):
    label = {i: i for i in range(len(sets))}
    for a in label:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return label


def test_near_copies(documents, odd_texts):
    draws = random.Random(3)
    texts = list(odd_texts)
    for _ in range(12):
        words = [draws.choice("abcdefghij") * draws.randint(1, 6) for _ in range(draws.randint(6, 120))]
        for _ in range(draws.randint(1, 9)):
            copy = list(words)
            for _ in range(draws.randint(0, 3)):
                copy[draws.randrange(len(copy))] = "Changed" + str(draws.random())
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    expected = brute_components(sets)
    docs = documents(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), c) for i, c in expected.items()}
    assert drop_near_duplicates(docs).count() == len(set(expected.values()))


def test_near_copies_of_a_late_original(documents):
    """Copies that link only through the text they were made from, which has the largest doc_id."""
    words = [f"w{k}" for k in range(400)]
    copies = []
    for i in range(40):
        changed = list(words)
        for k in range(9):
            changed[(i * 10 + k * 44) % 400] = f"new{i}x{k}"
        copies.append(" ".join(changed))
    alone = [" ".join(f"own{i}x{k}" for k in range(50)) for i in range(5)]
    got = [r.component_id for r in near_duplicate_groups(documents([*copies, *alone, " ".join(words)])).orderBy("doc_id").collect()]
    assert got == [0] * 40 + [40, 41, 42, 43, 44, 0]


def test_size_classes_hold_every_partner(spark):
    sizes = spark.range(1, 260).select(F.col("id").alias("n")).join(spark.range(1, 260).select(F.col("id").alias("m")))
    able = sizes.where("100 * least(n, m) >= 75 * greatest(n, m)").join(spark.createDataFrame([(s,) for s in (1, 2, 5, 11, 30, 65)], "shared long"))
    able = able.where(enough_shared(F.col("shared"), F.greatest("n", "m"), F.col("n") + F.col("m")))
    assert PERCENT == 75 and able.count() > 10_000
    assert able.where(~F.array_contains(partner_classes(F.col("n"), F.col("shared")), size_class(F.col("m")))).isEmpty()


def test_pages_of_one_template(documents):
    """Pages that share four fifths of their words link only where their own part is alike too."""
    template = [f"menu{k}" for k in range(160)]
    pages = [" ".join(template + [f"own{i // 2 if i > 40 else i}x{k}" for k in range(36 + i % 5)]) for i in range(60)]
    expected = brute_components([shingles(p) for p in pages])
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(pages)).collect()}
    assert got == expected and 40 < len(set(got.values())) < 60


def repeated_bytes(texts):
    """For each text, a mark per byte that a string of an earlier text covers."""
    first = {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for p in range(len(text) - LENGTH + 1):
            if first.setdefault(text[p : p + LENGTH], i) < i:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        yield text, gone


def test_a_key_in_many_chunks():
    """Passages around one frequent phrase, sorted in chunks far smaller than the phrase's share."""
    draws = random.Random(8)
    near = ["".join(draws.choice("abc") for _ in range(12)) for _ in range(40)]
    texts = [draws.choice(near) * 3 + "the same frequent phrase" + draws.choice(near) * 3 + f"{i:05}" for i in range(400)] + ["ab" * 300, "ab" * 200]
    rows = []
    for i, text in enumerate(texts):
        data = text.encode()
        rows += [(0, i, at, data[at : at + LENGTH + 20]) for at in range(0, len(data) - LENGTH + 1, 21)]
    parts = [rows[at : at + 97] for at in range(0, len(rows), 97)]
    batches = [repeated_passages.repeated_spans(*(np.array(c) for c in list(zip(*part))[:3]), [r[3] for r in part]) for part in parts]
    found = pa.Table.from_batches(batches).sort_by([("string", "ascending"), ("doc_id", "ascending")])
    got = [bytearray(len(t)) for t in texts]
    for batch in repeated_passages.settle_batches(found.to_batches(max_chunksize=50)):
        for row in batch.to_pylist():
            got[row["doc_id"]][row["start"] : row["stop"]] = b"\1" * (row["stop"] - row["start"])
    assert got == [gone for _, gone in repeated_bytes([t.encode() for t in texts])]


def test_repeated_passages(documents, odd_texts):
    draws = random.Random(5)
    passage = "".join(draws.choice("abcdefgh ") for _ in range(400))
    texts = list(odd_texts)
    for _ in range(60):
        a = draws.randrange(350)
        noise = ["".join(draws.choice("ijklé ") for _ in range(draws.randint(0, 80))) for _ in "12"]
        texts.append(passage[a : a + draws.randint(45, 130)].join(noise))
    got = {r.doc_id: r for r in cut_repeated_passages(documents(texts)).collect()}
    for i, (text, gone) in enumerate(repeated_bytes([(t or "").encode() for t in texts])):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), sum(gone), kept)
        assert got[i].n_spans == sum(g and not before for g, before in zip(gone, b"\0" + bytes(gone)))


def test_passages_with_similar_hashes_are_different(documents):
    # made up so that half of their hashes agree, and with 16 common letters
    first, second = "osynrefnlcuskvavhipgohfsxrgihuuipeuipamksosnzzxdsp", "yvzsqxzzchrxfuvouipgohfsxrgihuuipowexvqescgqhnlkxa"
    rows = cut_repeated_passages(documents([first, second, second + " again"])).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == [first.encode(), second.encode(), b" again"]


def test_empty_tables(documents):
    docs = documents([])
    for operator in (mark_duplicates, drop_duplicates, near_duplicate_groups, drop_near_duplicates, cut_repeated_passages):
        assert operator(docs).count() == 0
