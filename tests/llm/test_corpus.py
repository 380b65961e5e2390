"""Mixing, packing, archives and chat format: exact round trips on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from pricewright.llm.chat_format import conversation_digests, format_conversations, read_conversations
from pricewright.llm.sequence_packing import WordTokenizer, as_bytes, pack_documents, packing_plan
from pricewright.llm.source_mix import mix_documents, mix_sources, source_targets
from pricewright.llm.web_archive import archive_round_trip, read_page, write_archive


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 0), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, F.lit(1.0)).collect()}
    assert got == {"a": 85.0, "b": 30.0, "c": 0.0, None: 85.0}


def test_mix_takes_what_it_aims_for(documents, odd_texts):
    texts = odd_texts + ["word " * (1 + i % 90) for i in range(900)]
    sources = [None if i % 5 == 0 else "abc"[i % 3] for i in range(len(texts))]
    docs = documents(texts, sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(mix_sources(docs).collect())
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source, r.target] += r.size * r.copies
    small = {k: v for k, v in taken.items() if k[0] != "a"}  # source a holds the two long texts
    assert all(abs(words - target) <= 0.05 * target for (_, target), words in small.items())
    assert mix_documents(docs).count() == sum(r.copies for r in rows)
    assert mix_sources(documents([])).count() == 0


def test_packing_plan_fills_sequences_without_gaps():
    counts = {1: 40, 3: 7, 5: 11, 6: 9, 10: 4}
    filled = defaultdict(list)
    for length, _, pieces, first, offset in packing_plan(counts, 10):
        for k in range(pieces):
            filled[first + k].append((offset, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 10
    assert len(filled) == -(-sum(n * c for n, c in counts.items()) // 10)


def test_packed_ids_are_those_of_the_tokenizer(documents, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts + ["It's 10,000. Don't STOP, now... ok? É.,", "x.y ,. 0 00 a0b <s>"]
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(i, k, 2048 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(np.split(ids, range(2048, len(ids), 2048)))]
    rows = pack_documents(documents(texts), path).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    assert pack_documents(documents([]), path).count() == 0


def test_packed_sequences_hold_the_ids_of_all_documents(documents, odd_texts, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(odd_texts * 3)
    pack_documents(docs, path).write.parquet(f"{tmp_dir}/packed")
    sequences, texts = defaultdict(bytes), defaultdict(dict)
    rows = docs.sparkSession.read.parquet(f"{tmp_dir}/packed").collect()
    for r in rows:  # as they were written
        assert r.offset * 4 == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += r.ids
    for r in rows:
        texts[r.doc_id][r.piece] = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    assert max(map(len, sequences.values())) <= 4 * 2048
    tokenizer = WordTokenizer(path)
    for doc_id, text in enumerate(odd_texts * 3):
        assert b"".join(ids for _, ids in sorted(texts[doc_id].items())) == tokenizer.encode(text or "") + as_bytes([0])


def test_word_ids_match_the_tokenizer_on_random_texts():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(5)
    every = [chr(c) for c in [*range(0x250), *range(0x2010, 0x2030), 0x301, 0x3A3, 0x4E00, 0x1F600]]
    usual = list("etaoinshrdlu    ..,'stmved019éß“”-\n\xa0")
    for k in range(6000):
        text = "".join(draw.choices(every if k % 3 == 0 else usual, k=draw.randrange(80)))
        assert tokenizer.encode(text) == as_bytes(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids), ascii(text)


def test_archive_round_trip(spark, tmp_dir):
    body = "<p>é</p>" * 200
    pages = [(1, "http://a/", body), (2, None, body), (3, "http://c/\r\nX: y", "short"), (4, "d", "short"), (5, "e", None), (None, "f", body), (7, "g", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_round_trip(spark, df).collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    index = {r.page_id: r for r in write_archive(df, f"file://{tmp_dir}").collect()}
    assert read_page(index[2])["payload"] == body.encode() and read_page(index[1])["refers_to"] == 2


def test_archive_keeps_each_payload_of_a_repeated_page(spark):
    shared, own = "<p>a</p>" * 200, "<p>b</p>" * 200
    df = spark.createDataFrame([(1, "a", shared), (1, "b", own), (2, "c", shared)], "page_id long, url string, html string")
    got = {(r.page_id, r.payload_digest): r.refers_to for r in archive_round_trip(spark, df).collect() if r.record_type == "revisit"}
    assert got == {(1, hashlib.sha1(shared.encode()).hexdigest()): 2}


def test_chat_format_is_reversible(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s> \\ <s><t>\\", "", None, "line\nbreak 😀"]
    rows = [(1, i, "user" if i < 2 else "assistant", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    got = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert [t.text for t in got[1].turns] == [t or "" for t in texts]
    assert got[1].loss_texts == [t or "" for t in texts[2:]]
    assert [tuple(t) for t in got[2].turns] == [("", "x"), ("", "x")]
    assert {r.conv_id: r.formatted for r in formatted.collect()}[1].count("<s>") == 2  # one block per role
    assert format_conversations(turns.limit(0)).count() == 0


def test_long_conversations_have_the_digests_of_their_turns(spark):
    # made-up turns, some with the template's own marks, some beginning with a byte-order mark
    texts = ["</s><s>user", "\ufeffmark", "😀 é", "", "plain <t> text"]
    turns = [(1, i, "assistant" if i % 3 else "user", texts[i % 5] + str(i % 7)) for i in range(1000)] + [(2, 0, "assistant", "\ufeff")]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        mine = [(role, text) for conv, _, role, text in turns if conv == r.conv_id]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(mine), digest("".join(f"{role}\n{text}\n" for role, text in mine)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
