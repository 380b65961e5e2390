"""Token files against plain tokenization, and random access to packed ids."""

import os
import random
import zlib

import numpy as np
import pytest

from pricewright.llm import token_files
from pricewright.llm.token_files import TokenFile, TokenFileWriter, pack_ids, read_token_digests, token_file_round_trip, unpack_ids


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_take_their_bits_and_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, np.uint32, endpoint=False) if bits < 32 else np.arange(1001, dtype=np.uint32) * 4_000_000
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_ids(packed, bits, 1001) == ids).all()


def test_any_run_of_ids_can_be_read(tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    draw = random.Random(1)
    documents = [np.array([draw.randrange(50_257) for _ in range(draw.choice([0, 1, 5, 63, 64, 700]))], "<u4") for _ in range(60)]
    writer = TokenFileWriter(f"file://{tmp_dir}/ids", 16)
    for i, ids in enumerate(documents):
        writer.add(None if i == 3 else i, ids)
    writer.close()
    file, everything = TokenFile(f"file://{tmp_dir}/ids"), np.concatenate(documents)
    assert file.size == len(everything) and file.known.tolist() == [i != 3 for i in range(60)]
    assert all((file.document(i) == ids).all() for i, ids in enumerate(documents))
    for _ in range(200):
        start, end = sorted(draw.randrange(len(everything) + 1) for _ in range(2))
        assert (file.ids(start, end) == everything[start:end]).all()


def plain_digests(rows):
    """Documents in order, tokenized one by one."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.byte_tokenizer_path())
    found, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


def test_round_trip_equals_plain_tokenization(spark, documents, odd_texts):
    texts = [*odd_texts, "don't  stop\n\n now ", " x y\u0085z", "日本語 text", "²³ 1½ ª"]
    docs = documents(texts).withColumnsRenamed({"source": "url", "lang": "file"}).repartition(5)
    got = token_file_round_trip(docs, token_files.byte_tokenizer_path()).collect()
    assert sorted(map(tuple, got)) == plain_digests(enumerate(texts))


def test_given_tables_equal_plain_tokenization(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    got = token_file_round_trip(docs, token_files.byte_tokenizer_path()).collect()
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got) == plain_digests(rows)


def test_repeated_and_missing_ids_and_bytes_that_are_not_text(spark):
    rows = [(None, "a"), (None, "b"), (5, "same"), (5, "same"), (5, "other"), (1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionAll(spark.sql("select 9L, cast(x'41ff42' as string)"))
    got = sorted(token_file_round_trip(docs, token_files.byte_tokenizer_path()).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 1, 5, 5, 5, 9]
    assert got[-1].ids_crc32 == plain_digests([(9, "A�B")])[0][3]
    assert token_file_round_trip(docs.where("false"), token_files.byte_tokenizer_path()).count() == 0


def test_files_are_read_by_several_tasks(spark, documents):
    from pricewright.llm.work_tables import WorkTables

    tables = WorkTables(spark, "token-files-test")
    files = tables.write("files", token_files.write_token_files(documents(["a b c"] * 400), tables.path("ids"), token_files.byte_tokenizer_path()))
    assert files.count() > 1
    assert read_token_digests(files).rdd.getNumPartitions() == files.count()


def test_latin_texts_are_split_as_the_tokenizer_does():
    encoder, draw = token_files.text_encoder(token_files.byte_tokenizer_path()), random.Random(4)
    codes = [*range(9, 14), *range(32, 127), *range(160, 0x250), *range(0x2010, 0x2028)]
    pieces = [*map(chr, codes), "€", *["'s", " ", "  ", "\n"] * 9]
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randrange(60)))
        assert token_files.LATIN_TEXT.fullmatch(text)
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
