"""Input that no operator should stumble over: clashing column names, repeated ids, bytes that are not text."""

import os

from pricewright.llm import repeated_passages, sequence_packing, source_mix, toxicity, web_archive


def test_other_columns_may_have_any_name(spark, documents):
    docs = documents(["one two three"] * 30, ["a", "b", "c"] * 10)
    for name in ("taken_id", "taken_source", "copies", "taken copies", "copy", "document"):
        mixed = source_mix.mix_documents(docs.withColumnRenamed("n_chars", name))
        assert mixed.columns == [*docs.columns[:-1], name] and mixed.count() > 0
    pages = spark.createDataFrame([(1, "u", "x" * 2000, "y"), (2, "v", "x" * 2000, "z")], "page_id long, url string, html string, refers_to string")
    for name in ("refers_to", "digest", "size"):
        records = web_archive.archive_round_trip(spark, pages.withColumnRenamed("refers_to", name)).collect()
        assert sorted((r.page_id, r.refers_to) for r in records) == [(1, 2), (2, None)]


def test_archives_are_read_by_several_tasks(spark, tmp_dir):
    from pricewright.llm.work_tables import WorkTables

    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50) as html").repartition(4)
    index = WorkTables(spark, "archive-test").write("index", web_archive.write_archive(pages, f"file://{tmp_dir}"))
    bundles = index.select("bundle").distinct().count()
    assert bundles > 1 and web_archive.read_archive(index).rdd.getNumPartitions() == bundles


def test_a_repeated_id_with_two_copied_texts_stays_two_rows(spark):
    texts = ["a first text " * 9, "another, second text " * 9]
    rows = [(1, texts[0]), (2, texts[1]), (5, texts[0]), (5, texts[1])]
    report = repeated_passages.passage_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in report) == sorted((i, len(t)) for i, t in rows)
    assert all(r.n_removed == r.n_bytes for r in report if r.doc_id == 5)


def test_bytes_that_are_not_text(spark, documents):
    broken = spark.sql("select 100L as doc_id, cast(x'41ff42' as string) as text, 'en' as lang, 'a' as source, 3L as n_chars")
    docs = documents(["a b c", "d e f"]).unionAll(broken)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert sequence_packing.pack_documents(docs, path).count() == 3
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(3)], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 3
