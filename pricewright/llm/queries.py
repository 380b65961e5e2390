"""The corpus operators over a folder of tables: documents, labels, pages, conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import collocations, exact_duplicates, lexical_search, near_duplicates, quality_classifier, quality_rules, repeated_passages, sequence_packing, source_mix, token_files, toxicity, web_archive


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources by weights 1, 2, 3 takes each document."""
    mix = source_mix.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates.mark_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; from 0.3 on it counts as good."""
    scored = quality_classifier.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from the web archive written for it."""
    records = web_archive.archive_round_trip(spark, _table(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the keep-or-drop verdict of the quality rules."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their 5-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path()).drop("ids")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has too."""
    return repeated_passages.passage_report(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; from 0.5 on it counts as toxic."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as it reads back from files of bit-packed token ids."""
    return token_files.token_file_round_trip(_table(spark, tables_dir, "documents"), token_files.byte_tokenizer_path())


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most tellingly."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
