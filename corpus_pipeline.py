"""A training corpus from raw documents, in five stages.

Toxic documents go, then exact copies, then all but one of each group of near
duplicates; the rest is mixed to the target weights of its sources and packed
into training sequences. Each stage takes the documents that the one before
it left and is stored before the next begins, so a lost executor costs no
finished stage.

Run it with ``run(spark, tables_dir)``; the folder holds ``documents.parquet``
and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm import exact_duplicates, near_duplicates, sequence_packing, source_mix, toxicity
from pricewright.llm.queries import tokenizer_path
from pricewright.llm.work_tables import WorkTables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sequence_packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the training sequences: the token ids of their pieces, in order."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = tables.write(f"stage{k}", stage(spark, docs, tables_dir))
        tables.drop(f"stage{k - 1}")
    return docs
