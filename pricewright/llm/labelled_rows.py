"""Labelled documents for training, apart from the fifth held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is in the held-out fold: CRC-32 of its id as text, modulo 5, is 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The choice depends on the ids alone. Labels other than 0 and 1 are
    ignored; where a doc_id has several labels, the larger counts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # at most max_rows rows
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
