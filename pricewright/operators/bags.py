"""Bag (multiset) operators that stay balanced when one row is repeated a lot.

A single row may be copied so often that it holds a large share of a table.
Counting copies uses partial aggregation, so copies collapse on the map side
before any shuffle; re-expanding a count into rows is split into bounded
chunks that are spread over tasks, so no task or array ever holds an
unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows generated by one chunk when a count is expanded back into copies.
DEFAULT_CHUNK = 10_000


def count_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per distinct row (NULLs equal) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def replicate(df: DataFrame, count_col: Column | str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    Counts are cut into chunks of at most ``chunk`` copies; chunks are
    redistributed by a hash of the row and chunk number before they are
    expanded, so a row with a huge count is expanded by many tasks.
    """
    n = F.col(count_col) if isinstance(count_col, str) else count_col
    columns = [c for c in df.columns if c != count_col] if isinstance(count_col, str) else df.columns
    staged = df.withColumn("_n", n.cast("long")).where(F.col("_n") >= 1)
    chunked = staged.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("long")))
    ).withColumn("_len", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk)))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in columns], F.col("_chunk")))
    expanded = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
    return expanded.select(*columns)


def except_all(a: DataFrame, b: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Whole-row bag difference: a row kept max(m - n, 0) times (SQL EXCEPT ALL)."""
    b = b.select(*a.columns)
    tagged = a.withColumn("_sign", F.lit(1)).unionByName(b.withColumn("_sign", F.lit(-1)))
    counted = tagged.groupBy(*a.columns).agg(F.sum("_sign").alias("_copies"))
    return replicate(counted, "_copies", chunk)
