"""Reading a table in parallel ranges of a key.

Each range is a read of its own, with the range as a filter that Spark hands
to the source: a database gets it as a WHERE condition, and files whose
statistics rule a range out are skipped. The ranges are cut at quantiles of
the key, so they hold about equally many rows however unevenly the keys are
spread. Files that are not ordered by the key are read once per range, so take
few ranges there; each is read by as many tasks as its rows need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNITED_TASKS = "spark.sql.unionOutputPartitioning"
# Parallel reads of a source, unless told otherwise.
PARALLEL_READS = 4
# Rows that one task reads.
ROWS_PER_TASK = 1_000_000


def split_points(source: DataFrame, key: str, ranges: int) -> list:
    """At most ``ranges - 1`` ascending key values that cut the source into ranges of about equally many rows."""
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    found = source.agg(F.percentile_approx(key, shares, 100 * ranges)).first()[0]
    return sorted(set(found or []))


def range_filters(key: str, points: list) -> list[Column]:
    """One filter per range; together they take every row once, NULL keys with the first range."""
    k = F.col(key)
    if not points:
        return [F.lit(True)]
    between = [(k > low) & (k <= high) for low, high in zip(points, points[1:])]
    return [k.isNull() | (k <= points[0]), *between, k > points[-1]]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """While this is open, Spark runs the ranges of a read as tasks of their own.

    By default it joins inputs of one task each into a single task when it
    unites them, so that small ranges would be read one after another.
    """
    before = spark.conf.get(UNITED_TASKS, "true")
    spark.conf.set(UNITED_TASKS, "false")
    try:
        yield
    finally:
        spark.conf.set(UNITED_TASKS, before)


def read_in_ranges(source: DataFrame, key: str, ranges: int = PARALLEL_READS) -> DataFrame:
    """Every row of ``source`` once, read in at most ``ranges`` parallel ranges of ``key``.

    A key with very many rows makes its range large; that range is then read
    by more tasks. Run the result under :func:`side_by_side`.
    """
    filters = range_filters(key, split_points(source, key, ranges))
    sizes = source.agg(*[F.count_if(f).alias(str(i)) for i, f in enumerate(filters)]).first()
    reads = [source.where(f).coalesce(max(1, math.ceil(n / ROWS_PER_TASK))) for f, n in zip(filters, sizes)]
    return reduce(DataFrame.unionAll, reads)
