"""As-of joins: each row with the version of its key that was in force at the row's time.

Both histories may be skewed: one key can hold a large share of the rows and
of the versions. Rows and versions are therefore put in one order of (key,
time) and cut into ranges of balanced size, so a busy key, or even one busy
instant, is spread over many tasks, and each row takes the last version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.skew import with_range_buckets, with_running_max


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, parts: int) -> DataFrame:
    """``rows`` with the columns of their key's version at their time, or NULLs if there was none.

    ``versions`` has ``key``, ``time`` (when the version begins; NULL: it was
    always there) and the columns to add, at most one row per key and time. A
    version that begins at a row's own time counts. ``parts`` is the number of
    ranges (see :func:`pricewright.operators.skew.range_count`).
    """
    added = [c for c in versions.columns if c not in (key, time)]
    # versions compare by time, so the greatest so far is the one in force
    marked = versions.select(key, time, F.struct(time, *added).alias("_version"), F.lit(False).alias("_is_row"))
    events = rows.withColumn("_is_row", F.lit(True)).unionByName(marked, allowMissingColumns=True)
    others = [F.col(c) for c in rows.columns if c not in (key, time)]
    order = [F.col(time), F.col("_is_row")]  # at one instant, versions come before rows
    ranged = with_range_buckets(events, key, [*order, *others], parts)
    joined = with_running_max(ranged, key, order, ["_version"], parts).where("_is_row")
    return joined.select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in added])
