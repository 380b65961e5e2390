"""Joins and ordered scans that stay balanced when one key holds a large share of rows.

A hash join or a window sends every row of a key to one task. When one key
(a product, a zipcode) can hold a third of a table, that task receives a
third of the data. The operators here split such *hot* keys:

* :func:`salted_join` finds keys holding more than a share of the left
  side's rows, gives their rows a salt that spreads them over several tasks
  and replicates the matching right-side rows once per salt. The hot-key
  list is bounded (at most ``1 / share`` keys), so broadcasting it is safe.
* :func:`ordered_neighbours` gives each row its predecessor and successor in
  a per-key order without a window over the whole key: rows are windowed per
  (key, bucket), and the rows at bucket edges are completed from a small
  per-bucket summary. :func:`with_range_buckets` makes buckets of balanced
  size even when one key or one instant holds most rows.
* :func:`with_running_max` carries the greatest value so far along such ranges,
  and :func:`next_in_ranges` finds the next row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.session import stored

# Rows of one contiguous range, handled by one task.
ROWS_PER_RANGE = 1_000_000


def hot_keys(df: DataFrame, key: str, share: float, rows_per_task: int) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with the salt count each needs.

    At most ``1 / share`` keys qualify, which bounds the result's size.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.count()
    threshold = max(1, math.ceil(total * share))
    return counts.where(F.col("_rows") >= threshold).select(
        key, F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_task))).cast("int").alias("_salts")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    share: float = 0.01,
    rows_per_task: int = 1_000_000,
    hot: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``key`` that splits keys holding at least ``share`` of ``left``.

    ``how`` is 'inner' or 'left'. Rows of a hot key are spread by a hash of
    the whole row over ``ceil(rows / rows_per_task)`` salts; the right side's
    rows for that key are repeated once per salt. Other keys join as usual.
    ``hot`` may give the hot keys (``key``, ``_salts``) when they are cheaper
    to find elsewhere, for example on the input before a dedupe. With
    ``null_safe`` a NULL key matches a NULL key, as in grouping.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left' joins")
    hot = hot if hot is not None else hot_keys(left, key, share, rows_per_task)
    hot = F.broadcast(hot.withColumnRenamed(key, "_hk"))

    def attach(side: DataFrame) -> DataFrame:
        return side.join(hot, side[key].eqNullSafe(F.col("_hk")), "left").drop("_hk")

    left_cols = [F.col(c) for c in left.columns]
    salted_left = attach(left).withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*left_cols), F.col("_salts").cast("long")).cast("int")
        ),
    ).drop("_salts")
    salted_right = attach(right).withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        ),
    ).drop("_salts")
    renamed = salted_right.withColumnRenamed(key, "_rk").withColumnRenamed("_salt", "_rs")
    same_key = salted_left[key].eqNullSafe(renamed["_rk"]) if null_safe else salted_left[key] == renamed["_rk"]
    joined = salted_left.join(renamed, same_key & (salted_left["_salt"] == renamed["_rs"]), how)
    return joined.drop("_rk", "_rs", "_salt")


def ordered_neighbours(
    df: DataFrame,
    key: str,
    order: list[Column],
    bucket: Column,
    carry: list[str],
) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``carry`` columns of the rows just
    before and after each row in ``order`` within its ``key`` (NULL at the ends).

    ``order`` must be total within a key and ``bucket`` must be a
    non-decreasing function of it (for example the hour of the first order
    column). Rows are windowed per (key, bucket), so a key with many rows is
    spread over as many tasks as it has buckets; each bucket's first and last
    rows take their outer neighbour from a per-(key, bucket) summary, which
    holds one row per bucket and is windowed per key.
    """
    base = df.withColumn("_o", F.struct(*order)).withColumn("_b", bucket)
    carried = F.struct(F.col("_o"), *[F.col(c) for c in carry])

    edges = base.groupBy(key, "_b").agg(F.min(carried).alias("_first"), F.max(carried).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    edges = edges.select(
        key,
        "_b",
        F.lag("_last").over(by_bucket).alias("_before_bucket"),
        F.lead("_first").over(by_bucket).alias("_after_bucket"),
    )

    # NULL keys form a group of their own, as in the grouping above
    edges = edges.withColumnRenamed(key, "_ek").withColumnRenamed("_b", "_eb")
    same = base[key].eqNullSafe(edges["_ek"]) & base["_b"].eqNullSafe(edges["_eb"])
    joined = base.join(edges, same, "inner").drop("_ek", "_eb")
    within = Window.partitionBy(key, "_b").orderBy("_o")
    prev = F.coalesce(F.lag(carried).over(within), F.col("_before_bucket"))
    nxt = F.coalesce(F.lead(carried).over(within), F.col("_after_bucket"))
    keep = df.columns
    return joined.select(
        *keep,
        F.struct(*[prev[c].alias(c) for c in carry]).alias("_prev_s"),
        prev.isNull().alias("_first_row"),
        F.struct(*[nxt[c].alias(c) for c in carry]).alias("_next_s"),
        nxt.isNull().alias("_last_row"),
    ).select(
        *keep,
        F.when(~F.col("_first_row"), F.col("_prev_s")).alias("_prev"),
        F.when(~F.col("_last_row"), F.col("_next_s")).alias("_next"),
    )


def with_range_buckets(df: DataFrame, key: str, order: list[Column], parts: int | None = None) -> DataFrame:
    """Add ``_rb``: the index of a contiguous range of (key, order) holding a
    balanced share of the rows.

    Range partitioning samples the sort key and cuts it into ranges of about
    equal size, so one key, or one instant of one key, holding a large share
    of the rows is itself cut into many ranges. ``_rb`` never decreases along
    (key, order), which makes it a valid bucket for :func:`ordered_neighbours`.
    The result is stored so the range numbers are fixed data, not something
    a retried task could compute differently. ``parts`` should follow the
    size of the input (see :func:`range_count`).
    """
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *order)
    return stored(ranged.withColumn("_rb", F.spark_partition_id()), "ranges")


def range_count(*inputs: DataFrame) -> int:
    """How many ranges the rows of ``inputs`` need: a million rows each, but work for every core.

    Give the tables as read: their files know their row counts.
    """
    rows = sum(df.count() for df in inputs)
    return max(inputs[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_RANGE))


def with_running_max(ranged: DataFrame, key: str, order: list[Column], values: list[str], parts: int, previous: str | None = None) -> DataFrame:
    """Replace each of ``values`` by the greatest it has had so far within its ``key``, in ``order`` (NULL: none yet).

    ``ranged`` comes from :func:`with_range_buckets` with the same key, order
    and ``parts``. Each range is windowed on its own. A key that began in an
    earlier range takes over the greatest values from there; there is one such
    key per range, so what is carried over range edges stays tiny. With
    ``previous``, columns of that prefix add what each row's predecessor has.
    """
    greatest = [F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(key).alias("of"), F.col(v).alias("value")))).alias(v) for v in values]
    by_range = ranged.groupBy("_rb").agg(*greatest)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.sparkSession.range(parts).select(F.col("id").cast("int").alias("_range"))
    # keys ascend from range to range: the greatest pair before a range belongs to its first key or to an earlier one
    carried = ranges.join(by_range, F.col("_range") == F.col("_rb"), "left").select(
        "_range", *[F.max(v).over(earlier).alias(f"_carried_{i}") for i, v in enumerate(values)]
    )
    ordered = Window.partitionBy(key, "_rb").orderBy(*order)
    ends = {"": 0} if previous is None else {"": 0, previous: -1}
    within = ranged.withColumns({p + v: F.max(v).over(ordered.rowsBetween(Window.unboundedPreceding, end)) for p, end in ends.items() for v in values})
    joined = within.join(F.broadcast(carried), F.col("_rb") == F.col("_range"), "left")  # one row per range

    def total(i: int, v: str) -> Column:
        before = F.col(f"_carried_{i}")
        return F.greatest(v, F.when(before["of"].eqNullSafe(F.col(key)), before["value"]))

    added = [previous + v for v in values] if previous else []
    return joined.withColumns({p + v: total(i, p + v) for p in ends for i, v in enumerate(values)}).select(*ranged.columns, *added)


def next_in_ranges(ranged: DataFrame, key: str, order: str, parts: int) -> DataFrame:
    """Add ``_next``: the value of ``order`` in the next row of the same ``key`` (NULL: none).

    ``ranged`` holds rows of the ranges of :func:`with_range_buckets`, by the
    same key and order. The result is stored.
    """
    within = F.lead(order).over(Window.partitionBy(key, "_rb").orderBy(order))
    rows = stored(ranged.withColumn("_next", within), "next-rows")
    firsts = rows.groupBy("_rb").agg(F.min(F.struct(F.col(key).alias("of"), F.col(order).alias("value"))).alias("_first"))
    ranges = ranged.sparkSession.range(parts).select(F.col("id").cast("int").alias("_range"))
    # keys ascend from range to range: the smallest pair after a range belongs to its last key or to a later one
    later = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    following = ranges.join(firsts, F.col("_range") == F.col("_rb"), "left").select("_range", F.min("_first").over(later).alias("_after"))
    joined = rows.join(F.broadcast(following), F.col("_rb") == F.col("_range"), "left")  # one row per range
    after = F.when(F.col("_after.of").eqNullSafe(F.col(key)), F.col("_after.value"))
    return joined.withColumn("_next", F.coalesce("_next", after)).select(*rows.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``max_rows``; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df
