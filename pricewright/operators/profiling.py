"""Profiles and summaries: measure quality, feature statistics, zipcode prices,
approximate quantiles and distinct counts, and repeated product names.

Every summary is a grouped or global aggregation with partial (map-side)
aggregation, so a large group (one zipcode, one name) never concentrates
rows in one task. Approximate answers use Spark's sketch aggregates
(``percentile_approx`` and theta sketches).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.measures import MEASURE_COLUMNS, measure_class, parse_measure
from pricewright.functions.names import with_name_key
from pricewright.functions.pricing import gross_price
from pricewright.operators.features import FEATURES, LABEL
from pricewright.operators.pricing import distinct_clean
from pricewright.operators.skew import salted_join
from pricewright.session import checkpointed

# Rank accuracy of percentile_approx: the relative rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Theta sketch size for distinct counts: exact below 2^16 keys, about 0.4% error above.
THETA_LG_ENTRIES = 16
# Largest per-group table that is broadcast (checked by counting it first).
BROADCAST_GROUPS = 100_000
# Candidate quantile levels on each side of a target quantile.
CANDIDATE_STEPS = 50
# How far candidate levels reach, in multiples of the allowed tolerance.
CANDIDATE_REACH = 5


def _stack(pairs: list[tuple[str, list]], names: list[str]) -> str:
    parts = []
    for label, exprs in pairs:
        parts.append(f"'{label}'")
        parts.extend(exprs)
    return f"stack({len(pairs)}, {', '.join(parts)}) as ({', '.join(names)})"


def measure_parse_report(products: DataFrame, measures=MEASURE_COLUMNS) -> DataFrame:
    """Per measure column: rows that are NULL, empty, unparsable or parsed, and the parsed range.

    All four columns are profiled in one aggregation and then unpivoted.
    """
    aggs = []
    for m in measures:
        cls = measure_class(m)
        v = parse_measure(m)
        aggs += [
            F.count(F.lit(1)).alias(f"{m}__rows"),
            F.count(F.when(cls == "null", 1)).alias(f"{m}__null"),
            F.count(F.when(cls == "empty", 1)).alias(f"{m}__empty"),
            F.count(F.when(cls == "unparsable", 1)).alias(f"{m}__unparsable"),
            F.count(F.when(cls == "parsed", 1)).alias(f"{m}__parsed"),
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
        ]
    wide = products.agg(*aggs)
    suffixes = ["rows", "null", "empty", "unparsable", "parsed", "min", "max"]
    stacked = wide.selectExpr(
        _stack(
            [(m, [f"`{m}__{s}`" for s in suffixes]) for m in measures],
            ["measure", "rows", "null_rows", "empty_rows", "unparsable_rows", "parsed_rows", "min_value", "max_value"],
        )
    )
    return stacked.select(
        "measure",
        *[F.col(c).cast("long").alias(c) for c in ["rows", "null_rows", "empty_rows", "unparsable_rows", "parsed_rows"]],
        F.col("min_value").cast("double").alias("min_value"),
        F.col("max_value").cast("double").alias("max_value"),
    )


def feature_summary(prepared: DataFrame, features=FEATURES) -> DataFrame:
    """Count, mean, sample stddev, min and max of each feature, in one aggregation."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [
            F.count(x).alias(f"{f}__count"),
            F.avg(x).alias(f"{f}__mean"),
            F.stddev_samp(x).alias(f"{f}__stddev"),
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
        ]
    wide = prepared.agg(*aggs)
    suffixes = ["count", "mean", "stddev", "min", "max"]
    pairs = [(f, [str(i)] + [f"`{f}__{s}`" for s in suffixes]) for i, f in enumerate(features)]
    stacked = wide.selectExpr(_stack(pairs, ["feature", "position", "count", "mean", "stddev", "min", "max"]))
    return stacked.select(
        "feature",
        F.col("position").cast("int").alias("position"),
        F.col("count").cast("long").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ["mean", "stddev", "min", "max"]],
    )


def zipcode_price_stats(prepared: DataFrame) -> DataFrame:
    """Per zipcode: sales, average, minimum and maximum price, and average price per square foot."""
    price = F.col(LABEL)
    per_sqft = F.when(F.col("sqft_living") > 0, price / F.col("sqft_living"))
    return prepared.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(per_sqft).alias("avg_price_per_sqft"),
    )


def candidate_levels(q: float, tolerance: float, steps: int = CANDIDATE_STEPS) -> list[float]:
    """Quantile levels spread over q +- CANDIDATE_REACH * tolerance, nearest to q first.

    The reach goes beyond the tolerance because in a small group the value
    just below a run of equal values can sit further from q than the
    tolerance in level while still lying inside the allowed rank band.
    """
    reach = CANDIDATE_REACH * tolerance
    span = [q - reach + 2 * reach * i / (2 * steps) for i in range(2 * steps + 1)]
    return [q] + sorted((lv for lv in span if 0.0 <= lv <= 1.0 and lv != q), key=lambda lv: abs(lv - q))


def _pick_checked(counts: list, values: list, n, low: float, high: float):
    """The first candidate whose count at or below lies in [floor(low), ceil(high)]."""
    lo, hi = F.floor(low), F.ceil(high)
    choice = values[0]
    for count, value in reversed(list(zip(counts, values))):
        choice = F.when((count >= lo) & (count <= hi), value).otherwise(choice)
    return choice


def approx_zipcode_median_price(
    prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY, tolerance: float = 0.01
) -> DataFrame:
    """Per zipcode: exact sales count and a median price whose rank is checked.

    A sketch per zipcode proposes candidate prices at quantile levels around
    0.5; a second pass counts each zipcode's prices at or below every
    candidate, and the first candidate whose count lies within
    ``sales * (0.5 +- tolerance)`` is returned. Checking the counts keeps the
    answer within its rank bound even when many sales share one price, where
    the sketch's nearest value alone can overshoot. Both passes aggregate
    partially, so a zipcode holding a large share of sales is not handled by
    one task. The candidate table has one row per zipcode: it is broadcast
    when its counted size allows, otherwise joined with hot zipcodes salted.
    """
    levels = candidate_levels(0.5, tolerance)
    price = F.col(LABEL)
    # the sales are read twice (sketch, then counts); keep just the two columns needed
    prepared = checkpointed(prepared.select("zipcode", LABEL))
    candidates = prepared.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(price, levels, accuracy).alias("_c"),
    )
    rows = prepared.select("zipcode", LABEL)
    if candidates.count() <= BROADCAST_GROUPS:
        small = F.broadcast(candidates.withColumnRenamed("zipcode", "_z"))
        # a NULL zipcode is a group of its own, so it must meet its own candidates
        with_candidates = rows.join(small, rows["zipcode"].eqNullSafe(F.col("_z"))).drop("_z")
    else:
        with_candidates = salted_join(rows, candidates, "zipcode", "inner", null_safe=True)
    counted = with_candidates.groupBy("zipcode", "sales", "_c").agg(
        *[F.count(F.when(price <= F.col("_c")[i], F.lit(1))).alias(f"_n{i}") for i in range(len(levels))]
    )
    n = F.col("sales")
    median = _pick_checked(
        [F.col(f"_n{i}") for i in range(len(levels))],
        [F.col("_c")[i] for i in range(len(levels))],
        n,
        n * F.lit(0.5 - tolerance),
        n * F.lit(0.5 + tolerance),
    )
    return counted.select("zipcode", n.alias("sales"), median.alias("median_price"))


def count_at_or_below(values: DataFrame, column: str, thresholds: list[float]) -> list[int]:
    """How many values are at or below each threshold, from one bucketed pass.

    Each value is placed by binary search among the sorted thresholds (the
    ``Bucketizer``), and only the per-bucket counts (at most one per
    threshold) reach the driver.
    """
    cuts = sorted(set(float(t) for t in thresholds))
    # bucket k holds values in [up(cut[k-1]), up(cut[k])), so values <= cut[k] lie in buckets 0..k
    splits = [-math.inf] + [float(np.nextafter(c, math.inf)) for c in cuts] + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=column, outputCol="_bucket", handleInvalid="keep")
    histogram = dict(
        bucketizer.transform(values.select(F.col(column).cast("double").alias(column)))
        .groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    running, at_or_below = 0, {}
    for k, cut in enumerate(cuts):
        running += histogram.get(float(k), 0)
        at_or_below[cut] = running
    return [at_or_below[float(t)] for t in thresholds]


def approx_gross_price_quantiles(
    products: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY, tolerance: float = 0.01
) -> DataFrame:
    """Quantiles of the non-NULL gross prices of distinct clean products, rank-checked.

    One sketch proposes candidates around each quantile; one bucketed pass
    counts the prices at or below every candidate, and the first candidate
    within ``n * (q +- tolerance)`` is kept. No row is returned when there is
    no price.
    """
    spark = products.sparkSession
    priced = distinct_clean(products).select(gross_price().alias("g")).where(F.col("g").isNotNull())
    # both passes read the one-column prices; keep them instead of re-parsing the catalogue
    priced = priced.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = [(q, candidate_levels(q, tolerance)) for q in quantiles]
        flat = [lv for _, levels in plan for lv in levels]
        proposed = priced.agg(F.percentile_approx("g", flat, accuracy), F.count(F.lit(1))).first()
        schema = "quantile double, value double"
        if proposed is None or not proposed[1]:
            return spark.createDataFrame([], schema)
        values, total = [float(v) for v in proposed[0]], proposed[1]
        counts = count_at_or_below(priced, "g", values)
    finally:
        priced.unpersist()
    rows, start = [], 0
    for q, levels in plan:
        chosen = values[start]
        low, high = math.floor(total * (q - tolerance)), math.ceil(total * (q + tolerance))
        for i in range(start, start + len(levels)):
            if low <= counts[i] <= high:
                chosen = values[i]
                break
        start += len(levels)
        rows.append((float(q), chosen))
    return spark.createDataFrame(rows, schema)


def name_keys(products: DataFrame) -> DataFrame:
    """(product_id, name_key) of rows with a non-empty key."""
    keyed = with_name_key(products.select("product_id", "name"))
    return keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != F.lit(""))).select("product_id", "name_key")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys held by at least two distinct product ids."""
    keys = name_keys(products)
    return (
        keys.groupBy("name_key")
        .agg(F.count_distinct("product_id").alias("products"), F.min("product_id").alias("min_product_id"))
        .where(F.col("products") >= 2)
    )


def approx_distinct_names(products: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated number of distinct name keys, from a theta sketch in one pass.

    A theta sketch keeps every key hash until it holds ``2^lg_entries`` of
    them, so smaller answers are exact; beyond that its relative standard
    error is about ``2^(-lg_entries/2)`` (0.4% at the default). Sketches are
    built per partition and merged, so no task sees all keys.
    """
    keys = name_keys(products)
    sketch = keys.agg(F.theta_sketch_agg("name_key", lg_entries).alias("_s"))
    return sketch.select(F.theta_sketch_estimate("_s").cast("long").alias("distinct_names"))
