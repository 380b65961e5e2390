"""Analyses of the price history (``prices``).

Whole-row copies (repeated deliveries) count once. A product's records are
ordered by effective time and then by arrival, so a record that lands late
is still placed by when it took effect:

    updated_time, landed_at, price_product_unique_id, price (NULL first),
    active (NULL, false, true)

One product may hold a large share of all records. Per-product results are
therefore computed with partial aggregation (``max`` of an ordered struct),
and per-record neighbours with :func:`ordered_neighbours` over balanced
ranges of records, never with a window over a whole product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.skew import (
    broadcast_if_small,
    hot_keys,
    ordered_neighbours,
    range_count,
    salted_join,
    with_range_buckets,
)

ORDER_COLUMNS = ("updated_time", "landed_at", "price_product_unique_id", "price", "active")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Rows of one hot product handled by one join task.
HOT_ROWS_PER_TASK = 1_000_000


def record_order() -> Column:
    """A struct whose natural ordering (NULL lowest, false before true) is the record order."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def distinct_records(prices: DataFrame) -> DataFrame:
    """Price records with whole-row copies removed (map-side partial dedupe first)."""
    return prices.distinct()


def _latest(prices: DataFrame) -> DataFrame:
    return prices.groupBy("product_id").agg(F.max(record_order()).alias("_r"))


def current_prices(prices: DataFrame) -> DataFrame:
    """Each product's last record in record order.

    Copies cannot change a maximum, so no dedupe pass is needed.
    """
    return _latest(prices).select(
        "product_id",
        F.col("_r.price").alias("price"),
        F.col("_r.updated_time").alias("updated_time"),
        F.col("_r.active").alias("active"),
        F.col("_r.landed_at").alias("landed_at"),
    )


def current_active_prices(prices: DataFrame) -> DataFrame:
    """Each product's last record among those marked active (true)."""
    return _latest(prices.where(F.col("active") == F.lit(True))).select(
        "product_id",
        F.col("_r.price").alias("price"),
        F.col("_r.updated_time").alias("updated_time"),
        F.col("_r.landed_at").alias("landed_at"),
    )


def _with_neighbours(prices: DataFrame, carry: list[str]) -> DataFrame:
    """Distinct records with ``_prev`` / ``_next`` (structs of ``carry``) in record order.

    Records are cut into balanced ranges of (product, record order), so a
    product or an instant holding most of the records is spread over many
    tasks.
    """
    order = [F.col(c) for c in ORDER_COLUMNS]
    records = with_range_buckets(distinct_records(prices), "product_id", order, range_count(prices))
    return ordered_neighbours(records, "product_id", order, F.col("_rb"), carry).drop("_rb")


def price_history_intervals(prices: DataFrame) -> DataFrame:
    """Each distinct record valid from its effective time until the next record's."""
    with_next = _with_neighbours(prices, ["updated_time"])
    return with_next.select(
        "product_id",
        "updated_time",
        "landed_at",
        "price_product_unique_id",
        "price",
        "active",
        F.col("updated_time").alias("valid_from"),
        F.col("_next.updated_time").alias("valid_to"),
    )


def price_change_deltas(prices: DataFrame) -> DataFrame:
    """Each distinct record with its product's previous price and the change from it."""
    with_prev = _with_neighbours(prices, ["price"])
    previous = F.col("_prev.price")
    return with_prev.select(
        "product_id",
        "updated_time",
        "landed_at",
        "price_product_unique_id",
        "price",
        previous.alias("previous_price"),
        (F.col("price") - previous).cast("decimal(13,2)").alias("delta"),
    )


def exact_mean(price: Column) -> Column:
    """Mean of a decimal column: an exact decimal sum, rounded once to double, divided by the count."""
    return F.sum(price).cast("double") / F.count(price)


def price_volatility(prices: DataFrame) -> DataFrame:
    """Per product: distinct records, priced records and the spread of prices."""
    records = distinct_records(prices)
    price = F.col("price")
    return records.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        exact_mean(price).alias("avg_price"),
        F.stddev_samp(price.cast("double")).alias("stddev_price"),
    )


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def daily_price_activity(prices: DataFrame) -> DataFrame:
    """Per UTC day of effective time: distinct records, products touched and average price."""
    records = distinct_records(prices).select("product_id", "price", utc_day("updated_time").alias("day"))
    return records.groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("product_id").alias("products"),
        exact_mean(F.col("price")).alias("avg_price"),
    )


def late_price_updates(prices: DataFrame, allowance_hours: float = 24.0) -> DataFrame:
    """Distinct records that landed more than ``allowance_hours`` after taking effect.

    The filter runs before the dedupe, so only late rows are shuffled.
    """
    delay_micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("updated_time"))
    late = prices.where(delay_micros > F.lit(int(allowance_hours * MICROS_PER_HOUR))).distinct()
    return late.select(
        "product_id",
        "updated_time",
        "landed_at",
        "price_product_unique_id",
        "price",
        (
            (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("updated_time"))).cast("double")
            / F.lit(float(MICROS_PER_HOUR))
        ).alias("delay_hours"),
    )


def enriched_price_history(prices: DataFrame, products: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Every distinct price record with its product's name and segment attributes.

    Records of products missing from the catalogue keep NULL attributes. The
    join salts products that hold at least ``hot_share`` of the records, so
    a very frequent product is joined by many tasks. Hot products are found
    on the feed before the dedupe (copies do not change which product is
    hot), which costs one partial count per product and no extra shuffle of
    whole records.
    """
    records = distinct_records(prices)
    attributes = products.select(
        "product_id", "name", "product_classification", "elasticity", "competitive_intensity"
    ).dropDuplicates(["product_id"])
    hot = hot_keys(prices, "product_id", hot_share, HOT_ROWS_PER_TASK)
    joined = salted_join(records, attributes, "product_id", "left", hot=hot)
    return joined.select(
        "product_id",
        "updated_time",
        "landed_at",
        "price_product_unique_id",
        "price",
        "active",
        "name",
        "product_classification",
        "elasticity",
        "competitive_intensity",
    )


def frequent_products(prices: DataFrame, share: float = 0.01, slack: float = 0.05) -> DataFrame:
    """Products holding at least ``share`` of the distinct price records, with their counts.

    Only likely heavy products are deduplicated:

    1. per-product row counts (copies included, so never below the distinct
       count) come from a partial aggregation over ``product_id`` alone;
    2. the number of distinct records is estimated with a theta sketch of a
       64-bit row hash (relative error well below ``slack``);
    3. products whose row count reaches ``share * (1 - slack)`` of that
       estimate are candidates; there are at most about ``1 / share`` of them
       per copy of a record, so the list is small;
    4. the candidates' records are deduplicated on (product_id, row hash) and
       counted exactly, and those reaching the same threshold are kept.

    The threshold sits between the counts that must be reported (``share``
    of all distinct records) and those that must not (``0.9 * share``), so
    the small error of the estimate cannot move a product across it.

    Only the heavy products' 16-byte (product, hash) pairs are shuffled, not
    every record. A hash collision can merge two records, which changes a
    count by far less than the 0.1% the answer is allowed.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in prices.columns])
    raw = prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("_rows"))
    estimate = prices.agg(F.theta_sketch_estimate(F.theta_sketch_agg(row_hash, 16))).first()[0] or 0
    threshold = share * (1 - slack) * estimate
    candidates = raw.where(F.col("_rows") >= F.lit(threshold)).select("product_id")
    heavy = prices.join(broadcast_if_small(candidates), "product_id", "left_semi")
    counts = heavy.select("product_id", row_hash.alias("_h")).distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.where(F.col("records") >= F.lit(threshold)).select("product_id", "records")


def hot_product_report(prices: DataFrame, changes: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the distinct price records or of the change events.

    For each such product: price_records and price_share (of all distinct
    price records), change_events and change_share (of all distinct change
    ids). It shows which products need their rows split when they are joined
    or windowed. Counts are partial aggregations; the two totals are single
    numbers.
    """
    records = distinct_records(prices).groupBy("product_id").agg(F.count(F.lit(1)).alias("price_records"))
    events = (
        changes.select("product_id", "change_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("change_events"))
    )
    total_records = records.agg(F.sum("price_records")).first()[0] or 0
    total_events = events.agg(F.sum("change_events")).first()[0] or 0
    joined = records.join(events, "product_id", "full_outer").select(
        "product_id",
        F.coalesce(F.col("price_records"), F.lit(0)).cast("long").alias("price_records"),
        F.coalesce(F.col("change_events"), F.lit(0)).cast("long").alias("change_events"),
    )
    price_share = F.col("price_records").cast("double") / F.lit(float(max(total_records, 1)))
    change_share = F.col("change_events").cast("double") / F.lit(float(max(total_events, 1)))
    report = joined.select(
        "product_id",
        "price_records",
        price_share.alias("price_share"),
        "change_events",
        change_share.alias("change_share"),
    )
    return report.where((F.col("price_share") >= F.lit(share)) | (F.col("change_share") >= F.lit(share)))
