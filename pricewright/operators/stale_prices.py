"""Periods in which an outdated price was shown because a newer record had not landed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.price_history import record_order
from pricewright.operators.skew import next_in_ranges, range_count, with_range_buckets, with_running_max


def stale_price_periods(prices: DataFrame) -> DataFrame:
    """(product_id, from_time, to_time, due_price, shown_price): the longest periods in which both prices hold and differ.

    The due price is that of the last record in effect, the shown price that
    of the last one among those that have also landed. A record changes the
    due price when it takes effect and the shown price once it has landed too,
    so both are running maxima over a product's records, put in order in
    ranges of balanced size. Copies of a record change no maximum.
    """
    record = record_order()
    due = prices.select("product_id", F.col("updated_time").alias("from_time"), record.alias("due"))
    shown = prices.select("product_id", F.greatest("updated_time", "landed_at").alias("from_time"), record.alias("shown"))
    events = due.unionByName(shown, allowMissingColumns=True).groupBy("product_id", "from_time")
    events = events.agg(F.max("due").alias("due"), F.max("shown").alias("shown"))
    # of records that took effect together, the one shown later also landed later: the rest of the record order is settled here
    brief = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(c)["updated_time"], "from_time", F.col(c)["price"].alias("price"))) for c in ("due", "shown")}

    order, parts = [F.col("from_time")], range_count(prices)
    ranged = with_range_buckets(events.withColumns(brief), "product_id", order, parts)
    states = with_running_max(ranged, "product_id", order, ["due", "shown"], parts, previous="last_")
    # a product's first row has neither price before it
    same = F.col("last_due").isNotNull() | F.col("last_shown").isNotNull()
    for c in ("due", "shown"):
        same = same & F.col(f"{c}.price").eqNullSafe(F.col(f"last_{c}.price"))
    both = [F.col(f"{c}.price").alias(f"{c}_price") for c in ("due", "shown")]
    periods = next_in_ranges(states.where(~same).select("product_id", "from_time", "_rb", *both), "product_id", "from_time", parts)
    stale = periods.where(~F.col("due_price").eqNullSafe(F.col("shown_price")))
    return stale.select("product_id", "from_time", F.col("_next").alias("to_time"), "due_price", "shown_price")
