"""Bringing the price table in line with a price list.

Every listed product ends up with exactly one active record, at its gross
price; every other record is retired. Records are marked, never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.price_history import HOT_ROWS_PER_TASK, distinct_records, record_order
from pricewright.operators.skew import hot_keys, salted_join
from pricewright.schemas import MONEY, PRICE_COLUMNS


def target_prices(price_list: DataFrame) -> DataFrame:
    """(product_id, target): gross prices rounded to cents, half away from zero; those that don't fit the price column are left out."""
    exact = F.col("gross_price").cast("string").try_cast("decimal(38,18)")
    target = F.round(exact, MONEY.scale).try_cast(MONEY)
    return price_list.select("product_id", target.alias("target")).where("target is not null")


def refreshed_prices(prices: DataFrame, price_list: DataFrame, run_time: dt.datetime, hot_share: float = 0.01) -> DataFrame:
    """The price table after a refresh at ``run_time``; copies of a record count once.

    A product's latest active record stays active if it has the target price;
    otherwise a record with that price is added. Doing it again changes nothing.
    Only active records look for their product's decision, busy products in
    several tasks.
    """
    active = F.coalesce("active", F.lit(False))
    latest = prices.where(active).groupBy("product_id").agg(F.max(record_order()).alias("latest"))
    decided = target_prices(price_list).join(latest, "product_id", "left")
    stays = F.coalesce(F.col("latest.price") == F.col("target"), F.lit(False))
    kept = decided.where(stays).select("product_id", F.col("latest").alias("kept"))

    records = distinct_records(prices)
    hot = hot_keys(prices, "product_id", hot_share, HOT_ROWS_PER_TASK)
    marked = salted_join(records.where(active), kept, "product_id", "left", hot=hot)
    marked = marked.withColumn("active", F.coalesce(F.col("kept") == record_order(), F.lit(False)))

    now = F.lit(run_time).cast("timestamp")
    added = decided.where(~stays).select(
        "product_id",
        F.col("target").alias("price"),
        now.alias("updated_time"),
        F.lit(True).alias("active"),
        F.concat_ws("-", F.col("product_id"), F.col("target")).alias("price_product_unique_id"),
        now.alias("landed_at"),
    )
    return records.where(~active).unionByName(marked.select(*PRICE_COLUMNS)).unionByName(added)
