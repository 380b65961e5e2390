"""Named queries over the price history (``prices``), alone or with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.measures import parse_measure
from pricewright.functions.pricing import gross_price
from pricewright.operators import price_history, price_level, stale_prices
from pricewright.operators.changes import base_catalogue
from pricewright.operators.pricing import distinct_clean
from pricewright.plans.price_load import load_prices, loaded_and_rejected
from pricewright.session import scratch_path
from pricewright.sources.tables import read_table


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history, read with its declared schema."""
    return read_table(spark, tables_dir, "prices")


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's latest price record by effective time, whatever order records arrived in."""
    return price_history.current_prices(prices(spark, tables_dir))


def current_active_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's latest price record among those marked active."""
    return price_history.current_active_prices(prices(spark, tables_dir))


def price_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price record valid from its effective time until the next record's."""
    return price_history.price_history_intervals(prices(spark, tables_dir))


def price_change_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price record with its product's previous price and the change from it."""
    return price_history.price_change_deltas(prices(spark, tables_dir))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: record count, priced count and the spread of its prices."""
    return price_history.price_volatility(prices(spark, tables_dir))


def daily_price_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of effective time: distinct records, products touched and average price."""
    return price_history.daily_price_activity(prices(spark, tables_dir))


def late_price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct price records that landed more than a day after taking effect."""
    return price_history.late_price_updates(prices(spark, tables_dir))


def enriched_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price record with its product's name and segment attributes."""
    return price_history.enriched_price_history(prices(spark, tables_dir), read_table(spark, tables_dir, "products"))


def frequent_price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of the distinct price records, with their counts."""
    return price_history.frequent_products(prices(spark, tables_dir), 0.01)


def price_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean product's gross price against its current list price.

    Both sides hold one row per product before the join, so no key is hot.
    """
    clean = distinct_clean(read_table(spark, tables_dir, "products")).select(
        "product_id", gross_price().alias("gross_price")
    )
    current = price_history.current_prices(prices(spark, tables_dir)).select(
        "product_id", F.col("price").cast("double").alias("current_price")
    )
    return clean.join(current, "product_id").select(
        "product_id", "gross_price", "current_price", (F.col("current_price") - F.col("gross_price")).alias("gap")
    )


def price_below_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, valid or not, whose current list price is below their parsed cost."""
    costs = base_catalogue(read_table(spark, tables_dir, "products")).select(
        "product_id", parse_measure("cost").alias("cost")
    )
    current = price_history.current_prices(prices(spark, tables_dir)).select(
        "product_id", F.col("price").cast("double").alias("current_price")
    )
    return (
        costs.join(current, "product_id")
        .where(F.col("cost").isNotNull() & F.col("current_price").isNotNull() & (F.col("current_price") < F.col("cost")))
        .select("product_id", "cost", "current_price", (F.col("cost") - F.col("current_price")).alias("shortfall"))
    )


def hot_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of the distinct price records or of the change events, with their shares."""
    return price_history.hot_product_report(prices(spark, tables_dir), read_table(spark, tables_dir, "product_changes"))


def monthly_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average price in force at each month's end per product classification."""
    return price_level.monthly_price_level(prices(spark, tables_dir), read_table(spark, tables_dir, "products"))


def stale_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a product showed an outdated price because a newer record had not landed yet."""
    return stale_prices.stale_price_periods(prices(spark, tables_dir))


def load_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed price history into a new price table, quarantining records of unknown products."""
    root = scratch_path(spark, "price-load")
    table = "price_history_" + root.rsplit("-", 1)[-1]
    load_prices(prices(spark, tables_dir), read_table(spark, tables_dir, "products"), table, f"{root}/table", f"{root}/quarantine")
    return loaded_and_rejected(spark, table, f"{root}/quarantine")
