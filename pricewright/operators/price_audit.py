"""Checking the price history against the prices that the catalogue implied at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.pricing import gross_price
from pricewright.functions.rules import breaks_rules
from pricewright.operators.as_of import as_of_join
from pricewright.operators.changes import usable_changes
from pricewright.operators.price_history import distinct_records
from pricewright.operators.skew import range_count


def _valid_gross_price() -> Column:
    """The gross price of a catalogue row; NULL if the row breaks a validation rule."""
    return F.when(~breaks_rules(), gross_price())


def gross_price_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """(product_id, updated_time, gross_price): the gross price that each catalogue version brings, and from when on.

    The landed row's price was always there (NULL). Deletes and rows that
    break a rule bring a NULL price. Prices are computed before rows are
    shuffled, so a version travels as three numbers, not as a row image.
    """
    landed = products.select("product_id", _valid_gross_price().alias("gross_price")).dropDuplicates(["product_id"])
    changed = usable_changes(changes).select(
        "product_id",
        F.col("changed_at").alias("updated_time"),
        "change_id",
        F.when(F.col("op") != "delete", _valid_gross_price()).alias("gross_price"),
    )
    # of changes made at the same moment, the one with the greatest id counts
    winners = changed.groupBy("product_id", "updated_time").agg(F.max_by("gross_price", "change_id").alias("gross_price"))
    start = F.lit(None).cast("timestamp").alias("updated_time")
    return landed.select("product_id", start, "gross_price").unionByName(winners)


def price_history_audit(prices: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct price record with the gross price that the catalogue gave when the record took effect.

    ``gross_price`` is NULL while the product is not in the catalogue or its
    row breaks a rule. ``gap`` is the list price minus the gross price.
    """
    versions = gross_price_versions(products, changes)
    parts = range_count(prices, products, changes)
    audited = as_of_join(distinct_records(prices), versions, "product_id", "updated_time", parts)
    return audited.select(
        "product_id",
        "updated_time",
        "landed_at",
        "price_product_unique_id",
        "price",
        "active",
        "gross_price",
        (F.col("price").cast("double") - F.col("gross_price")).alias("gap"),
    )
