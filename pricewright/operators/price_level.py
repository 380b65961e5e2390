"""The price level over time: what was in force at each month's end.

A product enters a month's figures when its first record takes effect and
stays until the end. Listing every product in every month would multiply the
data by the number of months, so only *changes* of the level are kept: each
product adds one row per month in which its price moved, holding the
difference from before. Summed up per segment, these are few rows, and their
running sums are the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.measures import strip_space
from pricewright.operators.price_history import record_order, utc_day


def level_changes(prices: DataFrame) -> DataFrame:
    """(product_id, month, products, priced, total): what each product adds to the level from that month on.

    A product's records shrink to one per month before they are put in order,
    so the busiest product is as small as any other.
    """
    month = F.trunc(utc_day("updated_time"), "month").alias("month")
    closing = prices.groupBy("product_id", month).agg(F.max(record_order()).alias("_r"))
    closing = closing.select("product_id", "month", F.col("_r.price").alias("price"))
    before = Window.partitionBy("product_id").orderBy("month")
    previous, first = F.lag("price").over(before), F.row_number().over(before) == 1
    zero = F.lit(0).cast("decimal(12,2)")
    return closing.select(
        "product_id",
        "month",
        first.cast("int").alias("products"),
        (F.col("price").isNotNull().cast("int") - previous.isNotNull().cast("int")).alias("priced"),
        (F.coalesce("price", zero) - F.coalesce(previous, zero)).alias("total"),
    )


def monthly_price_level(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC month and product classification: products with a record in force at its end, and their average price.

    Classifications are compared without surrounding white space and case;
    products of no catalogue count under NULL. Months run from the first to
    the last record's, those without records included.
    """
    segment = F.lower(strip_space("product_classification")).alias("product_classification")
    segments = products.select("product_id", segment).dropDuplicates(["product_id"])
    changes = level_changes(prices).join(segments, "product_id", "left")
    monthly = changes.groupBy("product_classification", "month").agg(
        F.sum("products").alias("products"), F.sum("priced").alias("priced"), F.sum("total").alias("total")
    )
    last_month = prices.agg(F.trunc(F.max(utc_day("updated_time")), "month")).first()[0]

    order = Window.partitionBy("product_classification").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    level = monthly.select(
        "product_classification",
        F.col("month").alias("since"),
        F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last_month).cast("date")).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("products", "priced", "total")],
    )
    level = level.withColumn("month", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    average = F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced"))
    return level.select("month", "product_classification", "products", "priced", average.alias("avg_price"))
