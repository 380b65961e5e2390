"""Seed data generated from word lists (``name_lines``).

A word list is a file of lines; ``line_id`` orders the lines of a list. The
generators number each list's lines by position, make one product per
product line plus four products with empty names, one price per listed
product and one customer per customer line. Random values are hash draws
(:mod:`pricewright.functions.draws`), repeatable for a seed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.draws import cents_between, integer_between, pick, uniform
from pricewright.operators.skew import broadcast_if_small
from pricewright.session import checkpointed

# Category values of generated products.
ELASTICITIES = ("highly-elastic", "medium-elastic", "medium-inelastic", "highly-inelastic")
COMPETITIVE_INTENSITIES = ("highly-competitive", "competitive", "captive", "highly-captive")
PRODUCT_CLASSIFICATIONS = ("category-A", "category-B", "category-C", "category-D")

BLANK_PRODUCTS = 4
DESCRIPTION_PREFIX = "This describes "
DEFAULT_AS_OF = dt.date(2020, 12, 31)
DEFAULT_SEED = 2020
SECONDS_PER_DAY = 86_400


def number_lines(lines: DataFrame, group: str = "list_name", order: str = "line_id") -> DataFrame:
    """Give every line its 0-based position within its list (``ordinal``).

    Lines are range-partitioned by (list, line_id), so a long list is split
    over many tasks. Each task numbers its own rows; a small per-task count
    table (one row per task and list) turns those local numbers into global
    positions. The range-partitioned rows are checkpointed so that task
    positions cannot change between the counting and the numbering.
    """
    ranged = lines.repartitionByRange(F.col(group), F.col(order)).sortWithinPartitions(group, order)
    tagged = checkpointed(
        ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    )
    spans = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part", group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset")
    )
    spans = spans.withColumnRenamed("_part", "_sp").withColumnRenamed(group, "_sg")
    same = (tagged["_part"] == F.col("_sp")) & tagged[group].eqNullSafe(F.col("_sg"))
    numbered = tagged.join(broadcast_if_small(spans), same).drop("_sp", "_sg")
    return numbered.select(
        *[c for c in lines.columns], (F.col("_offset") + F.col("_pos")).cast("long").alias("ordinal")
    )


def _midnight_utc(days_since_epoch: Column) -> Column:
    return F.timestamp_seconds(days_since_epoch.cast("long") * F.lit(SECONDS_PER_DAY))


def _list(lines: DataFrame, list_name: str) -> DataFrame:
    return lines.where(F.col("list_name") == F.lit(list_name))


def product_skeleton(lines: DataFrame) -> DataFrame:
    """product_id, name and ``listed`` for every product line plus the blank products."""
    listed = number_lines(_list(lines, "product")).select(
        (F.col("ordinal") + 1).alias("product_id"), F.col("line").alias("name"), F.lit(True).alias("listed")
    )
    n = listed.count()
    blanks = lines.sparkSession.range(n + 1, n + 1 + BLANK_PRODUCTS).select(
        F.col("id").alias("product_id"), F.lit("").alias("name"), F.lit(False).alias("listed")
    )
    return listed.unionByName(blanks)


def with_product_values(skeleton: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Products with description, start date, measures and categories drawn for the seed."""
    key = F.col("product_id")
    as_of_day = (as_of - dt.date(1970, 1, 1)).days
    days_back = integer_between(seed, "start_date", key, 1, 1000)
    return skeleton.select(
        F.col("product_id").cast("long").alias("product_id"),
        "name",
        F.concat(F.lit(DESCRIPTION_PREFIX), F.col("name")).alias("description"),
        _midnight_utc(F.lit(as_of_day) - days_back).alias("start_date"),
        pick(seed, "elasticity", key, ELASTICITIES).alias("elasticity"),
        cents_between(seed, "markup", key, 0, 1000).alias("markup"),
        cents_between(seed, "cost", key, 10000, 500000).alias("cost"),
        cents_between(seed, "base_discount", key, 0, 1000).alias("base_discount"),
        cents_between(seed, "promotional_discount", key, 0, 1000).alias("promotional_discount"),
        pick(seed, "product_classification", key, PRODUCT_CLASSIFICATIONS).alias("product_classification"),
        pick(seed, "competitive_intensity", key, COMPETITIVE_INTENSITIES).alias("competitive_intensity"),
        "listed",
    )


def generate_products(lines: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One product per product line (id = position + 1) and four with empty names."""
    return with_product_values(product_skeleton(lines), seed, as_of).drop("listed")


def prices_for(products_with_flag: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One price per listed product: cost plus 0..50, a later date, a coin flip and a tag."""
    key = F.col("product_id")
    listed = products_with_flag.where(F.col("listed"))
    tag_number = cents_between(seed, "price_tag", key, 10000, 500000)
    days_later = integer_between(seed, "updated_time", key, 1, 1000)
    return listed.select(
        "product_id",
        (F.col("cost") + integer_between(seed, "price_markup", key, 0, 50).cast("decimal(12,2)"))
        .cast("decimal(12,2)")
        .alias("price"),
        F.timestamp_seconds(F.unix_seconds(F.col("start_date")) + days_later * F.lit(SECONDS_PER_DAY)).alias(
            "updated_time"
        ),
        (uniform(seed, "active", key) < F.lit(0.5)).alias("active"),
        F.concat(F.col("product_id").cast("string"), F.lit("-"), tag_number.cast("string")).alias(
            "price_product_unique_id"
        ),
    )


def generate_prices(lines: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One price per product from a listed name, drawn for the seed."""
    return prices_for(with_product_values(product_skeleton(lines), seed, as_of), seed)


def generate_customers(lines: DataFrame) -> DataFrame:
    """One customer per customer line: id 'c' + 0-based position, name as given."""
    numbered = number_lines(_list(lines, "customer"))
    return numbered.select(
        F.concat(F.lit("c"), F.col("ordinal").cast("string")).alias("customer_id"), F.col("line").alias("name")
    )
