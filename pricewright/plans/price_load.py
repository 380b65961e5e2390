"""Loading the landed price history into the price table.

The price table refers to products, so a record can be loaded only if its
product exists. The others go to a quarantine output, where they can be looked
into and loaded later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.price_history import HOT_ROWS_PER_TASK, distinct_records
from pricewright.operators.skew import hot_keys, salted_join
from pricewright.schemas import PRICE, PRICE_COLUMNS
from pricewright.session import stored
from pricewright.sources.storage import check_destinations

LOADED = "loaded"
REJECTED = "rejected"

PRICE_TABLE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRICE.fields)


def route_records(prices: DataFrame, products: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Every distinct price record with its ``route``: 'loaded' if its product exists, else 'rejected'.

    All records of a product take the same route. Products holding at least
    ``hot_share`` of the records are checked by several tasks.
    """
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    hot = hot_keys(prices, "product_id", hot_share, HOT_ROWS_PER_TASK)
    checked = salted_join(distinct_records(prices), known, "product_id", "left", hot=hot)
    route = F.when(F.col("_known"), F.lit(LOADED)).otherwise(F.lit(REJECTED))
    return checked.select(*PRICE_COLUMNS, route.alias("route"))


def load_prices(prices: DataFrame, products: DataFrame, table: str, location: str, quarantine_path: str, mode: str | None = None) -> None:
    """Append the loadable records to ``table`` (created at ``location`` if missing) and write the others to quarantine.

    An existing quarantine output is refused before anything is written,
    unless ``mode`` allows it. The table is written last, so a load that fails
    before has added nothing to it.
    """
    spark = prices.sparkSession
    check_destinations(spark, [quarantine_path], mode)
    routed = stored(route_records(prices, products), "routed-prices")
    rejected = routed.where(F.col("route") == REJECTED).select(*PRICE_COLUMNS)
    rejected.write.mode(mode or "errorifexists").parquet(quarantine_path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({PRICE_TABLE_DDL}) USING parquet LOCATION '{location}'")
    routed.where(F.col("route") == LOADED).select(*PRICE_COLUMNS).write.insertInto(table)


def loaded_and_rejected(spark: SparkSession, table: str, quarantine_path: str) -> DataFrame:
    """The content of the price table and of the quarantine, each record with its route."""
    loaded = spark.table(table).withColumn("route", F.lit(LOADED))
    rejected = spark.read.schema(PRICE).parquet(quarantine_path).withColumn("route", F.lit(REJECTED))
    return loaded.unionByName(rejected)
