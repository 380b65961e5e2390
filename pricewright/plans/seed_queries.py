"""Named queries that generate seed data from the word lists (``name_lines``)
and load it into catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import generate
from pricewright.session import scratch_path
from pricewright.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word lists, one row per line."""
    return read_table(spark, tables_dir, "name_lines")


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word-list line with its 0-based position in its list."""
    return generate.number_lines(lines(spark, tables_dir)).select("list_name", "ordinal", "line")


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One generated product per product line plus four with empty names."""
    return generate.generate_products(lines(spark, tables_dir))


def generate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One generated price per product from a listed name."""
    return generate.generate_prices(lines(spark, tables_dir))


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One generated customer per customer line, id 'c' plus its position."""
    return generate.generate_customers(lines(spark, tables_dir))


PRODUCT_TABLE_DDL = (
    "product_id BIGINT, name STRING, description STRING, start_date TIMESTAMP, elasticity STRING, "
    "markup DECIMAL(12,2), cost DECIMAL(12,2), base_discount DECIMAL(12,2), promotional_discount DECIMAL(12,2), "
    "product_classification STRING, competitive_intensity STRING"
)
PRICE_TABLE_DDL = (
    "product_id BIGINT, price DECIMAL(12,2), updated_time TIMESTAMP, active BOOLEAN, price_product_unique_id STRING"
)
CUSTOMER_TABLE_DDL = "customer_id STRING, name STRING"


def _create_if_missing(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def _refuse_known_keys(new: DataFrame, table: DataFrame, key: str, table_name: str) -> None:
    repeated = new.groupBy(key).count().where("count > 1").limit(1).count()
    if repeated:
        raise ValueError(f"the rows for {table_name} repeat some {key} values")
    clash = new.select(key).join(table.select(key), key, "left_semi").limit(1).count()
    if clash:
        raise ValueError(f"{table_name} already holds some of the {key} values being loaded")


def load_seed_tables(
    spark: SparkSession,
    products: DataFrame,
    prices: DataFrame,
    customers: DataFrame,
    location: str,
    prefix: str = "pricing",
) -> None:
    """Create the product, price and customer tables if missing and append the rows.

    The tables act like keyed relational tables: a load whose keys repeat or
    are already present fails before anything is appended, and every price
    must refer to a loaded product.
    """
    tables = {
        "product": (products, PRODUCT_TABLE_DDL, "product_id"),
        "price": (prices, PRICE_TABLE_DDL, None),
        "customer": (customers, CUSTOMER_TABLE_DDL, "customer_id"),
    }
    for name, (_, ddl, _) in tables.items():
        _create_if_missing(spark, f"{prefix}_{name}", ddl, f"{location}/{name}")
    for name, (rows, _, key) in tables.items():
        if key:
            _refuse_known_keys(rows, spark.table(f"{prefix}_{name}"), key, f"{prefix}_{name}")
    orphans = prices.join(products.select("product_id"), "product_id", "left_anti").limit(1).count()
    if orphans:
        raise ValueError("a generated price refers to no generated product")
    for name, (rows, _, _) in tables.items():
        rows.write.insertInto(f"{prefix}_{name}")


def seed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate products, prices and customers from the word lists, load them, return the products."""
    source = lines(spark, tables_dir)
    with_flag = generate.with_product_values(generate.product_skeleton(source)).persist()
    products = with_flag.drop("listed")
    prices = generate.prices_for(with_flag)
    customers = generate.generate_customers(source)
    location = scratch_path(spark, "seed")
    prefix = "pricing_" + location.rsplit("-", 1)[-1]
    load_seed_tables(spark, products, prices, customers, location, prefix)
    with_flag.unpersist()
    return spark.table(f"{prefix}_product")
