"""Named queries over the landed catalogue (``products``): validation, pricing and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.measures import MEASURE_COLUMNS, measure_as_decimal
from pricewright.operators import pricing, profiling, validation
from pricewright.plans.catalogue_jobs import validate_and_price as run_validate_and_price
from pricewright.plans.catalogue_jobs import write_price_list, write_validated
from pricewright.schemas import LANDED_PRODUCT
from pricewright.session import scratch_path
from pricewright.sources.formats import read_avro
from pricewright.sources.tables import read_table


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed catalogue, read with its declared schema."""
    return read_table(spark, tables_dir, "products")


def invalid_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose product name is NULL or empty."""
    return validation.invalid_names(products(spark, tables_dir))


def invalid_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose base discount lies outside [0, 99)."""
    return validation.invalid_discounts(products(spark, tables_dir))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both rules concatenated, duplicates kept."""
    return validation.rule_violations(products(spark, tables_dir))


def rejected_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row breaking a rule, once."""
    return validation.rejected_products(products(spark, tables_dir))


def subtract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue minus one copy of each rejected row."""
    return validation.subtract_rows(products(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking no rule, every copy kept."""
    return validation.clean_products(products(spark, tables_dir))


def gross_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its unrounded gross price."""
    return pricing.with_gross_price(products(spark, tables_dir))


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and rejected sets as Avro and return both, tagged with their route."""
    out = scratch_path(spark, "validate-products")
    clean_path, rejected_path = f"{out}/clean", f"{out}/rejected"
    write_validated(products(spark, tables_dir), clean_path, rejected_path)
    clean = read_avro(spark, clean_path, LANDED_PRODUCT).withColumn("route", F.lit(validation.CLEAN))
    rejected = read_avro(spark, rejected_path, LANDED_PRODUCT).withColumn("route", F.lit(validation.REJECTED))
    return clean.unionByName(rejected)


def price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the headerless price list of every row and return its rows."""
    catalogue = products(spark, tables_dir)
    write_price_list(catalogue, f"{scratch_path(spark, 'price-products')}/price-list")
    return pricing.price_list(catalogue)


def validate_and_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, write both sets, price the clean rows and write the price list."""
    out = scratch_path(spark, "validate-and-price")
    return run_validate_and_price(
        products(spark, tables_dir), f"{out}/clean", f"{out}/rejected", f"{out}/price-list"
    )


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts: input rows, distinct rows, rows per rule, rows breaking both, rejected and clean."""
    return validation.validation_summary(products(spark, tables_dir))


def validation_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and rejected row counts per product classification."""
    return validation.validation_by_segment(products(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected rows with their rule flags, written to a quarantine folder."""
    reasons = validation.rejection_reasons(products(spark, tables_dir))
    path = f"{scratch_path(spark, 'rejection-reasons')}/quarantine"
    reasons.write.parquet(path)
    return spark.read.parquet(path)


def gross_price_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross-price count, average, minimum and maximum of distinct clean products per classification and elasticity."""
    return pricing.gross_price_by_segment(products(spark, tables_dir))


def top_discounted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 distinct clean products with the largest combined discount, ranked, ties by smaller id."""
    return pricing.top_discounted_products(products(spark, tables_dir), 100)


def duplicate_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys (NFKC, trimmed, lower-cased) shared by several product ids."""
    return profiling.duplicate_product_names(products(spark, tables_dir))


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct name keys (exact below 65,536)."""
    return profiling.approx_distinct_names(products(spark, tables_dir))


def approx_gross_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of clean products' gross prices, rank-checked."""
    return profiling.approx_gross_price_quantiles(products(spark, tables_dir))


def measure_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure column: NULL, empty, unparsable and parsed counts and the parsed range."""
    return profiling.measure_parse_report(products(spark, tables_dir))


def convert_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with measures as decimal(12,2); unparsable or oversized values are NULL."""
    df = products(spark, tables_dir)
    return df.select(
        *[measure_as_decimal(c).alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in df.columns]
    )
