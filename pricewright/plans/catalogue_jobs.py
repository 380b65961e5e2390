"""The validation and pricing jobs.

``validate_job`` splits a landed catalogue into a clean and a rejected set,
``price_job`` writes the headerless price list of a catalogue, and
``validate_and_price_job`` runs both in one session: the clean rows are
priced straight from the validation plan (no round trip through files), and
pricing only starts once both validation outputs are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.operators.pricing import price_list
from pricewright.operators.validation import validate
from pricewright.schemas import LANDED_PRODUCT
from pricewright.sources.formats import read_avro, write_avro, write_csv
from pricewright.sources.storage import check_destinations


def read_landed(spark: SparkSession, path: str, fmt: str = "avro", schema: StructType | None = None) -> DataFrame:
    """Read a landed catalogue.

    Avro files carry their schema, so by default they are read with it: a
    landing written by the import job (start dates as epoch milliseconds)
    passes through validation and pricing unchanged. Other formats are read
    with ``schema``, by default the catalogue's.
    """
    if fmt == "avro":
        return read_avro(spark, path, schema)
    return spark.read.schema(schema or LANDED_PRODUCT).format(fmt).load(path)


def write_validated(catalogue: DataFrame, clean_path: str, rejected_path: str, mode: str | None = None) -> None:
    """Write the clean and rejected sets as Avro, with the input schema.

    Both destinations are checked before either is written.
    """
    spark = catalogue.sparkSession
    check_destinations(spark, [clean_path, rejected_path], mode)
    clean, rejected = validate(catalogue)
    write_avro(clean, clean_path, mode)
    write_avro(rejected, rejected_path, mode)


def validate_job(spark: SparkSession, input_path: str, clean_path: str, rejected_path: str, mode: str | None = None) -> None:
    """Split a landed catalogue into clean and rejected Avro sets."""
    write_validated(read_landed(spark, input_path), clean_path, rejected_path, mode)


def write_price_list(catalogue: DataFrame, output_path: str, mode: str | None = None) -> None:
    """Write id, description, cost and gross price as headerless comma-separated text."""
    check_destinations(catalogue.sparkSession, [output_path], mode)
    write_csv(price_list(catalogue), output_path, mode)


def price_job(spark: SparkSession, input_path: str, output_path: str, mode: str | None = None) -> None:
    """Price every row of a catalogue (no validation) and write the price list."""
    write_price_list(read_landed(spark, input_path), output_path, mode)


def validate_and_price(
    catalogue: DataFrame, clean_path: str, rejected_path: str, price_list_path: str, mode: str | None = None
) -> DataFrame:
    """Validate, then price only the clean rows; returns the priced clean rows.

    All three destinations are checked first. If validation fails, nothing
    is priced.
    """
    spark = catalogue.sparkSession
    check_destinations(spark, [clean_path, rejected_path, price_list_path], mode)
    write_validated(catalogue, clean_path, rejected_path, mode)
    clean, _ = validate(catalogue)
    priced = price_list(clean)
    write_csv(priced, price_list_path, mode)
    return priced


def validate_and_price_job(
    spark: SparkSession,
    input_path: str,
    clean_path: str,
    rejected_path: str,
    price_list_path: str,
    mode: str | None = None,
) -> None:
    """Validate a landed catalogue, then price its clean rows, writing all three outputs."""
    validate_and_price(read_landed(spark, input_path), clean_path, rejected_path, price_list_path, mode)
