"""Named queries about files, tables and publishing: import and landing, Avro and
CSV round trips, external tables, the publish-table copy and search documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.publish import (
    PRICE_LIST_TABLE_COLUMNS,
    RAW_DOCUMENT_COLUMNS,
    RAW_TABLE_COLUMNS,
    positional_copy,
    priced_documents,
    raw_documents,
    typed_price_list,
)
from pricewright.plans.catalogue_jobs import validate_and_price
from pricewright.schemas import INGESTED_PRODUCT, PRICED_DOCUMENT, RAW_DOCUMENT
from pricewright.session import scratch_path
from pricewright.sources.catalog import declare_csv_table, declare_table, insert_overwrite
from pricewright.sources.formats import csv_lines, read_avro, write_avro
from pricewright.sources.key_ranges import PARALLEL_READS, read_in_ranges, side_by_side
from pricewright.sources.search_index import DocumentIndex, bulk_entries
from pricewright.sources.storage import check_destinations
from pricewright.sources.tables import read_table, table_path


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def land_catalogue(source: DataFrame, landing_path: str, num_ranges: int | None = None, mode: str | None = None) -> None:
    """Land a source catalogue as Avro: measures stay text, times become epoch milliseconds.

    The source is read in ``num_ranges`` parallel ranges of product_id, by
    default four; the result does not depend on their number.
    """
    check_destinations(source.sparkSession, [landing_path], mode)
    ranged = read_in_ranges(source, "product_id", num_ranges or PARALLEL_READS)
    landed = ranged.select(
        "product_id",
        "name",
        "description",
        F.unix_millis(F.col("start_date")).alias("start_date_ms"),
        *[c for c in INGESTED_PRODUCT.fieldNames() if c not in ("product_id", "name", "description", "start_date_ms")],
    )
    with side_by_side(source.sparkSession):
        write_avro(landed, landing_path, mode)


def ingest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the product table in key ranges, land it as Avro and return the landed rows.

    Here the source table is the ``products`` table; a database table read
    through ``spark.read.jdbc`` works the same way.
    """
    landing = f"{scratch_path(spark, 'ingest')}/product"
    land_catalogue(read_table(spark, tables_dir, "products"), landing)
    return read_avro(spark, landing, INGESTED_PRODUCT)


def avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as Avro and read it back with the embedded schema."""
    path = f"{scratch_path(spark, 'avro')}/products"
    write_avro(read_table(spark, tables_dir, "products"), path)
    return read_avro(spark, path)


def _landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publishing columns of the landed catalogue, as a table over its files."""
    return declare_table(spark, _table_name("product_landed"), RAW_TABLE_COLUMNS, table_path(tables_dir, "products"), "parquet")


def external_avro_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four columns of the landed catalogue, exposed as a table without copying."""
    return _landed_table(spark, tables_dir)


def table_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a publish table with every row of the landed four-column table, by position."""
    source = _landed_table(spark, tables_dir)
    target = _table_name("product_publish")
    declare_table(spark, target, RAW_DOCUMENT_COLUMNS, f"{scratch_path(spark, 'publish-table')}/product", "parquet")
    insert_overwrite(positional_copy(source, RAW_DOCUMENT_COLUMNS), target)
    return spark.table(target)


def _price_list_folder(spark: SparkSession, tables_dir: str) -> str:
    out = scratch_path(spark, "price-list")
    validate_and_price(read_table(spark, tables_dir, "products"), f"{out}/clean", f"{out}/rejected", f"{out}/price-list")
    return f"{out}/price-list"


def price_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lines of the headerless price list written by the pricing job.

    The job writes the price list files; the lines are rendered by the same
    CSV generator, one per priced row (a quoted line break stays inside its
    row instead of splitting it in two).
    """
    out = scratch_path(spark, "price-list")
    priced = validate_and_price(
        read_table(spark, tables_dir, "products"), f"{out}/clean", f"{out}/rejected", f"{out}/price-list"
    )
    return csv_lines(priced)


def _price_list_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return declare_csv_table(spark, _table_name("price_list"), PRICE_LIST_TABLE_COLUMNS, _price_list_folder(spark, tables_dir))


def external_price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price list text read as a table typed by position, quotes honoured."""
    return typed_price_list(_price_list_table(spark, tables_dir))


def publish_raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every landed product (valid or not) to the search index, keyed by product id."""
    landed = _landed_table(spark, tables_dir)
    index = DocumentIndex(spark, f"{scratch_path(spark, 'search-index')}/raw", RAW_DOCUMENT, "id")
    index.upsert(raw_documents(landed))
    return index.documents()


def publish_bulk_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk-load payload of the product index: one action and document per product id.

    Publishes the landed catalogue to the index (as publish_raw_products
    does), then renders the index content as bulk entries and writes them as
    text, ready for a search engine's bulk endpoint.
    """
    index_root = f"{scratch_path(spark, 'search-index')}/raw"
    landed = _landed_table(spark, tables_dir)
    index = DocumentIndex(spark, index_root, RAW_DOCUMENT, "id")
    index.upsert(raw_documents(landed))
    entries = bulk_entries(index.documents(), "id")
    out = f"{scratch_path(spark, 'bulk')}/products"
    entries.select("entry").write.text(out)
    return entries


def publish_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the written price list to the search index, keyed by product id."""
    table = _price_list_table(spark, tables_dir)
    index = DocumentIndex(spark, f"{scratch_path(spark, 'search-index')}/priced", PRICED_DOCUMENT, "product_id")
    index.upsert(priced_documents(table))
    return index.documents()


__all__ = [
    "avro_roundtrip",
    "external_avro_table",
    "external_price_table",
    "ingest_products",
    "land_catalogue",
    "price_list_csv",
    "publish_bulk_entries",
    "publish_price_list",
    "publish_raw_products",
    "table_copy",
]
