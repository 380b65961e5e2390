"""Named queries that apply the catalogue change feed (``product_changes``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import changes, price_audit, pricing
from pricewright.operators import price_list_changes as list_changes
from pricewright.operators.price_refresh import refreshed_prices
from pricewright.operators.pricing import segment_drift
from pricewright.operators.publish import raw_documents
from pricewright.operators.validation import clean_products
from pricewright.plans.catalogue_jobs import validate_and_price
from pricewright.schemas import RAW_DOCUMENT
from pricewright.session import checkpointed, scratch_path, stored
from pricewright.sources.search_index import DocumentIndex
from pricewright.sources.tables import read_table
from pricewright.streaming import catalogue

DEFAULT_AS_OF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_FROM, DEFAULT_TO = DEFAULT_AS_OF, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "product_changes")


def current_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the change feed: one row per surviving product."""
    products, feed = _inputs(spark, tables_dir)
    return changes.merge_product_changes(products, feed)


def merge_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change feed into the catalogue table and return the table."""
    products, feed = _inputs(spark, tables_dir)
    log = catalogue.catalogue_log(spark, scratch_path(spark, "catalogue"), lambda: products)
    catalogue.apply_changes(log, feed)
    return catalogue.current_catalogue(log)


def catalogue_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as it stood at ``as_of``: only changes made by then take part."""
    products, feed = _inputs(spark, tables_dir)
    return changes.catalogue_as_of(products, feed, as_of)


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every product's catalogue row, with the interval in which it was valid."""
    products, feed = _inputs(spark, tables_dir)
    return changes.catalogue_history(products, feed)


def price_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price record against the gross price that the catalogue gave when the record took effect."""
    products, feed = _inputs(spark, tables_dir)
    return price_audit.price_history_audit(read_table(spark, tables_dir, "prices"), products, feed)


def price_list_by_segment_drift(
    spark: SparkSession, tables_dir: str, from_time: dt.datetime = DEFAULT_FROM, to_time: dt.datetime = DEFAULT_TO
) -> DataFrame:
    """How average gross prices per segment changed between two moments of the catalogue."""
    return segment_drift(catalogue_as_of(spark, tables_dir, from_time), catalogue_as_of(spark, tables_dir, to_time))


def price_current_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and price the current catalogue, writing clean, rejected and price-list outputs.

    The merged catalogue feeds three writes, so it is checkpointed once
    rather than merged three times.
    """
    out = scratch_path(spark, "current-catalogue")
    current = checkpointed(current_catalogue(spark, tables_dir))
    return validate_and_price(current, f"{out}/clean", f"{out}/rejected", f"{out}/price-list")


def refresh_price_table(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """Give every product of the current price list one active price record, retire all others, and return the table."""
    price_list = pricing.price_list(clean_products(current_catalogue(spark, tables_dir)))
    return stored(refreshed_prices(read_table(spark, tables_dir, "prices"), price_list, run_time), "price-table")


def index_changes(index: DocumentIndex, products: DataFrame, feed: DataFrame) -> None:
    """Replace the documents of changed products and remove deleted ones.

    Only products whose winning change is newer than the catalogue are
    touched; every other document is left as it is. Running it twice with
    the same changes leaves the index unchanged.
    """
    winners = changes.winning_changes(feed)
    current = changes.apply_winners(changes.base_catalogue(products), winners)
    changed_ids = winners.select("product_id")
    upserts = raw_documents(current.join(changed_ids, "product_id", "left_semi"))
    deletes = winners.where(F.col("_w.op") == F.lit("delete")).select("product_id")
    index.apply(upserts, deletes)


def price_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-list entries that the change feed adds, changes or removes."""
    products, feed = _inputs(spark, tables_dir)
    return list_changes.price_list_changes(products, feed)


def search_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed catalogue, then bring the index up to date with the change feed."""
    products, feed = _inputs(spark, tables_dir)
    index = DocumentIndex(spark, f"{scratch_path(spark, 'search-index')}/products", RAW_DOCUMENT, "id")
    index.upsert(raw_documents(products))
    index_changes(index, products, feed)
    return index.documents()
