"""Command-line jobs, for ``spark-submit`` or ``python -m pricewright``.

    validate           INPUT CLEAN REJECTED              split a landed (Avro) catalogue
    price              INPUT PRICE_LIST                  price every row, write the price list
    validate-and-price INPUT CLEAN REJECTED PRICE_LIST   both, pricing only clean rows
    predict            SALES_CSV OUTPUT                  fit the Lasso model, write test predictions
    ingest             SOURCE_PARQUET LANDING            land a catalogue as Avro in key ranges
    publish-raw        LANDED_AVRO INDEX                 publish landed products as search documents
    publish-prices     PRICE_LIST INDEX                  publish a written price list as search documents
    stream-catalogue   PRODUCTS CHANGES TABLE CHECKPOINT apply a change-feed folder to the catalogue, continuously
    stream-prices      PRICES TABLE CHECKPOINT           keep current prices from a price-feed folder, continuously
    compact-catalogue  PRODUCTS TABLE                    fold the streamed catalogue's deltas into a new base
    compact-prices     TABLE                             fold the current-price table's deltas into a new base

``--mode overwrite`` replaces existing outputs; by default a job refuses them.
``--ranges`` sets how many key ranges an import reads in parallel, by default four.
``--once`` makes a stream process what has arrived and stop.
"""

from __future__ import annotations

import argparse
import uuid

from pricewright.operators.publish import PRICE_LIST_TABLE_COLUMNS, RAW_TABLE_COLUMNS, priced_documents, raw_documents
from pricewright.plans import catalogue_jobs, regression_job
from pricewright.plans.file_queries import land_catalogue
from pricewright.schemas import PRICED_DOCUMENT, RAW_DOCUMENT
from pricewright.session import build_session
from pricewright.sources.catalog import declare_avro_table, declare_csv_table
from pricewright.schemas import LANDED_PRODUCT, PRICE, PRODUCT_CHANGE
from pricewright.sources.search_index import DocumentIndex
from pricewright.streaming import catalogue, prices
from pricewright.streaming.common import file_stream, finish


def main(argv: list[str] | None = None) -> None:
    """Run one job from command-line arguments (see the module docstring)."""
    parser = argparse.ArgumentParser(prog="pricewright")
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--mode", default=None)
    parser.add_argument("--ranges", type=int, default=None)
    parser.add_argument("--seed", type=int, default=2020)
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--compact-every", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"pricewright-{args.job}")
    p = args.paths
    if args.job == "validate":
        catalogue_jobs.validate_job(spark, p[0], p[1], p[2], args.mode)
    elif args.job == "price":
        catalogue_jobs.price_job(spark, p[0], p[1], args.mode)
    elif args.job == "validate-and-price":
        catalogue_jobs.validate_and_price_job(spark, p[0], p[1], p[2], p[3], args.mode)
    elif args.job == "predict":
        regression_job.predict_house_prices_job(spark, p[0], p[1], args.seed, args.mode)
    elif args.job == "ingest":
        land_catalogue(spark.read.parquet(p[0]), p[1], args.ranges, args.mode)
    elif args.job == "publish-raw":
        name = f"product_landed_{uuid.uuid4().hex[:8]}"
        table = declare_avro_table(spark, name, RAW_TABLE_COLUMNS, p[0])
        DocumentIndex(spark, p[1], RAW_DOCUMENT, "id").upsert(raw_documents(table))
        spark.sql(f"DROP TABLE {name}")
    elif args.job == "publish-prices":
        name = f"price_list_{uuid.uuid4().hex[:8]}"
        table = declare_csv_table(spark, name, PRICE_LIST_TABLE_COLUMNS, p[0])
        DocumentIndex(spark, p[1], PRICED_DOCUMENT, "product_id").upsert(priced_documents(table))
        spark.sql(f"DROP TABLE {name}")
    elif args.job == "stream-catalogue":
        log = catalogue.catalogue_log(spark, p[2], lambda: spark.read.schema(LANDED_PRODUCT).parquet(p[0]))
        feed = file_stream(spark, p[1], PRODUCT_CHANGE)
        query = catalogue.start_catalogue_merge(feed, log, p[3], once=args.once, compact_every=args.compact_every)
        _wait(query, args.once)
    elif args.job == "stream-prices":
        log = prices.current_price_log(spark, p[1])
        feed = file_stream(spark, p[0], PRICE)
        query = prices.start_current_prices(feed, log, p[2], once=args.once, compact_every=args.compact_every)
        _wait(query, args.once)
    elif args.job == "compact-catalogue":
        catalogue.catalogue_log(spark, p[1], lambda: spark.read.schema(LANDED_PRODUCT).parquet(p[0])).compact()
    elif args.job == "compact-prices":
        prices.current_price_log(spark, p[0]).compact()
    else:
        parser.error(f"unknown job {args.job}")


def _wait(query, once: bool) -> None:
    if once:
        finish(query)
    else:
        query.awaitTermination()


if __name__ == "__main__":
    main()
