"""The command-line jobs, run in process on small tables."""

import os
import shutil

import pytest

from pricewright.__main__ import main
from pricewright.schemas import PRICED_DOCUMENT
from pricewright.sources.search_index import DocumentIndex


def test_ingest_validate_price_and_publish(spark, data_dir, tmp_dir):
    source = os.path.join(data_dir, "sf0.001", "products.parquet")
    landing, clean, rejected, price_list, index = (
        os.path.join(tmp_dir, n) for n in ("landing", "clean", "rejected", "price-list", "index")
    )
    main(["ingest", source, landing])
    main(["validate-and-price", landing, clean, rejected, price_list])
    with pytest.raises(FileExistsError):
        main(["validate-and-price", landing, clean, rejected, price_list])
    main(["validate-and-price", landing, clean, rejected, price_list, "--mode", "overwrite"])
    main(["publish-prices", price_list, index])
    lines = spark.read.text(price_list).count()
    clean_rows = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(clean).count()
    assert lines == clean_rows > 0
    docs = DocumentIndex(spark, index, PRICED_DOCUMENT, "product_id").documents()
    assert docs.count() == docs.select("product_id").distinct().count() > 0


def test_stream_catalogue_once(spark, data_dir, tmp_dir):
    tables = os.path.join(data_dir, "sf0.001")
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    shutil.copy(os.path.join(tables, "product_changes.parquet"), os.path.join(feed, "part-0.parquet"))
    table = os.path.join(tmp_dir, "table")
    main(["stream-catalogue", os.path.join(tables, "products.parquet"), feed, table, os.path.join(tmp_dir, "ck"), "--once"])
    main(["compact-catalogue", os.path.join(tables, "products.parquet"), table])
    assert os.path.isdir(os.path.join(table, "base"))
