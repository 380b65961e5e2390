"""Text that readers and parsers must not trip over. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import product, products_df
from pricewright.functions.measures import measure_class, parse_measure
from pricewright.functions.names import with_name_key
from pricewright.operators.pricing import segment_drift
from pricewright.operators.publish import PRICE_LIST_TABLE_COLUMNS, RAW_TABLE_COLUMNS, priced_documents, typed_price_list
from pricewright.plans.file_queries import land_catalogue
from pricewright.sources.catalog import declare_avro_table, declare_csv_table
from pricewright.sources.formats import write_csv


def test_price_list_reader_keeps_every_row(spark, tmp_dir):
    rows = [(0, "a bare\rcarriage return", "1.5", 2.0), (1, "a\nline break", "NaN", 2.0), (2, "plain", "12d", 3.0), (3, "hex", "0x1p3", 3.0)]
    rows += [(i, f"row {i}", str(i), float(i)) for i in range(4, 12)]
    path = os.path.join(tmp_dir, "prices")
    write_csv(spark.createDataFrame(rows, "product_id long, description string, cost string, gross_price double").coalesce(1), path)
    table = declare_csv_table(spark, "price_list_odd", PRICE_LIST_TABLE_COLUMNS, path)
    got = {r.product_id: r for r in typed_price_list(table).collect()}
    assert sorted(got) == list(range(12))
    assert got[0].description == "a bare\rcarriage return" and got[1].description == "a\nline break"
    assert got[0].cost == 1.5 and [got[i].cost for i in (1, 2, 3)] == [None, None, None]
    assert {r.product_id: r.cost for r in priced_documents(table).collect()} == {i: r.cost for i, r in got.items()}
    spark.sql("DROP TABLE price_list_odd")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_unusual_line_ends_make_a_measure_unparsable(spark, ansi, end):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("12" + end,), ("12\n",)], "m string").select(parse_measure("m").alias("v"), measure_class("m").alias("c"))
        assert [tuple(r) for r in df.collect()] == [(None, "unparsable"), (12.0, "parsed")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_names_with_unusual_line_ends_match(spark):
    df = spark.createDataFrame([("Chair\u2028",), ("chair",)], "name string")
    assert {r.name_key for r in with_name_key(df).collect()} == {"chair"}


def test_landing_grows_with_its_ranges_and_serves_as_a_table(spark, tmp_dir):
    df = products_df(spark, [product(i) for i in range(200)])
    found = {}
    for ranges in (1, 5):
        path = os.path.join(tmp_dir, f"landed{ranges}")
        land_catalogue(df, path, ranges)
        files = [f for f in os.listdir(path) if f.endswith(".avro")]
        found[ranges] = len(files), declare_avro_table(spark, f"landed_{ranges}", RAW_TABLE_COLUMNS, path).orderBy("product_id").collect()
        spark.sql(f"DROP TABLE landed_{ranges}")
    assert found[1][0] == 1 and found[5][0] == 5
    assert found[1][1] == found[5][1] and len(found[1][1]) == 200


def test_segment_drift(spark):
    earlier = products_df(spark, [product(1, cost="10"), product(2, cost="30"), product(3, cost="5", product_classification=None)])
    later = products_df(spark, [product(1, cost="40"), product(4, cost="7", product_classification=" CATEGORY-B")])
    got = {r.product_classification: r for r in segment_drift(earlier, later).collect()}
    assert set(got) == {"category-a", "category-b", None}
    a = got["category-a"]
    assert (a.from_products, a.to_products, a.from_avg_gross_price, a.to_avg_gross_price, a.change) == (2, 1, 20.0, 40.0, 20.0)
    assert (got["category-b"].from_products, got["category-b"].change) == (0, None)
    assert (got[None].to_products, got[None].to_avg_gross_price) == (0, None)
    assert all(r.change in (0.0, None) for r in segment_drift(earlier, earlier).collect())
    assert segment_drift(earlier, later).where(F.col("change").isNull()).count() == 2
