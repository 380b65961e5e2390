"""Approximate answers stay within their stated error against exact answers."""

import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from helpers import product, products_df
from pricewright.functions.pricing import gross_price
from pricewright.operators import features, price_history, pricing, profiling
from pricewright.sources.tables import read_table

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_gross_price_quantiles_within_rank_error(spark, data_dir, scale):
    products = read_table(spark, os.path.join(data_dir, scale), "products")
    values = sorted(
        r[0] for r in pricing.distinct_clean(products).select(gross_price()).collect() if r[0] is not None
    )
    n = len(values)
    for row in profiling.approx_gross_price_quantiles(products).collect():
        at_or_below = sum(1 for v in values if v <= row.value)
        assert math.floor(n * (row.quantile - 0.01)) <= at_or_below <= math.ceil(n * (row.quantile + 0.01))


@pytest.mark.parametrize("scale", SCALES)
def test_zipcode_medians_within_rank_error(spark, data_dir, scale):
    prepared = features.prepared_sales(read_table(spark, os.path.join(data_dir, scale), "house_sales"))
    by_zip = {}
    for r in prepared.select("zipcode", "price").collect():
        by_zip.setdefault(r.zipcode, []).append(r.price)
    result = profiling.approx_zipcode_median_price(prepared).collect()
    assert {r.zipcode for r in result} == set(by_zip)
    for row in result:
        prices = by_zip[row.zipcode]
        assert row.sales == len(prices)
        at_or_below = sum(1 for p in prices if p <= row.median_price)
        assert math.floor(len(prices) * 0.49) <= at_or_below <= math.ceil(len(prices) * 0.51)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_products_are_the_heavy_hitters(spark, data_dir, scale):
    prices = read_table(spark, os.path.join(data_dir, scale), "prices")
    distinct = prices.distinct()
    total = distinct.count()
    exact = {r.product_id: r["count"] for r in distinct.groupBy("product_id").count().collect()}
    got = {r.product_id: r.records for r in price_history.frequent_products(prices, 0.01).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.009 * total:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * total


def _exact_keys(names):
    keys = set()
    for name in names:
        if name is None:
            continue
        key = unicodedata.normalize("NFKC", name).strip().lower()
        if key:
            keys.add(key)
    return keys


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_names_estimate(spark, data_dir, scale):
    products = read_table(spark, os.path.join(data_dir, scale), "products")
    exact = len(_exact_keys(r.name for r in products.select("name").collect()))
    assert profiling.approx_distinct_names(products).first()[0] == exact
    # a sketch far smaller than the key count estimates instead of counting
    sketched = profiling.approx_distinct_names(products, lg_entries=10).first()[0]
    assert abs(sketched - exact) <= 0.1 * exact


def test_name_keys_ignore_case_padding_and_unicode_form(spark):
    # made-up names: one product spelled in composed and decomposed form, padded and in upper case
    composed = "Pâté - Fine"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [
        product(1, composed),
        product(2, "  " + decomposed.upper() + "\t"),
        product(3, "PÂTÉ - FINE" + " " * 20),
        product(3, "PÂTÉ - FINE" + " " * 20),
        product(4, "ﬁne"),  # a ligature, unfolded by NFKC
        product(5, "fine "),
        product(6, "   "),
        product(7, None),
        product(8, "unique"),
    ]
    got = {r.name_key: (r.products, r.min_product_id) for r in profiling.duplicate_product_names(products_df(spark, rows)).collect()}
    assert got == {"pâté - fine": (3, 1), "fine": (2, 4)}
