"""Loading price records into the price table, with a quarantine for unknown products."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import product, products_df
from pricewright.plans.price_load import load_prices, loaded_and_rejected, route_records
from pricewright.schemas import PRICE

T = dt.datetime(2022, 1, 1)


def records(spark, *product_ids):
    return spark.createDataFrame([(p, Decimal("1.00"), T, None, str(i), T) for i, p in enumerate(product_ids)], PRICE)


def test_loads_append_and_reject(spark, tmp_dir):
    products = products_df(spark, [product(1, name=""), product(2)])
    table = "prices_" + os.path.basename(tmp_dir).replace("-", "_")
    first, second = os.path.join(tmp_dir, "rejected-1"), os.path.join(tmp_dir, "rejected-2")
    load_prices(records(spark, 1, 2, 9), products, table, os.path.join(tmp_dir, "table"), first)
    assert sorted((r.product_id, r.route) for r in loaded_and_rejected(spark, table, first).collect()) == [
        (1, "loaded"), (2, "loaded"), (9, "rejected")
    ]
    with pytest.raises(FileExistsError):  # nothing is loaded twice by accident
        load_prices(records(spark, 1, 2), products, table, os.path.join(tmp_dir, "table"), first)
    assert spark.table(table).count() == 2
    load_prices(records(spark, 2), products, table, os.path.join(tmp_dir, "table"), second)
    assert spark.table(table).count() == 3
    spark.sql(f"DROP TABLE {table}")


def test_a_busy_product_has_one_route(spark):
    prices = records(spark, *[7] * 500, *[8] * 300, 1, 2)
    routed = route_records(prices.unionAll(prices), products_df(spark, [product(7), product(7), product(1)]))
    assert routed.groupBy("product_id", "route").count().collect().__len__() == 4
    assert {(r.product_id, r.route) for r in routed.collect()} == {(7, "loaded"), (8, "rejected"), (1, "loaded"), (2, "rejected")}
    assert routed.count() == 802


def test_empty_feed(spark):
    assert route_records(records(spark, 1).where("false"), products_df(spark, [])).count() == 0
