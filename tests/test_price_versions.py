"""Catalogue versions over time, and what they imply for prices: as-of joins, history, audit, list changes."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from helpers import product, products_df
from pricewright.operators import changes, price_history, pricing
from pricewright.operators.as_of import as_of_join
from pricewright.operators.price_audit import price_history_audit
from pricewright.operators.price_level import monthly_price_level
from pricewright.operators.price_list_changes import price_list_changes, updated_price_list
from pricewright.operators.validation import clean_products
from pricewright.schemas import LANDED_PRODUCT, PRICE, PRODUCT_CHANGE, PRODUCT_COLUMNS
from pricewright.sources.tables import read_table
from test_changes import change

T = dt.datetime(2022, 1, 1)
DAY = dt.timedelta(days=1)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_as_of_join_matches_brute_force(spark, parts):
    draw = random.Random(parts)
    moment = lambda: T + DAY * draw.randrange(40)
    # one busy key with one busy moment, a few others, one without versions and one that is NULL
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), moment(), i) for i in range(300)] + [(1, T, i) for i in range(300, 500)]
    versions = {(draw.choice([1, 1, 2, None]), moment()): i for i in range(60)} | {(1, None): -1, (4, None): -2}
    joined = as_of_join(
        spark.createDataFrame(rows, "k long, t timestamp, row int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()], "k long, t timestamp, v int"),
        "k", "t", parts,
    )

    def in_force(key, time):
        known = [(t or dt.datetime.min, v) for (k, t), v in versions.items() if k == key and (t is None or t <= time)]
        return max(known)[1] if known else None

    assert bag(joined) == Counter((k, t, i, in_force(k, t)) for k, t, i in rows)


def test_history_holds_the_catalogue_of_every_moment(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    products, feed = read_table(spark, tables, "products"), read_table(spark, tables, "product_changes")
    history = changes.catalogue_history(products, feed).cache()
    times = sorted(r.changed_at for r in feed.select("changed_at").collect())
    moments = [times[0] - DAY, times[0], times[len(times) // 2], times[len(times) // 2] + DAY / 2, times[-1]]
    for moment in moments:
        valid = (history.valid_from.isNull() | (history.valid_from <= moment)) & (history.valid_to.isNull() | (history.valid_to > moment))
        assert bag(history.where(valid).select(*PRODUCT_COLUMNS)) == bag(changes.catalogue_as_of(products, feed, moment))
    history.unpersist()


def test_history_intervals(spark):
    products = products_df(spark, [product(1, "one"), product(1, "one"), product(2, "two")])
    feed = spark.createDataFrame(
        [
            change(1, 1, "update", T, "lost"),
            change(2, 1, " Update", T, "kept"),  # same moment: the greater id counts
            change(2, 1, " Update", T, "kept"),
            change(3, 1, "delete", T + DAY),
            change(4, 1, "insert", T + 2 * DAY, "back"),
            change(5, 3, "rename", T, "no such operation"),
        ],
        PRODUCT_CHANGE,
    )
    got = changes.catalogue_history(products, feed).select("product_id", "name", "valid_from", "valid_to")
    assert bag(got) == Counter(
        [(1, "one", None, T), (1, "kept", T, T + DAY), (1, "back", T + 2 * DAY, None), (2, "two", None, None)]
    )


def price(pid, at, amount="10.00", tag="t"):
    from decimal import Decimal

    return (pid, None if amount is None else Decimal(amount), at, True, tag, at)


def test_audit_uses_the_catalogue_of_the_record_s_own_time(spark):
    products = products_df(spark, [product(1, cost="100"), product(2, name="", cost="100")])
    feed = spark.createDataFrame([change(1, 1, "update", T, cost="50"), change(2, 1, "delete", T + 2 * DAY)], PRODUCT_CHANGE)
    records = [price(1, T - DAY), price(1, T), price(1, T), price(1, T + DAY, None), price(1, T + 3 * DAY), price(2, T), price(9, T)]
    audited = price_history_audit(spark.createDataFrame(records, PRICE), products, feed)
    got = {(r.product_id, r.updated_time): (r.gross_price, r.gap) for r in audited.collect()}
    updated = 50 * 1.01 / (1 - 0.02)
    assert audited.count() == 6
    assert got[1, T - DAY] == (100, -90)
    assert got[1, T] == pytest.approx((updated, 10 - updated))
    assert got[1, T + DAY] == (pytest.approx(updated), None)
    assert got[1, T + 3 * DAY] == got[2, T] == got[9, T] == (None, None)


def test_changes_turn_the_old_price_list_into_the_new_one(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    products, feed = read_table(spark, tables, "products"), read_table(spark, tables, "product_changes")
    listed = lambda catalogue: pricing.price_list(clean_products(catalogue)).distinct()
    found = price_list_changes(products, feed).cache()
    assert {r.status for r in found.select("status").distinct().collect()} == {"added", "changed", "removed"}
    updated = updated_price_list(listed(products), found)
    assert bag(updated) == bag(listed(changes.merge_product_changes(products, feed)))
    found.unpersist()


def test_unchanged_entries_are_not_listed(spark):
    products = products_df(spark, [product(1, "n", cost="1", markup="1", base="1", promo="1"), product(2, ""), product(3, "three")])
    feed = spark.createDataFrame(
        [change(1, 1, "update", T), change(2, 2, "update", T, ""), change(3, 3, "update", T, ""), change(4, 4, "delete", T)],
        PRODUCT_CHANGE,
    )
    assert [(r.product_id, r.status) for r in price_list_changes(products, feed).collect()] == [(3, "removed")]


def test_last_month_counts_every_product_with_a_price_record(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    prices = read_table(spark, tables, "prices")
    level = monthly_price_level(prices, read_table(spark, tables, "products")).collect()
    last = max(r.month for r in level)
    assert sum(r.products for r in level if r.month == last) == price_history.current_prices(prices).count()


def test_level_fills_months_without_records(spark):
    products = products_df(spark, [product(1, product_classification=" A "), product(2, product_classification="a")])
    records = [price(1, dt.datetime(2022, 1, 31), "10.00"), price(1, dt.datetime(2022, 4, 1), None), price(2, dt.datetime(2022, 2, 5), "30.00")]
    level = monthly_price_level(spark.createDataFrame(records + records[:1], PRICE), products).collect()
    months = [dt.date(2022, m, 1) for m in (1, 2, 3, 4)]
    assert sorted(map(tuple, level)) == [
        (months[0], "a", 1, 1, 10.0), (months[1], "a", 2, 2, 20.0), (months[2], "a", 2, 2, 20.0), (months[3], "a", 2, 1, 30.0)
    ]


def test_empty_inputs(spark):
    products, feed, prices = (spark.createDataFrame([], s) for s in (LANDED_PRODUCT, PRODUCT_CHANGE, PRICE))
    assert changes.catalogue_history(products, feed).count() == 0
    assert price_history_audit(prices, products, feed).count() == 0
    assert price_list_changes(products, feed).count() == 0
    assert monthly_price_level(prices, products).count() == 0
