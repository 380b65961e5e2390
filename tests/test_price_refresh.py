"""Refreshing the price table, periods of outdated prices, and the resale index."""

import datetime as dt
import math
import os
import random
from collections import Counter
from decimal import Decimal

import numpy as np

from pricewright.operators import features
from pricewright.operators.price_history import current_active_prices
from pricewright.operators.price_refresh import refreshed_prices, target_prices
from pricewright.operators.resale_index import index_levels, repeat_sales_index, resales_by_year
from pricewright.operators.stale_prices import stale_price_periods
from pricewright.schemas import PRICE
from pricewright.sources.tables import read_table

T = dt.datetime(2022, 1, 1)
HOUR = dt.timedelta(hours=1)


def price(pid, amount, at=T, active=True, landed=None, tag="t"):
    return (pid, None if amount is None else Decimal(amount), at, active, tag, landed or at)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_targets_are_rounded_half_away_from_zero_from_the_written_number(spark):
    listed = [(1, 1.005), (2, -2.675), (3, 1e10), (4, None), (5, 12.0)]
    found = target_prices(spark.createDataFrame(listed, "product_id long, gross_price double"))
    assert {r.product_id: str(r.target) for r in found.collect()} == {1: "1.01", 2: "-2.68", 5: "12.00"}


def test_refresh_keeps_adds_and_retires(spark):
    records = [
        price(1, "5.00"), price(1, "5.00"), price(1, "4.00", T - HOUR),  # at its price: one record stays
        price(2, "5.00"), price(2, "9.00", active=None),  # moved
        price(3, "5.00"), price(3, "1.00", active=False),  # no longer listed
    ]
    listed = spark.createDataFrame([(1, 5.0), (2, 6.0), (4, 7.5)], "product_id long, gross_price double")
    now = dt.datetime(2027, 1, 1)
    table = refreshed_prices(spark.createDataFrame(records, PRICE), listed, now).cache()
    assert {(r.product_id, str(r.price)) for r in table.where("active").collect()} == {(1, "5.00"), (2, "6.00"), (4, "7.50")}
    assert table.count() == 8 and table.where("active is null").count() == 1
    assert table.where("product_id = 4").first().price_product_unique_id == "4-7.50"
    assert current_active_prices(table).count() == 3
    assert bag(refreshed_prices(table, listed, now + HOUR)) == bag(table)
    table.unpersist()


def test_periods_of_outdated_prices(spark):
    records = [
        price(1, "1.00"),
        price(1, "2.00", T + 2 * HOUR, landed=T + 5 * HOUR),  # shown three hours late
        price(1, "2.00", T + 3 * HOUR, landed=T + 9 * HOUR),  # the same price: no new period
        price(1, None, T + 6 * HOUR, landed=T + 7 * HOUR),
        price(2, "1.00"), price(2, "3.00", T + HOUR),  # always in time
        price(3, "4.00", landed=T + HOUR),  # nothing to show at first
    ]
    got = stale_price_periods(spark.createDataFrame(records + records[:2], PRICE)).collect()
    one, two, four = Decimal("1.00"), Decimal("2.00"), Decimal("4.00")
    assert sorted(map(tuple, got)) == [
        (1, T + 2 * HOUR, T + 5 * HOUR, two, one),
        (1, T + 6 * HOUR, T + 7 * HOUR, None, two),
        (3, T, T + HOUR, four, None),
    ]
    assert stale_price_periods(spark.createDataFrame([], PRICE)).count() == 0


def test_outdated_prices_of_a_frequent_product(spark):
    draws = random.Random(3)  # records made up for the test
    hours = lambda most: draws.randrange(most) * HOUR
    records = [price(draws.choice([1, 1, 1, 2]), draws.choice([None, "1.00", "2.00"]), at := T + hours(300), landed=at + hours(9), tag=draws.choice("ab")) for _ in range(400)]
    expected = []
    for pid in (1, 2):
        own = sorted((r for r in records if r[0] == pid), key=lambda r: (r[2], r[5], r[4], r[1] is not None, r[1] or 0))
        states = []
        for t in sorted({t for r in own for t in (r[2], r[5])}):
            due, shown = ([r[1] for r in own if r[k] <= t] for k in (2, 5))
            state = (due[-1], shown[-1] if shown else None)
            if not states or states[-1][1:] != state:
                states.append((t, *state))
        expected += [(pid, a[0], b[0], *a[1:]) for a, b in zip(states, states[1:]) if a[1] != a[2]]
    periods = stale_price_periods(spark.createDataFrame(records + records[:50], PRICE))
    assert sorted(map(tuple, periods.collect()), key=lambda r: r[:2]) == expected
    # put in ranges once, the records of a product are not shuffled again for their neighbours
    assert "hashpartitioning(product_id" not in periods._jdf.queryExecution().executedPlan().toString()


def test_index_equals_least_squares_over_all_pairs(spark, data_dir):
    sales = features.prepared_sales(read_table(spark, os.path.join(data_dir, "sf0.01"), "house_sales"))
    days = {}
    for r in sales.collect():
        days.setdefault(r.id, {}).setdefault(r.sale_date, []).append(r.price)
    pairs = []
    for house in days.values():
        dates = sorted(house)
        for a, b in zip(dates, dates[1:]):
            if a.year < b.year:
                pairs.append((a.year, b.year, math.log(np.mean(house[b]) / np.mean(house[a]))))
    years = sorted({y for a, b, _ in pairs for y in (a, b)})
    rows = np.array([[(y == b) - (y == a) for y in years[1:]] for a, b, _ in pairs], float)
    levels = [0.0, *np.linalg.lstsq(rows, np.array([g for *_, g in pairs]), rcond=None)[0]]
    got = sorted(map(tuple, repeat_sales_index(sales).collect()))
    assert [(y, sum(y in p[:2] for p in pairs)) for y in years] == [g[:2] for g in got]
    assert np.allclose([100 * math.exp(v) for v in levels], [g[2] for g in got])


def test_years_that_nothing_links_have_no_index(spark):
    assert index_levels([(2000, 2002, 1, math.log(2)), (2001, 2003, 2, 0.5)]) == [
        (2000, 1, 100.0), (2001, 2, None), (2002, 1, 200.0), (2003, 2, None)
    ]
    assert index_levels([]) == []
    none = spark.createDataFrame([], "id long, sale_date date, price double")
    assert resales_by_year(none).count() == repeat_sales_index(none).count() == 0
