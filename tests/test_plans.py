"""Physical-plan properties that keep the jobs balanced and cheap on large inputs."""

import os
import re

import pytest

from pricewright.operators import price_history, validation
from pricewright.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_name_rule_reaches_the_scan(spark, tables):
    plan = plan_of(validation.invalid_names(read_table(spark, tables, "products")))
    assert "PushedFilters: [Or(IsNull(name),EqualTo(name,))]" in plan
    assert "Exchange" not in plan


def test_current_prices_aggregate_partially_before_the_shuffle(spark, tables):
    plan = plan_of(price_history.current_prices(read_table(spark, tables, "prices")))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_neighbour_windows_never_span_a_whole_product(spark, tables):
    plan = plan_of(price_history.price_change_deltas(read_table(spark, tables, "prices")))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows
    for keys in windows:
        # per-record windows are keyed by product and range; the edge summary is keyed by product only
        assert "product_id" in keys
    assert any("_b" in keys for keys in windows)


def test_hot_products_are_joined_on_a_salt(spark, tables):
    plan = plan_of(
        price_history.enriched_price_history(read_table(spark, tables, "prices"), read_table(spark, tables, "products"))
    )
    assert "_salt" in plan


def test_price_history_never_calls_python(spark, tables):
    prices = read_table(spark, tables, "prices")
    for df in (
        price_history.current_prices(prices),
        price_history.price_history_intervals(prices),
        price_history.daily_price_activity(prices),
    ):
        assert "Python" not in plan_of(df)
