"""Operators on empty inputs return empty (or zero) results instead of failing."""

from pricewright.operators import changes, price_history, pricing, profiling, validation
from pricewright.schemas import LANDED_PRODUCT, PRICE, PRODUCT_CHANGE


def test_empty_catalogue(spark):
    products = spark.createDataFrame([], LANDED_PRODUCT)
    assert validation.validation_summary(products).first().input_rows == 0
    assert validation.subtract_rows(products).count() == 0
    assert pricing.top_discounted_products(products).count() == 0
    assert profiling.approx_gross_price_quantiles(products).count() == 0
    assert profiling.approx_distinct_names(products).first()[0] == 0
    feed = spark.createDataFrame([], PRODUCT_CHANGE)
    assert changes.merge_product_changes(products, feed).count() == 0


def test_empty_price_history(spark):
    prices = spark.createDataFrame([], PRICE)
    assert price_history.current_prices(prices).count() == 0
    assert price_history.price_history_intervals(prices).count() == 0
    assert price_history.price_change_deltas(prices).count() == 0
    assert price_history.frequent_products(prices).count() == 0
    assert price_history.enriched_price_history(prices, spark.createDataFrame([], LANDED_PRODUCT)).count() == 0

