"""Reports over the price history and the change feed."""

from pricewright.operators import price_history
from pricewright.schemas import PRICE, PRODUCT_CHANGE


def test_hot_product_report_counts_distinct_records_and_changes(spark):
    import datetime as dt

    t = dt.datetime(2022, 1, 1)
    price_rows = [(7, None, t + dt.timedelta(minutes=i), True, "7-x", t) for i in range(60)]
    price_rows += [(7, None, t, True, "7-x", t)] * 5  # repeated deliveries of one record
    price_rows += [(i, None, t, True, f"{i}-x", t) for i in range(100, 140)]
    prices = spark.createDataFrame(price_rows, PRICE)
    change_rows = [(1, 7, "update", t) + (None,) * 10, (1, 7, "update", t) + (None,) * 10, (2, 9, "delete", t) + (None,) * 10]
    feed = spark.createDataFrame(change_rows, PRODUCT_CHANGE)
    got = {r.product_id: r for r in price_history.hot_product_report(prices, feed, share=0.05).collect()}
    assert set(got) == {7, 9}
    assert got[7].price_records == 60 and abs(got[7].price_share - 0.6) < 1e-12
    assert got[7].change_events == 1 and got[9].change_events == 1 and got[9].price_records == 0
