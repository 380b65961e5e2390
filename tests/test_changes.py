"""Applying the change feed: ordering, ties, repeats, deletes and the as-of view."""

import datetime as dt


from helpers import product, products_df
from pricewright.operators import changes
from pricewright.schemas import PRODUCT_CHANGE


def change(cid, pid, op, at, name="n", cost="1"):
    values = {f: None for f in PRODUCT_CHANGE.fieldNames()}
    values.update(change_id=cid, product_id=pid, op=op, changed_at=at)
    if op.strip().lower() != "delete":
        values.update(name=name, description=f"This describes {name}", cost=cost, markup="1", base_discount="1", promotional_discount="1")
    return tuple(values[f] for f in PRODUCT_CHANGE.fieldNames())


T = dt.datetime(2022, 1, 1)


def test_merge_rules(spark):
    base = products_df(spark, [product(1, "one"), product(1, "one"), product(2, "two"), product(3, "three")])
    feed = spark.createDataFrame(
        [
            change(10, 1, " UPDATE ", T + dt.timedelta(days=2), "one-new"),
            change(9, 1, "update", T + dt.timedelta(days=3), "one-newest"),  # later time wins over higher id
            change(11, 2, "delete", T + dt.timedelta(days=1)),
            change(12, 2, "Insert", T + dt.timedelta(days=1), "two-back"),  # same time, greater id wins
            change(13, 3, "delete", T),
            change(13, 3, "delete", T),  # repeated delivery
            change(14, 4, "insert", T, "four"),
            change(15, 5, "upsert", T, "ignored"),  # unknown operation
        ],
        PRODUCT_CHANGE,
    )
    got = {r.product_id: r.name for r in changes.merge_product_changes(base, feed).collect()}
    assert got == {1: "one-newest", 2: "two-back", 4: "four"}


def test_as_of(spark):
    base = products_df(spark, [product(1, "one")])
    feed = spark.createDataFrame(
        [change(1, 1, "update", T, "early"), change(2, 1, "delete", T + dt.timedelta(days=10))], PRODUCT_CHANGE
    )
    before = {r.product_id: r.name for r in changes.catalogue_as_of(base, feed, T - dt.timedelta(days=1)).collect()}
    middle = {r.product_id: r.name for r in changes.catalogue_as_of(base, feed, T + dt.timedelta(days=1)).collect()}
    after = {r.product_id: r.name for r in changes.catalogue_as_of(base, feed, T + dt.timedelta(days=30)).collect()}
    assert before == {1: "one"}
    assert middle == {1: "early"}
    assert after == {}
