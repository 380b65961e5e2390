"""Builders for small test inputs."""

from __future__ import annotations

import datetime as dt

from pricewright.schemas import LANDED_PRODUCT

START = dt.datetime(2020, 1, 1)


def product(pid, name="a", cost="100", markup="0", base="0", promo="0", **extra):
    row = {
        "product_id": pid,
        "name": name,
        "description": None if name is None else f"This describes {name}",
        "start_date": START,
        "elasticity": "highly-elastic",
        "markup": markup,
        "cost": cost,
        "base_discount": base,
        "promotional_discount": promo,
        "product_classification": "category-A",
        "competitive_intensity": "captive",
    }
    row.update(extra)
    return tuple(row[f] for f in LANDED_PRODUCT.fieldNames())


def products_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_PRODUCT)
