"""Seed data from word lists: positions, laws of the generated values, repeatability."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricewright.operators import generate
from pricewright.plans import seed_queries
from pricewright.sources.tables import read_table


def test_line_numbers_are_gapless_whatever_the_partitioning(spark):
    # made-up word lists for the test: two lists, repeated and empty lines
    rows = [(i * 3, "product" if i % 3 else "customer", f"line {i % 7}" if i % 11 else "") for i in range(500)]
    lines = spark.createDataFrame(rows, "line_id long, list_name string, line string")
    for parts in (1, 7):
        numbered = generate.number_lines(lines.repartition(parts)).collect()
        for name in ("product", "customer"):
            mine = sorted((r.line_id, r.ordinal, r.line) for r in numbered if r.list_name == name)
            assert [o for _, o, _ in mine] == list(range(len(mine)))
            originals = sorted((i, line) for i, n, line in rows if n == name)
            assert [(i, line) for i, _, line in mine] == originals


def test_generated_products_follow_their_laws(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "name_lines")
    n = lines.where(F.col("list_name") == "product").count()
    products = generate.generate_products(lines, seed=7).collect()
    assert len(products) == n + 4
    assert sorted(p.product_id for p in products) == list(range(1, n + 5))
    as_of = dt.datetime(2020, 12, 31)
    for p in products:
        assert p.description == "This describes " + p.name
        assert 100 <= p.cost <= 5000
        assert all(0 <= v <= 10 for v in (p.markup, p.base_discount, p.promotional_discount))
        assert p.start_date.time() == dt.time(0)
        assert 1 <= (as_of - p.start_date).days <= 1000
        assert p.elasticity in generate.ELASTICITIES
        assert p.product_classification in generate.PRODUCT_CLASSIFICATIONS
        assert p.competitive_intensity in generate.COMPETITIVE_INTENSITIES
        if p.product_id > n:
            assert p.name == ""
    again = {tuple(r) for r in generate.generate_products(lines.repartition(5), seed=7).collect()}
    assert again == {tuple(r) for r in products}


def test_generated_prices_and_customers(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "name_lines")
    products = {p.product_id: p for p in generate.generate_products(lines).collect()}
    prices = generate.generate_prices(lines).collect()
    n = len(products) - 4
    assert sorted(p.product_id for p in prices) == list(range(1, n + 1))
    for p in prices:
        source = products[p.product_id]
        assert 0 <= p.price - source.cost <= 50 and (p.price - source.cost) % 1 == 0
        assert 1 <= (p.updated_time - source.start_date).days <= 1000
        pid, tag = p.price_product_unique_id.split("-", 1)
        assert int(pid) == p.product_id and 100 <= float(tag) <= 5000
    customers = generate.generate_customers(lines).collect()
    count = lines.where(F.col("list_name") == "customer").count()
    assert sorted(int(c.customer_id[1:]) for c in customers) == list(range(count))


def test_seeding_twice_fails_on_the_key(spark, data_dir, tmp_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "name_lines")
    flagged = generate.with_product_values(generate.product_skeleton(lines))
    products = flagged.drop("listed")
    prices = generate.prices_for(flagged)
    customers = generate.generate_customers(lines)
    seed_queries.load_seed_tables(spark, products, prices, customers, tmp_dir, "seedtest")
    assert spark.table("seedtest_product").count() == products.count()
    try:
        seed_queries.load_seed_tables(spark, products, prices, customers, tmp_dir, "seedtest")
    except ValueError:
        pass
    else:
        raise AssertionError("a second load with the same keys must fail")
    assert spark.table("seedtest_product").count() == products.count()
    with pytest.raises(ValueError, match="repeat"):
        seed_queries.load_seed_tables(spark, products.unionAll(products.limit(1)), prices, customers, f"{tmp_dir}/other", "seedrepeat")
    assert spark.table("seedrepeat_product").count() == 0


def test_generated_catalogue_validates_to_four_rejected(spark, tmp_dir):
    """1,000 listed names give 1,004 products: the 4 blank ones are rejected, 1,000 are priced."""
    from pricewright.operators import pricing, validation

    # made-up product names for the test, padded like a word list, some with commas
    names = [f"{'Tea' if i % 3 else 'Soup, hot'} - Blend {i}".ljust(38) for i in range(1000)]
    lines = spark.createDataFrame([(i, "product", n) for i, n in enumerate(names)], "line_id long, list_name string, line string")
    products = generate.generate_products(lines, seed=11)
    landed = products.select(
        *[F.col(c).cast("string").alias(c) if t.startswith("decimal") else F.col(c) for c, t in products.dtypes]
    )
    clean, rejected = validation.validate(landed)
    assert landed.count() == 1004
    assert rejected.count() == 4
    assert clean.count() == 1000
    assert pricing.price_list(clean).where(F.col("gross_price").isNotNull()).count() == 1000
