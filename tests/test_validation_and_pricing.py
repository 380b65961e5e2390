"""Hand-written validation and pricing cases, and the laws that tie the outputs together."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import product, products_df
from pricewright.functions.measures import measure_as_decimal, parse_measure
from pricewright.operators import pricing, validation

# (name, cost, markup, base, promo, expected route, expected gross price)
CASES = [
    ("a", "100", "10", "5", "5", "clean", 122.2222222222),
    ("a", "100", "0", "0", "0", "clean", 100.0),
    ("", "100", "0", "5", "0", "rejected", None),
    (None, "100", "0", "5", "0", "rejected", None),
    (" ", "100", "0", "20", "0", "clean", 125.0),
    ("a", "100", "0", "-1", "0", "rejected", None),
    ("a", "100", "0", "-0.5", "0", "rejected", None),
    ("a", "100", "0", "98.99", "0", "clean", 9900.990099),
    ("a", "100", "0", "99", "0", "rejected", None),
    ("", "100", "0", "150", "0", "rejected", None),
    ("a", "100", "0", None, "0", "clean", None),
    ("a", "100", "0", "90", "10", "clean", None),
    ("a", "100", "0", "90", "20", "clean", -1000.0),
    ("a", "100", "0", "0", "-25", "clean", 80.0),
    ("a\t", " 100 ", "1e1", " 5", "5 ", "clean", 122.2222222222),
    ("a", "100", "0", "n/a", "0", "clean", None),
    ("a", "100", "0", "12%", "0", "clean", None),
    ("a", "1,234.50", "0", "0", "0", "clean", None),
    ("a", "100", "0", "", "0", "clean", None),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [product(i + 1, n, c, m, b, p) for i, (n, c, m, b, p, _, _) in enumerate(CASES)]
    return products_df(spark, rows)


def test_routes_and_gross_prices(cases):
    routed = {r.product_id: r.route for r in validation.routed(cases).collect()}
    priced = {r.product_id: r.gross_price for r in pricing.with_gross_price(cases).collect()}
    for i, (_, _, _, _, _, route, gross) in enumerate(CASES):
        pid = i + 1
        assert routed[pid] == route, f"case {pid}"
        if route == "clean":
            if gross is None:
                assert priced[pid] is None, f"case {pid}"
            else:
                assert math.isclose(priced[pid], gross, rel_tol=1e-9), f"case {pid}"


def test_three_copies_of_rejected_row(spark):
    bad = product(1, "", base="5")
    good = product(2, "a")
    df = products_df(spark, [bad, bad, bad, good, good])
    clean, rejected = validation.validate(df)
    assert clean.count() == 2
    assert rejected.count() == 1
    # the plain bag difference keeps two of the three copies
    assert validation.subtract_rows(df).where(F.col("product_id") == 1).count() == 2
    assert validation.subtract_rows(df).where(F.col("product_id") == 2).count() == 2
    assert validation.rule_violations(df).count() == 3


def test_row_breaking_both_rules_is_rejected_once(spark):
    both = product(1, "", base="150")
    df = products_df(spark, [both])
    assert validation.rule_violations(df).count() == 2
    assert validation.rejected_products(df).count() == 1
    reasons = validation.rejection_reasons(df).collect()
    assert [(r.bad_name, r.bad_discount) for r in reasons] == [(True, True)]


def test_summary_law(spark):
    rows = [product(1, "", base="5")] * 3 + [product(2, "a")] * 2 + [product(3, "a", base="99")]
    s = validation.validation_summary(products_df(spark, rows)).first()
    assert s.input_rows == 6 and s.distinct_rows == 3
    assert s.invalid_name_rows == 3 and s.invalid_discount_rows == 1 and s.both_rows == 0
    assert s.rejected_rows == 2 and s.clean_rows == 2


def test_measure_parsing(spark):
    df = spark.createDataFrame(
        [(" 12.5 ",), ("1e3",), ("-0.5",), ("+.5",), ("1.",), ("n/a",), ("-",), ("12%",), ("1,234.50",), ("12,50",), ("",), (None,), ("\t7\t",)],
        "v string",
    )
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    assert got == [12.5, 1000.0, -0.5, 0.5, 1.0, None, None, None, None, None, None, None, 7.0]


def test_decimal_conversion_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2.675",), ("-2.675",), ("1.5e3",), ("99999999999",), ("x",)], "v string")
    got = [r[0] for r in df.select(measure_as_decimal("v")).collect()]
    assert [None if g is None else str(g) for g in got] == ["2.68", "-2.68", "1500.00", None, None]


def test_clean_side_and_pricing_have_no_shuffle_or_python(spark, cases):
    for df in (validation.clean_products(cases), pricing.price_list(validation.clean_products(cases))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan


@settings(max_examples=25, deadline=None)
@given(
    cost=st.decimals(min_value=0, max_value=10000, places=2),
    markup=st.decimals(min_value=0, max_value=50, places=2),
    base=st.decimals(min_value=0, max_value=60, places=2),
    promo=st.decimals(min_value=0, max_value=30, places=2),
)
def test_discounts_off_gross_price_give_cost_plus_markup(spark, cost, markup, base, promo):
    df = products_df(spark, [product(1, "a", str(cost), str(markup), str(base), str(promo))])
    g = pricing.with_gross_price(df).first().gross_price
    c, m, b, p = float(cost), float(markup), float(base), float(promo)
    assert math.isclose(g * (1 - (b + p) / 100), c * (1 + m / 100), rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 5), st.sampled_from(["a", "", None, " "]), st.sampled_from(["5", "-1", "99", None, "x"])),
        min_size=1,
        max_size=12,
    )
)
def test_every_distinct_row_lands_in_exactly_one_output(spark, rows):
    df = products_df(spark, [product(pid, name, base=b) for pid, name, b in rows])
    clean, rejected = validation.validate(df)
    clean_rows = {tuple(r) for r in clean.collect()}
    rejected_rows = [tuple(r) for r in rejected.collect()]
    assert len(rejected_rows) == len(set(rejected_rows))
    assert not clean_rows & set(rejected_rows)
    assert clean_rows | set(rejected_rows) == {tuple(r) for r in df.collect()}
    # with unique rows the set-algebra form gives the same clean rows
    assert Counter(map(tuple, validation.subtract_rows(df.distinct()).collect())) == Counter(
        map(tuple, validation.clean_products(df.distinct()).collect())
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9, places=4),
            st.sampled_from(["", " ", "\t", "  \t"]),
            st.sampled_from(["", " ", "\t\n"]),
            st.booleans(),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_measure_parsing_agrees_with_python(spark, values):
    texts = []
    for number, lead, trail, scientific in values:
        body = f"{float(number):e}" if scientific else str(number)
        texts.append((lead + body + trail,))
    got = [r[0] for r in spark.createDataFrame(texts, "v string").select(parse_measure("v")).collect()]
    assert got == [float(t.strip()) for (t,) in texts]


def test_nothing_is_written_when_an_output_exists(spark, cases, tmp_dir):
    import os

    from pricewright.plans.catalogue_jobs import validate_and_price

    clean, rejected, price_list = (os.path.join(tmp_dir, n) for n in ("clean", "rejected", "price-list"))
    os.makedirs(rejected)
    with pytest.raises(FileExistsError):
        validate_and_price(cases, clean, rejected, price_list)
    assert not os.path.exists(clean) and not os.path.exists(price_list)
    validate_and_price(cases, clean, rejected, price_list, mode="overwrite")
    assert spark.read.text(price_list).count() == validation.clean_products(cases).count()
