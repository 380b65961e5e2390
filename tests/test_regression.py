"""The Lasso price model: its objective against a brute-force solver, and its quality."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators import features, regression
from pricewright.plans import house_queries
from pricewright.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "house_sales")


def brute_force_objective(x, y, reg):
    """Minimize (1/2n)|y - b - Xw|^2 + reg * sum(s_j |w_j|) by coordinate descent on the Gram matrix."""
    n = len(y)
    s = x.std(axis=0, ddof=1)
    keep = s > 0
    xs = (x[:, keep] - x[:, keep].mean(axis=0)) / s[keep]
    yc = y - y.mean()
    gram = xs.T @ xs / n
    corr = xs.T @ yc / n
    u = np.zeros(xs.shape[1])
    for _ in range(20000):
        for j in range(len(u)):
            rho = corr[j] - gram[j] @ u + gram[j, j] * u[j]
            u[j] = np.sign(rho) * max(abs(rho) - reg, 0.0) / gram[j, j]
    residual = yc - xs @ u
    return residual @ residual / (2 * n) + reg * np.abs(u).sum()


def test_lasso_objective_is_within_a_tenth_of_a_percent_of_the_minimum(spark, sales):
    prepared = features.prepared_sales(sales)
    report = house_queries.lasso_fit(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).first()
    rows = features.normalized(prepared).select("price", features.as_array(features.NORMALIZED_VECTOR).alias("x")).collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.price for r in rows])
    best = brute_force_objective(x, y, regression.REG_PARAM)
    assert report.n_rows == len(y)
    assert report.objective <= best * 1.001
    assert report.r2 > 0.6


def test_split_is_stable_and_near_seventy_percent(spark, sales):
    prepared = features.prepared_sales(sales)
    a = {(r.id, r.sale_date, r.price): r.side for r in features.split_sides(prepared, seed=3).collect()}
    b = {(r.id, r.sale_date, r.price): r.side for r in features.split_sides(prepared.repartition(7), seed=3).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.7) <= max(0.01, 3 / len(a) ** 0.5)


def test_held_out_quality(spark, data_dir):
    report = house_queries.price_model_evaluation(spark, os.path.join(data_dir, "sf0.01")).first()
    split = features.split_sides(features.prepared_sales(read_table(spark, os.path.join(data_dir, "sf0.01"), "house_sales")))
    std = split.where(F.col("side") == "test").agg(F.stddev_samp("price")).first()[0]
    assert report.r2 >= 0.6
    assert report.rmse <= 0.65 * std
    assert report.n_train + report.n_test == split.count()


def test_scoring_every_sale(spark, data_dir, sales):
    scored = house_queries.score_house_prices(spark, os.path.join(data_dir, "sf0.01"))
    assert scored.count() == sales.count()
    positive = scored.where(F.col("price") > 0).select("price", "prediction").collect()
    y = np.array([r.price for r in positive])
    p = np.array([r.prediction for r in positive])
    assert 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.6


def test_null_feature_fails_the_job(spark, data_dir):
    odd = read_table(spark, os.path.join(data_dir, "odd"), "house_sales")
    with pytest.raises(Exception, match="has a NULL regression feature"):
        features.assembled(features.prepared_sales(odd)).collect()
    with pytest.raises(Exception, match="has a NULL regression feature"):
        regression.fit_price_model(features.prepared_sales(odd))


def test_sales_csv_reader_infers_and_widens(spark, tmp_dir):
    from pricewright.plans.regression_job import read_sales_csv
    from pricewright.schemas import HOUSE_SALE

    header = ",".join(HOUSE_SALE.fieldNames())
    # made-up sales for the test; the second has an empty (NULL) price and renovation year
    lines = [
        header,
        "1001,2021-03-16,796000.0,4,2.5,3280,6557,2.0,0,0,4,11,2320,960,1999,0,98096,47.3,-122.257,3344,5603",
        "5000000000,2024-01-02,,3,1.75,1500,4000,1.0,1,2,3,7,1500,0,2021,,98001,47.51,-122.2,1400,4100",
    ]
    path = os.path.join(tmp_dir, "sales.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_sales_csv(spark, path)
    assert df.columns == HOUSE_SALE.fieldNames()
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["sale_date"] == "date" and types["price"] == "double"
    assert types["bedrooms"] == "int" and types["bathrooms"] == "double" and types["yr_renovated"] == "int"
    rows = {r.id: r for r in df.collect()}
    assert rows[5000000000].price is None and rows[5000000000].yr_renovated is None
    assert rows[1001].lat == 47.3


def test_small_ids_are_widened_to_bigint(spark, tmp_dir):
    from pricewright.plans.regression_job import read_sales_csv

    path = os.path.join(tmp_dir, "small.csv")
    with open(path, "w") as fh:
        fh.write("id,price\n1,2.0\n2,3.5\n")
    assert dict(read_sales_csv(spark, path).dtypes) == {"id": "bigint", "price": "double"}


def test_features_are_ordered_and_normalized_per_row(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = house_queries.normalized_features(spark, tables).collect()
    source = {
        (r.id, r.sale_date, r.price): r
        for r in features.prepared_sales(read_table(spark, tables, "house_sales")).collect()
    }
    assert len(rows) == len(source)
    for r in rows:
        sale = source[(r.id, r.sale_date, r.price)]
        assert r.features == [float(sale[f]) for f in features.FEATURES]
        norm = float(np.sqrt(np.sum(np.square(r.features))))
        if norm == 0:
            assert r.norm_features == r.features
        else:
            assert np.allclose(r.norm_features, np.array(r.features) / norm, rtol=1e-12, atol=0)
            assert abs(np.linalg.norm(r.norm_features) - 1.0) < 1e-12


def test_all_zero_vector_is_left_as_it_is(spark):
    zero = {f: 0 for f in features.FEATURES if f != "age"}
    zero.update(id=1, price=1.0, yr_built=2020)
    df = spark.createDataFrame([zero])
    out = features.normalized(features.with_age(df)).select(features.as_array(features.NORMALIZED_VECTOR)).first()[0]
    assert out == [0.0] * len(features.FEATURES)
