"""One-pass cross-validation against plain refits of every fold."""

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pricewright.operators import cross_validation, features, regression
from pricewright.plans.regression_job import tune_price_model
from pricewright.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "house_sales").cache()


def test_scores_match_plain_refits(spark, sales):
    prepared = features.prepared_sales(sales)
    folded = cross_validation.with_fold(prepared, 3).cache()
    choice = cross_validation.choose_penalty(prepared, [1.0, 1e5], folds=3)
    for penalty, count, rmse, *_ in choice.scores:
        squares = 0.0
        for fold in range(3):
            model = regression.fit_price_model(folded.where(F.col("fold") != fold), reg_param=penalty)
            scored = regression.score(model, folded.where(F.col("fold") == fold))
            squares += scored.agg(F.sum((F.col("price") - F.col("prediction")) ** 2)).first()[0]
        assert count == folded.count()
        assert math.isclose(rmse, math.sqrt(squares / count), rel_tol=1e-3)


def test_tuning_reports_and_saves_the_best_model(spark, sales, tmp_dir):
    path = os.path.join(tmp_dir, "model")
    report = {r.reg_param: r for r in tune_price_model(sales, path).collect()}
    assert sorted(report) == list(cross_validation.PENALTIES)
    assert all(report[p].r2 >= 0.6 for p in (1.0, 1000.0, 10_000.0)) and report[100_000.0].r2 < report[1.0].r2
    (best,) = [r for r in report.values() if r.best]
    assert best.rmse == min(r.rmse for r in report.values())
    model = PipelineModel.load(path)
    assert regression.linear_stage(model).getRegParam() == best.reg_param
    assert regression.score(model, features.prepared_sales(sales)).where("prediction is null").count() == 0
    with pytest.raises(FileExistsError):
        tune_price_model(sales, path)


def test_missing_sales_and_features_are_errors(spark, sales):
    with pytest.raises(ValueError, match="two folds"):
        cross_validation.choose_penalty(features.prepared_sales(sales.where("false")))
    with pytest.raises(Exception, match="NULL regression feature"):
        cross_validation.choose_penalty(features.prepared_sales(sales.withColumn("grade", F.lit(None).cast("int"))))
