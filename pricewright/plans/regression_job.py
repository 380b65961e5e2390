"""The house-price prediction job.

Reads house sales from comma-separated text with a header (types inferred),
prepares them, splits them 70/30 by a seeded hash of each row, fits the Lasso
model on the training side and writes price and prediction of every test
row as headerless comma-separated text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import cross_validation, features, regression
from pricewright.schemas import HOUSE_SALE
from pricewright.session import checkpointed, stored
from pricewright.sources.formats import read_csv_inferred, read_csv_typed, write_csv
from pricewright.sources.storage import check_destinations

PREDICTION_SCHEMA = "price double, prediction double"
_WIDER = {("int", "bigint"), ("int", "double"), ("bigint", "double"), ("int", "float")}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """House sales from CSV with a header: names from the header, types inferred.

    An inferred integer column is widened to the declared type where the
    declared type is wider (a key stored as bigint may happen to fit 32 bits
    in one file and not in the next).
    """
    inferred = read_csv_inferred(spark, path)
    declared = {f.name: f.dataType.simpleString() for f in HOUSE_SALE.fields}
    columns = []
    for name, dtype in inferred.dtypes:
        target = declared.get(name)
        if target and (dtype, target) in _WIDER:
            columns.append(F.col(name).cast(target).alias(name))
        else:
            columns.append(F.col(name))
    return inferred.select(*columns)


def predictions(sales: DataFrame, seed: int = 2020, weights=(0.7, 0.3), max_iter: int = regression.MAX_ITER) -> DataFrame:
    """Price and prediction of every test-side row of the prepared sales."""
    split = checkpointed(features.split_sides(features.prepared_sales(sales), weights, seed))
    model = regression.fit_price_model(split.where(F.col("side") == "train"), max_iter)
    return regression.score(model, split.where(F.col("side") == "test")).select("price", "prediction")


def predict_house_prices_job(
    spark: SparkSession, sales_csv_path: str, output_path: str, seed: int = 2020, mode: str | None = None
) -> None:
    """Read sales CSV, fit on the training side, write test-side price and prediction as CSV."""
    check_destinations(spark, [output_path], mode)
    write_csv(predictions(read_sales_csv(spark, sales_csv_path), seed), output_path, mode)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a written prediction file as (price, prediction)."""
    return read_csv_typed(spark, path, PREDICTION_SCHEMA)


def tune_price_model(
    sales: DataFrame,
    model_path: str,
    penalties: Sequence[float] = cross_validation.PENALTIES,
    folds: int = cross_validation.FOLDS,
    seed: int = 2020,
    mode: str | None = None,
) -> DataFrame:
    """Choose the penalty by cross-validation, fit the model with it on all prepared sales and save it.

    Returns one row per penalty with its error over all held-out predictions.
    ``pyspark.ml.PipelineModel.load(model_path)`` gives the saved model.
    """
    spark = sales.sparkSession
    check_destinations(spark, [model_path], mode)
    prepared = stored(features.prepared_sales(sales), "prepared-sales")
    choice = cross_validation.choose_penalty(prepared, penalties, folds, seed)
    writer = regression.fit_price_model(prepared, reg_param=choice.best).write()
    (writer.overwrite() if mode == "overwrite" else writer).save(model_path)
    return spark.createDataFrame(choice.scores, cross_validation.REPORT)
