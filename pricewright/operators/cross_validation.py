"""Choosing the price model's penalty by cross-validation, in one pass over the sales.

A least-squares fit sees its data only through their count, means and
covariances, and these add up: the sums of all folds but one are the training
data of that fold's model. So the sales are read once, each task sums the
products of its rows per fold, and all fits and scores follow from a handful
of small matrices, whatever the number of sales, folds or penalties.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.features import FEATURES, LABEL, NORMALIZED_VECTOR, as_array, normalized, uniform_draw
from pricewright.operators.regression import lasso

PENALTIES = (1.0, 1000.0, 10_000.0, 100_000.0)
FOLDS = 5
PARALLEL_FITS = 8
REPORT = "reg_param double, n_rows bigint, rmse double, r2 double, best boolean"


def with_fold(sales: DataFrame, folds: int = FOLDS, seed: int = 2020) -> DataFrame:
    """Add ``fold`` (from 0), drawn from each row's values and the seed, so that reruns agree."""
    return sales.withColumn("fold", F.floor(uniform_draw(seed, sales.columns) * folds).cast("int"))


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fold, the sum over this task's rows of all products of (1, features, label), as one flat list."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        fold, label = batch.column("fold").to_numpy(), batch.column(LABEL).to_numpy()
        x = batch.column("x").flatten().to_numpy().reshape(len(fold), -1)
        rows = np.column_stack([np.ones(len(fold)), x, label])
        for k in np.unique(fold):
            of_fold = rows[fold == k]
            sums[int(k)] = sums.get(int(k), 0) + of_fold.T @ of_fold
    if sums:
        flat = [pa.array(list(sums), pa.int32()), pa.array([list(m.ravel()) for m in sums.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(flat, names=["fold", "products"])


def fold_sums(sales: DataFrame) -> dict[int, np.ndarray]:
    """For each fold, the matrix of summed products of (1, features, label) over its rows.

    The tasks' sums are added up in Spark, so the result's size depends on the
    number of folds and features alone.
    """
    rows = normalized(sales).select("fold", as_array(NORMALIZED_VECTOR).alias("x"), F.col(LABEL).cast("double").alias(LABEL))
    parts = rows.mapInArrow(_sum_products, "fold int, products array<double>").select("fold", F.posexplode("products"))
    totals = parts.groupBy("fold", "pos").agg(F.sum("col").alias("total"))
    size = len(FEATURES) + 2
    sums: dict[int, np.ndarray] = {}
    for fold, pos, total in totals.collect():
        sums.setdefault(fold, np.zeros(size * size))[pos] = total
    return {fold: flat.reshape(size, size) for fold, flat in sums.items()}


def stand_in_rows(spark: SparkSession, sums: np.ndarray) -> DataFrame:
    """A few weighted rows with the same count, means and covariances as the rows behind ``sums``.

    A least-squares fit, penalized or not, cannot tell them from the original
    rows. They lie in pairs on either side of the mean, along the columns of
    the covariance's square root.
    """
    count = sums[0, 0]
    mean = sums[0, 1:] / count
    covariance = sums[1:, 1:] / count - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(covariance), np.finfo(float).tiny))
    spread, axes = np.linalg.eigh(covariance / np.outer(scale, scale))
    steps = (axes * np.sqrt(np.maximum(spread, 0) * len(mean))).T * scale
    rows = np.concatenate([mean + steps, mean - steps])
    weight = float(count / len(rows))
    table = pa.table({"x": list(rows[:, :-1]), LABEL: rows[:, -1]})
    return spark.createDataFrame(table).select(array_to_vector("x").alias(NORMALIZED_VECTOR), LABEL, F.lit(weight).alias("weight")).coalesce(1)


def squared_error(sums: np.ndarray, intercept: float, coefficients: np.ndarray) -> float:
    """The summed squared error of a linear model over the rows behind ``sums``."""
    residual = np.concatenate([[-intercept], -np.asarray(coefficients), [1.0]])
    return float(residual @ sums @ residual)


@dataclass
class Choice:
    """The scores of all penalties, as rows of (reg_param, n_rows, rmse, r2, best), and the best penalty."""

    scores: list[tuple]
    best: float


def choose_penalty(sales: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS, seed: int = 2020) -> Choice:
    """Score each penalty by predicting every fold with a model of the others; the smallest error wins.

    ``sales`` are prepared sales. A NULL feature fails the job. Of equally good
    penalties the smallest wins. Fails if fewer than two folds hold sales.
    """
    spark = sales.sparkSession
    sums = fold_sums(with_fold(sales, folds, seed))
    if len(sums) < 2:
        raise ValueError("cross-validation needs prepared sales in at least two folds")
    total = sum(sums.values())
    count = total[0, 0]
    deviations = total[-1, -1] - total[0, -1] ** 2 / count
    training = {fold: stand_in_rows(spark, total - held_out) for fold, held_out in sums.items()}

    def error(pair: tuple[float, int]) -> float:
        penalty, fold = pair
        model = lasso(reg_param=penalty).setWeightCol("weight").fit(training[fold])
        return squared_error(sums[fold], model.intercept, model.coefficients.toArray())

    errors = dict.fromkeys(sorted(float(p) for p in penalties), 0.0)
    pairs = list(product(errors, sums))
    with ThreadPoolExecutor(PARALLEL_FITS) as fits:  # each fit is tiny: most of its time is overhead
        for (penalty, _), squares in zip(pairs, fits.map(error, pairs)):
            errors[penalty] += squares
    best = min(errors, key=errors.get)
    scores = [(p, int(count), float(np.sqrt(e / count)), float(1 - e / deviations), p == best) for p, e in errors.items()]
    return Choice(scores, best)
