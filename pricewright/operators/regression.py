"""The Lasso house-price model.

A linear model with intercept, squared error and an L1 penalty only
(``regParam`` 1.0, ``elasticNetParam`` 1.0), fitted on the normalized
features with standardization. With 17 features MLlib solves it from the
normal equations: one distributed aggregation builds the 17 x 17 Gram
matrix, and the L1 problem is then iterated on that small matrix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.features import (
    FEATURES,
    require_features,
    LABEL,
    NORMALIZED_VECTOR,
    as_array,
    assembler,
    normalizer,
)

REG_PARAM = 1.0
MAX_ITER = 10


def lasso(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, tol: float = 1e-6) -> LinearRegression:
    """The L1-only linear regression on the normalized features, with intercept and standardization."""
    return LinearRegression(
        featuresCol=NORMALIZED_VECTOR,
        labelCol=LABEL,
        predictionCol="prediction",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=1.0,
        standardization=True,
        fitIntercept=True,
        tol=tol,
    )


def price_model(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, tol: float = 1e-6) -> Pipeline:
    """Assemble, normalize, fit: the whole model as one pipeline."""
    return Pipeline(stages=[assembler(), normalizer(), lasso(max_iter, reg_param, tol)])


def fit_price_model(prepared: DataFrame, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, tol: float = 1e-6) -> PipelineModel:
    """Fit the whole pipeline (assemble, normalize, regress) on prepared sales."""
    return price_model(max_iter, reg_param, tol).fit(require_features(prepared))


def score(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Predict a price for every sale; a NULL feature fails the job."""
    return model.transform(require_features(sales))


def linear_stage(model: PipelineModel) -> LinearRegressionModel:
    """The fitted regression of a fitted pipeline."""
    return model.stages[-1]


def fit_report(model: PipelineModel, prepared: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """One row: n_rows, the penalized objective and R-squared of the fit.

    ``objective = sum((y - b - w.x)^2) / (2n) + reg_param * sum_j s_j |w_j|``
    with ``s_j`` the sample standard deviation of normalized feature j. All
    sums come from one aggregation over the scored rows; the 17 weights enter
    as literals.
    """
    weights = [abs(float(w)) for w in linear_stage(model).coefficients]
    scored = model.transform(prepared).select(
        F.col(LABEL).alias("_y"), "prediction", as_array(NORMALIZED_VECTOR).alias("_x")
    )
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("_y") - F.col("prediction")) ** 2).alias("_sse"),
        F.var_pop("_y").alias("_var"),
    ]
    aggs += [F.stddev_samp(F.col("_x")[j]).alias(f"_s{j}") for j in range(len(FEATURES))]
    totals = scored.agg(*aggs)
    penalty = sum(
        (F.lit(w) * F.coalesce(F.col(f"_s{j}"), F.lit(0.0)) for j, w in enumerate(weights)), F.lit(0.0)
    )
    sst = F.col("n_rows") * F.col("_var")
    return totals.select(
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("_sse") / (F.lit(2.0) * F.col("n_rows")) + F.lit(reg_param) * penalty).alias("objective"),
        (F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def evaluation_report(scored_split: DataFrame) -> DataFrame:
    """n_train, n_test, and RMSE and R-squared over the test side of a scored split."""
    test = F.col("side") == F.lit("test")
    y = F.col(LABEL)
    err2 = (y - F.col("prediction")) ** 2
    totals = scored_split.agg(
        F.count(F.when(~test, F.lit(1))).cast("long").alias("n_train"),
        F.count(F.when(test, F.lit(1))).cast("long").alias("n_test"),
        F.sum(F.when(test, err2)).alias("_sse"),
        F.var_pop(F.when(test, y)).alias("_var"),
    )
    sst = F.col("n_test") * F.col("_var")
    return totals.select(
        "n_train",
        "n_test",
        F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"),
        (F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )
