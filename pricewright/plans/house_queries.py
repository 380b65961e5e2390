"""Named queries over house sales (``house_sales``): preparation, features, the Lasso model and summaries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import features, neighbours, profiling, regression, resale_index
from pricewright.plans import regression_job
from pricewright.session import scratch_path
from pricewright.sources.tables import read_table

SPLIT_SEED = 2020
SPLIT_WEIGHTS = (0.7, 0.3)
# Iterations for fits that run to convergence (the Gram-matrix solve is local and cheap).
CONVERGED_ITER = 10_000
CONVERGED_TOL = 1e-12


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House sales, read with their declared schema."""
    return read_table(spark, tables_dir, "house_sales")


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression input: positive-price sales with age, repeated rows removed."""
    return features.prepared_sales(sales(spark, tables_dir))


def positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House sales with a price above 0."""
    return features.positive_prices(sales(spark, tables_dir))


def house_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the house's age in 2020."""
    return features.with_age(sales(spark, tables_dir))


def deduplicated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression input: positive-price sales with age, repeated rows removed."""
    return prepared(spark, tables_dir)


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared sale with its 17 features as an ordered list of doubles."""
    df = features.assembled(prepared(spark, tables_dir))
    return df.select("id", "sale_date", "price", features.as_array(features.FEATURES_VECTOR).alias("features"))


def normalized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared sale with its feature vector and that vector scaled to unit length."""
    df = features.normalized(prepared(spark, tables_dir))
    return df.select(
        "id",
        "sale_date",
        "price",
        features.as_array(features.FEATURES_VECTOR).alias("features"),
        features.as_array(features.NORMALIZED_VECTOR).alias("norm_features"),
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared sale with its side, train or test, drawn from a seeded hash of the row."""
    return features.split_sides(prepared(spark, tables_dir), SPLIT_WEIGHTS, SPLIT_SEED)


def _one_row(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Compute a one-row report now and return it as a frame."""
    return spark.createDataFrame([report.first()], report.schema)


def lasso_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the Lasso model on all prepared sales to convergence and report objective and R-squared.

    The prepared sales feed two passes (the fit and the report), so they are
    kept for the duration instead of being deduplicated twice.
    """
    rows = prepared(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression.fit_price_model(rows, CONVERGED_ITER, regression.REG_PARAM, CONVERGED_TOL)
        return _one_row(spark, regression.fit_report(model, rows))
    finally:
        rows.unpersist()


def price_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training side (at most 10 iterations) and report error on the test side."""
    split = features.split_sides(prepared(spark, tables_dir), SPLIT_WEIGHTS, SPLIT_SEED)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression.fit_price_model(split.where(F.col("side") == "train"))
        return _one_row(spark, regression.evaluation_report(regression.score(model, split)))
    finally:
        split.unpersist()


def tune_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the model's penalty by cross-validation, fit and save the final model, and report each penalty's error."""
    return regression_job.tune_price_model(sales(spark, tables_dir), f"{scratch_path(spark, 'price-model')}/model")


def score_house_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all prepared sales, then predict every input sale (copies and bad prices included)."""
    raw = sales(spark, tables_dir)
    model = regression.fit_price_model(features.prepared_sales(raw), CONVERGED_ITER, regression.REG_PARAM, CONVERGED_TOL)
    return regression.score(model, features.with_age(raw)).select("id", "sale_date", "price", "prediction")


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, minimum and maximum of each regression feature."""
    return profiling.feature_summary(prepared(spark, tables_dir))


def zipcode_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zipcode: sales, average, minimum and maximum price and average price per square foot."""
    return profiling.zipcode_price_stats(prepared(spark, tables_dir))


def approx_zipcode_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zipcode: exact sales count and a rank-checked median price."""
    return profiling.approx_zipcode_median_price(prepared(spark, tables_dir))


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How house prices moved from year to year, judged only by houses that were sold again."""
    return resale_index.repeat_sales_index(prepared(spark, tables_dir))


def neighbourhood_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house with the mean living area and lot size of the 15 nearest houses, as the price model takes them."""
    return neighbours.neighbourhood_means(sales(spark, tables_dir))
