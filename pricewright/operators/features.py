"""Preparing house sales for the price regression.

Preparation keeps sales with a positive price, adds the house's age in a fixed
year and removes repeated rows comparing *all* columns (a house sold again is
kept). The 17 features are packed in a fixed order and each row's vector is
scaled to unit Euclidean length; large values such as zipcode and lot size
dominate that norm by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The regression features, in vector order.
FEATURES = (
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "floors",
    "condition",
    "sqft_lot",
    "waterfront",
    "view",
    "grade",
    "sqft_above",
    "sqft_basement",
    "age",
    "zipcode",
    "lat",
    "long",
    "sqft_living15",
    "sqft_lot15",
)

LABEL = "price"
AGE_YEAR = 2020
FEATURES_VECTOR = "features_vector"
NORMALIZED_VECTOR = "norm_features_vector"


def positive_prices(sales: DataFrame, label: str = LABEL) -> DataFrame:
    """Sales whose label is greater than 0 (zero, negative and NULL dropped)."""
    return sales.where(F.col(label) > F.lit(0))


def with_age(sales: DataFrame, as_of_year: int = AGE_YEAR) -> DataFrame:
    """Add ``age = as_of_year - yr_built`` (negative for houses built later)."""
    return sales.withColumn("age", (F.lit(as_of_year) - F.col("yr_built")).cast("int"))


def prepared_sales(sales: DataFrame, as_of_year: int = AGE_YEAR) -> DataFrame:
    """Positive-price sales with age, repeated rows (all columns equal) removed."""
    return with_age(positive_prices(sales), as_of_year).distinct()


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Packs the features; a NULL feature fails the job instead of dropping the row."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR, handleInvalid="error")


def normalizer() -> Normalizer:
    """Scales each row's vector to unit L2 norm; an all-zero vector stays as it is."""
    return Normalizer(p=2.0, inputCol=FEATURES_VECTOR, outputCol=NORMALIZED_VECTOR)


def require_features(sales: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fail on the first sale with a NULL feature, naming the sale and the features.

    The check wraps the first feature column, which assembling reads, so the
    optimizer cannot prune it; it runs in the JVM with the rest of the row.
    """
    missing = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    any_missing = F.lit(False)
    for f in features:
        any_missing = any_missing | F.col(f).isNull()
    sale = F.coalesce(F.col("id").cast("string"), F.lit("?")) if "id" in sales.columns else F.lit("?")
    message = F.concat(F.lit("house sale "), sale, F.lit(" has a NULL regression feature: "), missing)
    first = features[0]
    return sales.withColumn(first, F.when(any_missing, F.raise_error(message)).otherwise(F.col(first)))


def assembled(sales: DataFrame) -> DataFrame:
    """Sales with their 17 features packed into one vector; a NULL feature fails the job."""
    return assembler().transform(require_features(sales))


def normalized(sales: DataFrame) -> DataFrame:
    """Sales with their feature vector and its unit-length version."""
    return normalizer().transform(assembled(sales))


def as_array(vector_col: str) -> Column:
    """A vector column as an array of doubles."""
    return vector_to_array(F.col(vector_col), "float64")


def uniform_draw(seed: int, columns: Sequence[str]) -> Column:
    """A draw in [0, 1) that depends only on the seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def split_sides(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 2020) -> DataFrame:
    """Add ``side`` = 'train' or 'test', drawn from the row's values and the seed.

    Unlike ``randomSplit``, the draw does not depend on partitioning or row
    order, so a rerun or a retried task gives the same split.
    """
    train_share = float(weights[0]) / float(sum(weights))
    columns = [c for c in df.columns if not c.endswith("_vector")]
    return df.withColumn(
        "side", F.when(uniform_draw(seed, columns) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )
