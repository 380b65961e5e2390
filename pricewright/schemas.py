"""Declared schemas of the inputs and outputs.

Reading with a declared schema avoids an inference pass and pins the types the
operators rely on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(12, 2)

CATEGORY_COLUMNS = ("elasticity", "product_classification", "competitive_intensity")

# The catalogue as landed from the source database: measures are text.
LANDED_PRODUCT = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("start_date", TimestampType()),
    ("elasticity", StringType()),
    ("markup", StringType()),
    ("cost", StringType()),
    ("base_discount", StringType()),
    ("promotional_discount", StringType()),
    ("product_classification", StringType()),
    ("competitive_intensity", StringType()),
)

PRODUCT_COLUMNS = tuple(LANDED_PRODUCT.fieldNames())

# The catalogue with typed measures (as generated, or after conversion).
TYPED_PRODUCT = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("start_date", TimestampType()),
    ("elasticity", StringType()),
    ("markup", MONEY),
    ("cost", MONEY),
    ("base_discount", MONEY),
    ("promotional_discount", MONEY),
    ("product_classification", StringType()),
    ("competitive_intensity", StringType()),
)

# The catalogue as written to the landing folder by the import job.
INGESTED_PRODUCT = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("start_date_ms", LongType()),
    ("elasticity", StringType()),
    ("markup", StringType()),
    ("cost", StringType()),
    ("base_discount", StringType()),
    ("promotional_discount", StringType()),
    ("product_classification", StringType()),
    ("competitive_intensity", StringType()),
)

PRICE = _schema(
    ("product_id", LongType()),
    ("price", MONEY),
    ("updated_time", TimestampType()),
    ("active", BooleanType()),
    ("price_product_unique_id", StringType()),
    ("landed_at", TimestampType()),
)

PRICE_COLUMNS = tuple(PRICE.fieldNames())

PRODUCT_CHANGE = _schema(
    ("change_id", LongType()),
    ("product_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampType()),
    *[(f.name, f.dataType) for f in LANDED_PRODUCT.fields if f.name != "product_id"],
)

HOUSE_SALE = _schema(
    ("id", LongType()),
    ("sale_date", DateType()),
    ("price", DoubleType()),
    ("bedrooms", IntegerType()),
    ("bathrooms", DoubleType()),
    ("sqft_living", IntegerType()),
    ("sqft_lot", IntegerType()),
    ("floors", DoubleType()),
    ("waterfront", IntegerType()),
    ("view", IntegerType()),
    ("condition", IntegerType()),
    ("grade", IntegerType()),
    ("sqft_above", IntegerType()),
    ("sqft_basement", IntegerType()),
    ("yr_built", IntegerType()),
    ("yr_renovated", IntegerType()),
    ("zipcode", IntegerType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("sqft_living15", IntegerType()),
    ("sqft_lot15", IntegerType()),
)

NAME_LINE = _schema(
    ("line_id", LongType()),
    ("list_name", StringType()),
    ("line", StringType()),
)

# The headerless price list, typed by position.
PRICE_LIST_TABLE = _schema(
    ("product_id", LongType()),
    ("description", StringType()),
    ("cost", FloatType()),
    ("gross_price", FloatType()),
)

# Search documents of landed products.
RAW_DOCUMENT = _schema(
    ("id", LongType()),
    ("description", StringType()),
    ("cost", FloatType()),
    ("markup", FloatType()),
)

# Search documents of priced products.
PRICED_DOCUMENT = PRICE_LIST_TABLE

TABLE_SCHEMAS = {
    "products": LANDED_PRODUCT,
    "prices": PRICE,
    "product_changes": PRODUCT_CHANGE,
    "house_sales": HOUSE_SALE,
    "name_lines": NAME_LINE,
}
