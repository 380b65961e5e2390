"""Search documents and publish-table rows built from the catalogue and the price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.measures import measure_as_float, strip_space

# Columns of the landed catalogue exposed to publishing.
RAW_TABLE_COLUMNS = [("product_id", "bigint"), ("description", "string"), ("cost", "string"), ("markup", "string")]
# Columns of the headerless price list, by position. The cost is text as the catalogue gave it.
PRICE_LIST_TABLE_COLUMNS = [
    ("product_id", "bigint"),
    ("description", "string"),
    ("cost", "string"),
    ("gross_price", "float"),
]
# Columns of the raw publish table and its documents.
RAW_DOCUMENT_COLUMNS = [("id", "bigint"), ("description", "string"), ("cost", "float"), ("markup", "float")]


def raw_documents(landed: DataFrame) -> DataFrame:
    """A document per landed row: id, description, cost and markup as 32-bit floats.

    Measures that do not parse become NULL rather than failing the publish.
    """
    return landed.select(
        F.col("product_id").cast("long").alias("id"),
        "description",
        measure_as_float("cost").alias("cost"),
        measure_as_float("markup").alias("markup"),
    )


def typed_price_list(price_table: DataFrame) -> DataFrame:
    """The price list with its cost as a 32-bit float, NULL where it is no decimal number."""
    return price_table.withColumn("cost", measure_as_float("cost"))


def priced_documents(price_table: DataFrame) -> DataFrame:
    """A document per price-list row; a description left empty by trimming is NULL."""
    description = strip_space("description")
    return price_table.select(
        "product_id",
        F.when(description != F.lit(""), description).alias("description"),
        measure_as_float("cost").alias("cost"),
        F.col("gross_price").cast("float").alias("gross_price"),
    )


def positional_copy(source: DataFrame, target_columns: list[tuple[str, str]]) -> DataFrame:
    """Rename ``source``'s columns by position to the target's and convert their types.

    Text measures are parsed (NULL when unparsable) before narrowing, so an
    insert never fails on a value that does not convert.
    """
    if len(source.columns) != len(target_columns):
        raise ValueError("source and target differ in their number of columns")
    converted = []
    for src, (name, dtype) in zip(source.columns, target_columns):
        src_type = dict(source.dtypes)[src]
        if src_type == "string" and dtype in ("float", "double"):
            converted.append(measure_as_float(src).cast(dtype).alias(name))
        else:
            converted.append(F.col(src).cast(dtype).alias(name))
    return source.select(*converted)
