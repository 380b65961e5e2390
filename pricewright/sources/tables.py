"""Input tables stored as Parquet in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Where the named table is stored under the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema where one is known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_glob(tables_dir: str, name: str) -> str:
    """A glob that a streaming file source accepts for the table's files.

    A file source needs a folder or a pattern, not a bare file; the pattern
    matches the table whether it is stored as one file or as a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
