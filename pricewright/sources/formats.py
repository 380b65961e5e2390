"""Avro, CSV and Parquet readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.sources.storage import write_mode

# Fully qualified name of Spark's built-in Avro file format, used when the
# short name "avro" is not registered in the session.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

_avro_format_cache: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The format name that reaches Spark's Avro source in this session."""
    key = id(spark)
    if key not in _avro_format_cache:
        try:
            jvm = spark._jvm
            jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                "avro", spark._jsparkSession.sessionState().conf()
            )
            _avro_format_cache[key] = "avro"
        except Exception:
            _avro_format_cache[key] = AVRO_CLASS
    return _avro_format_cache[key]


def write_avro(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write all columns as Avro files with the schema embedded; refuse an existing path by default."""
    df.write.format(avro_format(df.sparkSession)).mode(write_mode(mode)).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Avro files using their embedded schema (or a subset of columns, matched by name)."""
    reader = spark.read.format(avro_format(spark))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_csv(df: DataFrame, path: str, mode: str | None = None, header: bool = False) -> None:
    """Comma-separated part files with Spark's default quoting.

    Strings lose leading and trailing white space; fields holding a comma, a
    quote or a line break are quoted, quotes inside become backslash-quote,
    the empty string is written as ``""`` and NULL as an empty field.
    """
    df.write.mode(write_mode(mode)).option("header", header).csv(path)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as the exact text line ``write_csv`` writes for it (column ``line``).

    Uses the same CSV generator as the writer, so trimming, quoting and
    number formatting agree; a value holding a line break stays inside its
    quoted field, so every row is one line value.
    """
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in df.columns])).alias("line"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, taking names from it and inferring column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Read CSV with columns typed by position; unparsable fields become NULL."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)
