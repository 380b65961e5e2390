"""Tables declared in the session catalog over existing files.

External tables expose files under a name without copying them: the
landed Avro catalogue with four of its columns, or the headerless price
list typed by position. ``insert_overwrite`` replaces a table's content in
one overwrite, matching columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.formats import avro_format


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def declare_table(
    spark: SparkSession,
    name: str,
    columns: list[tuple[str, str]],
    location: str,
    fmt: str,
    options: dict | None = None,
) -> DataFrame:
    """Create (or replace) a table over the files at ``location``; data is not copied."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({_ddl(columns)}) USING {fmt}{opts} LOCATION '{location}'")
    return spark.table(name)


def declare_avro_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], location: str) -> DataFrame:
    """A table over Avro files; the declared columns are matched to the files by name."""
    return declare_table(spark, name, columns, location, avro_format(spark))


def declare_csv_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], location: str) -> DataFrame:
    """A table over headerless comma-separated text, typed by position.

    Quotes are honoured (a quoted comma or line break stays in its field,
    backslash-quote is a quote); empty or unparsable fields read as NULL.
    Records end with a line feed; a bare carriage return is text.
    Records may span lines, so each file is read by one task; the writers
    produce one file per task, which keeps the read parallel.
    """
    options = {
        "header": "false",
        "sep": ",",
        "quote": '"',
        "escape": "\\\\",
        "multiLine": "true",
        "lineSep": "\\n",
        "mode": "PERMISSIVE",
    }
    return declare_table(spark, name, columns, location, "csv", options)


def insert_overwrite(source: DataFrame, target: str) -> None:
    """Replace ``target``'s content with ``source``'s rows, columns matched by position."""
    target_columns = source.sparkSession.table(target).columns
    if len(target_columns) != len(source.columns):
        raise ValueError(f"{target} has {len(target_columns)} columns, the source {len(source.columns)}")
    source.write.insertInto(target, overwrite=True)
