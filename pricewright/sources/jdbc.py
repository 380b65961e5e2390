"""Relational database tables over JDBC.

``read_in_key_ranges`` imports a table in parallel: it looks up the bounds of
an integer key, then lets Spark read ``num_ranges`` ranges of it
concurrently. An empty table yields an empty frame without error.
``append_table`` creates the table if missing and appends every row; Spark
commits per partition and creates no keys, so key checks belong to the
caller (see :func:`pricewright.plans.seed_queries.load_seed_tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``key`` in the table (both NULL when it is empty)."""
    bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, bounds_query, properties=properties).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_in_key_ranges(
    spark: SparkSession, url: str, table: str, key: str, num_ranges: int = 4, properties: dict | None = None
) -> DataFrame:
    """Read a table in ``num_ranges`` parallel ranges of an integer key; an empty table gives no rows."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_ranges),
        properties=props,
    )


def read_by_predicates(
    spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict | None = None
) -> DataFrame:
    """Read a table in parallel, one partition per WHERE predicate.

    For split keys that are not integers (text keys, for example), give
    predicates that cover the key space without overlap, such as
    ``["name < 'M'", "name >= 'M' OR name IS NULL"]``.
    """
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create the table if missing and append every row."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
