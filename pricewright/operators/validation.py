"""Splitting a landed catalogue into clean and rejected rows.

``validate`` is the production path: clean rows are a plain filter of the
input (one scan, no shuffle, every copy kept) and rejected rows are the
distinct rows that break a rule. The set-algebra forms (``rule_violations``,
``rejected_products``, ``subtract_rows``) express the same rules as union,
distinct and bag difference; ``subtract_rows`` is the plain bag difference,
which removes only one copy of each rejected row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.rules import bad_discount, bad_discount_flag, bad_name, bad_name_flag, breaks_rules
from pricewright.operators.bags import count_copies, replicate

CLEAN = "clean"
REJECTED = "rejected"


def invalid_names(df: DataFrame) -> DataFrame:
    """Rows whose name is NULL or exactly empty, copies kept."""
    return df.where(bad_name())


def invalid_discounts(df: DataFrame) -> DataFrame:
    """Rows whose parsed base discount is below 0 or at least 99, copies kept."""
    return df.where(bad_discount())


def rule_violations(df: DataFrame) -> DataFrame:
    """Rows selected by the name rule followed by those of the discount rule.

    A row breaking both rules appears once for each rule.
    """
    return invalid_names(df).unionByName(invalid_discounts(df))


def rejected_products(df: DataFrame) -> DataFrame:
    """Each distinct row breaking at least one rule, once.

    Equal to ``rule_violations(df).distinct()`` but reads the input once.
    """
    return df.where(breaks_rules()).distinct()


def clean_products(df: DataFrame) -> DataFrame:
    """Rows breaking no rule, every copy kept; no shuffle."""
    return df.where(~breaks_rules())


def subtract_rows(df: DataFrame) -> DataFrame:
    """Input minus one copy of each rejected row (whole rows, NULLs equal).

    Clean rows pass through untouched. Only rejected rows are counted (with
    map-side partial counts) and re-expanded with one copy fewer.
    """
    bad = df.where(breaks_rules())
    remaining = count_copies(bad, "_copies").withColumn("_copies", F.col("_copies") - 1)
    return clean_products(df).unionByName(replicate(remaining, "_copies"))


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): every distinct input row lands in exactly one of them."""
    return clean_products(df), rejected_products(df)


def routed(df: DataFrame) -> DataFrame:
    """Both outcomes in one frame with a ``route`` column ('clean' or 'rejected')."""
    clean, rejected = validate(df)
    return clean.withColumn("route", F.lit(CLEAN)).unionByName(rejected.withColumn("route", F.lit(REJECTED)))


def rejection_reasons(df: DataFrame) -> DataFrame:
    """Distinct rejected rows with flags naming the rules they break."""
    return rejected_products(df).select(
        "product_id",
        "name",
        "base_discount",
        bad_name_flag().alias("bad_name"),
        bad_discount_flag().alias("bad_discount"),
    )


def validation_summary(df: DataFrame) -> DataFrame:
    """Row counts per validation outcome, in one shuffle.

    Rows are first collapsed to distinct rows with their copy counts (partial
    aggregation, so repeated rows never travel), then summed.
    """
    counted = count_copies(df, "_n").select(
        "_n",
        bad_name_flag().alias("_bn"),
        bad_discount_flag().alias("_bd"),
    )
    n = F.col("_n")
    bn, bd = F.col("_bn"), F.col("_bd")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return counted.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        total(bn).alias("invalid_name_rows"),
        total(bd).alias("invalid_discount_rows"),
        total(bn & bd).alias("both_rows"),
        F.count(F.when(bn | bd, F.lit(1))).cast("long").alias("rejected_rows"),
        total(~(bn | bd)).alias("clean_rows"),
    )


def validation_by_segment(df: DataFrame, segment: str = "product_classification") -> DataFrame:
    """Validation outcome counts per segment (labels trimmed and lower-cased; NULL is a segment).

    Like ``validation_summary`` but broken down by a category column, to see
    where rejected rows come from. Rows are collapsed to distinct rows with
    copy counts first, so repeated rows never travel.
    """
    label = F.lower(F.regexp_replace(F.col(segment), r"^\s+|\s+$", ""))
    counted = count_copies(df, "_n").select(
        label.alias(segment),
        "_n",
        bad_name_flag().alias("_bn"),
        bad_discount_flag().alias("_bd"),
    )
    n, bn, bd = F.col("_n"), F.col("_bn"), F.col("_bd")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return counted.groupBy(segment).agg(
        F.sum(n).cast("long").alias("input_rows"),
        total(~(bn | bd)).alias("clean_rows"),
        F.count(F.when(bn | bd, F.lit(1))).cast("long").alias("rejected_rows"),
        total(bn).alias("invalid_name_rows"),
        total(bd).alias("invalid_discount_rows"),
    )


__all__ = [
    "CLEAN",
    "REJECTED",
    "bad_discount",
    "bad_name",
    "clean_products",
    "invalid_discounts",
    "invalid_names",
    "rejected_products",
    "rejection_reasons",
    "routed",
    "rule_violations",
    "subtract_rows",
    "validate",
    "validation_by_segment",
    "validation_summary",
]
