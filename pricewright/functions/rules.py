"""Validation rules for catalogue rows, as boolean columns.

Two rules decide whether a landed product is usable:

* the *name rule*: the name is NULL or exactly the empty string. Names are
  never trimmed, so a name of spaces or a tab is valid.
* the *discount rule*: the parsed base discount is below 0 or at least 99
  percent. A base discount that parses to NULL breaks nothing.

``breaks_rules`` is never NULL, so ``where(~breaks_rules())`` keeps rows whose
discount is NULL instead of silently dropping them from both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.measures import parse_measure

# Base discounts at or above this percentage are rejected.
MAX_BASE_DISCOUNT = 99


def bad_name(name: Column | str = "name") -> Column:
    """True when the name is NULL or exactly empty."""
    c = F.col(name) if isinstance(name, str) else name
    return c.isNull() | (c == F.lit(""))


def bad_discount(base_discount: Column | str = "base_discount") -> Column:
    """True or False for parsable discounts, NULL when the discount parses to NULL."""
    d = parse_measure(base_discount)
    return (d < F.lit(0)) | (d >= F.lit(MAX_BASE_DISCOUNT))


def bad_name_flag(name: Column | str = "name") -> Column:
    """``bad_name`` that is never NULL."""
    return F.coalesce(bad_name(name), F.lit(False))


def bad_discount_flag(base_discount: Column | str = "base_discount") -> Column:
    """``bad_discount`` that is never NULL (a NULL discount breaks nothing)."""
    return F.coalesce(bad_discount(base_discount), F.lit(False))


def breaks_rules(name: Column | str = "name", base_discount: Column | str = "base_discount") -> Column:
    """True when a row breaks either rule; never NULL."""
    return bad_name_flag(name) | bad_discount_flag(base_discount)
