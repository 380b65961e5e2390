"""Parsing of measures that land as text.

The catalogue exports ``markup``, ``cost`` and both discounts as unbounded
decimal text. A value *parses* when, after surrounding white space is removed,
it is a plain decimal number, optionally signed and optionally in scientific
notation. Anything else (``n/a``, ``-``, ``12%``, ``1,234.50``, ``12,50``,
empty text) parses to NULL instead of raising, whatever the session's ANSI
setting. All parsing is built from JVM expressions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing white space (spaces, tabs, line breaks, form feeds).
_EDGE_SPACE = r"^\s+|\s+\z"

MEASURE_COLUMNS = ("markup", "cost", "base_discount", "promotional_discount")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_measure(c: Column | str) -> Column:
    """Parse measure text to a double; NULL when missing, empty or unparsable."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def measure_as_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Parse measure text to ``decimal(precision, scale)``.

    The text is read exactly as a decimal, rounded half away from zero to
    ``scale`` places; values that do not fit the type become NULL.
    """
    s = strip_space(c)
    exact = s.try_cast("decimal(38,18)")
    rounded = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(s.rlike(DECIMAL_TEXT), rounded)


def measure_as_float(c: Column | str) -> Column:
    """Parse measure text and narrow it to the nearest 32-bit float."""
    return parse_measure(c).cast("float")


def measure_class(c: Column | str) -> Column:
    """Classify measure text as 'null', 'empty', 'unparsable' or 'parsed'."""
    col = _col(c)
    s = strip_space(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(s == "", F.lit("empty"))
        .when(s.rlike(DECIMAL_TEXT), F.lit("parsed"))
        .otherwise(F.lit("unparsable"))
    )
