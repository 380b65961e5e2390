"""The gross list price.

``gross = cost * (1 + markup/100) / (1 - (base + promo)/100)``

The division gives the list price that still yields cost plus markup once both
discounts are taken off, so a bigger discount raises it. It is computed in
double precision in exactly this order and never rounded. The price is NULL
when any operand is NULL or the discounts sum to exactly 100, and negative when
they sum to more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.measures import parse_measure


def gross_price_of(cost: Column, markup: Column, base: Column, promo: Column) -> Column:
    """Gross price from numeric (double) operands."""
    divisor = F.lit(1.0) - (base + promo) / F.lit(100.0)
    return F.try_divide(cost * (F.lit(1.0) + markup / F.lit(100.0)), divisor)


def gross_price(
    cost: str = "cost",
    markup: str = "markup",
    base_discount: str = "base_discount",
    promotional_discount: str = "promotional_discount",
) -> Column:
    """Gross price of a landed row, parsing the four measure texts first."""
    return gross_price_of(
        parse_measure(cost),
        parse_measure(markup),
        parse_measure(base_discount),
        parse_measure(promotional_discount),
    )


def total_discount(base_discount: str = "base_discount", promotional_discount: str = "promotional_discount") -> Column:
    """Parsed base discount plus parsed promotional discount (NULL if either is NULL)."""
    return parse_measure(base_discount) + parse_measure(promotional_discount)
