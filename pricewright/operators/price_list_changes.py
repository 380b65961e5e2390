"""Price-list entries that a change feed affects, so that only these need publishing again.

An entry can differ only if the feed names its product. So both prices are
computed for those products alone: the old one from the landed row, the new
one from the product's winning change. The rest of the catalogue is neither
merged nor priced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.pricing import gross_price
from pricewright.functions.rules import breaks_rules
from pricewright.operators.changes import usable_changes
from pricewright.operators.pricing import PRICE_LIST_COLUMNS

# Gross prices closer than this share of the larger one count as equal.
SAME_PRICE = 1e-9


def _entry() -> Column:
    """A row's price-list entry; NULL if the row breaks a validation rule."""
    return F.when(~breaks_rules(), F.struct("description", "cost", gross_price().alias("gross_price")))


def _same_price(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= F.lit(SAME_PRICE) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def price_list_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per product whose price-list entry the feed adds, changes or removes.

    Both lists hold clean products only, so a product that stops breaking a
    rule is 'added' and one that starts to is 'removed'. The new description,
    cost and gross price are NULL for removed entries, ``old_gross_price`` for
    added ones.
    """
    feed = usable_changes(changes).withColumn("new", F.when(F.col("op") != "delete", _entry()))
    winners = feed.groupBy("product_id").agg(F.max(F.struct("changed_at", "change_id", "new")).alias("_w"))
    new = winners.select("product_id", F.col("_w.new").alias("new"))
    # copies of a row may be very many: they shrink to one row per product before the join
    old = products.select("product_id", _entry().alias("old")).where("old is not null").dropDuplicates(["product_id"])

    both = new.join(old, "product_id", "left")
    in_new, in_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    same = (
        F.col("new.description").eqNullSafe(F.col("old.description"))
        & F.col("new.cost").eqNullSafe(F.col("old.cost"))
        & _same_price(F.col("new.gross_price"), F.col("old.gross_price"))
    )
    status = F.when(in_new & ~in_old, "added").when(in_old & ~in_new, "removed").when(in_new & in_old & ~same, "changed")
    return both.withColumn("status", status).where("status is not null").select(
        "product_id", "status", "new.description", "new.cost", "new.gross_price", F.col("old.gross_price").alias("old_gross_price")
    )


def updated_price_list(price_list: DataFrame, changes: DataFrame) -> DataFrame:
    """A price list with the result of :func:`price_list_changes` applied."""
    kept = price_list.join(changes.select("product_id"), "product_id", "left_anti")
    entries = changes.where(F.col("status") != "removed")
    return kept.select(*PRICE_LIST_COLUMNS).unionByName(entries.select(*PRICE_LIST_COLUMNS))
