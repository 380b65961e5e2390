"""Applying the catalogue change feed (``product_changes``) to the catalogue.

Each change carries a full row image (NULL for deletes). For every product
the change with the greatest ``changed_at`` wins, ties broken by the greater
``change_id``; arrival order never matters and repeated deliveries of a
change count once. A winning delete removes the product; an insert or update
replaces its row. Products without changes keep their row.

The winner per product is a ``max`` over an ordered struct, so the search is
a partial (map-side) aggregation and a product with very many changes does
not concentrate work in one task. Afterwards both sides of the merge hold at
most one row per product, so the full outer join is free of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.measures import strip_space
from pricewright.operators.skew import ordered_neighbours, range_count, with_range_buckets
from pricewright.schemas import PRODUCT_COLUMNS

OPERATIONS = ("insert", "update", "delete")
VALUE_COLUMNS = tuple(c for c in PRODUCT_COLUMNS if c != "product_id")


def normalized_op(op: str = "op") -> Column:
    """The change operation without surrounding white space, lower-cased."""
    return F.lower(strip_space(op))


def usable_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Changes with a known operation, optionally only those made at or before ``as_of``."""
    c = changes.withColumn("op", normalized_op()).where(F.col("op").isin(*OPERATIONS))
    if as_of is not None:
        c = c.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    return c


def change_image() -> Column:
    """The ordered struct of a change: (changed_at, change_id, op, row image)."""
    return F.struct(
        F.col("changed_at"), F.col("change_id"), F.col("op"), *[F.col(c) for c in VALUE_COLUMNS]
    )


def winning_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """One row per changed product: ``product_id`` and its winning change ``_w``."""
    return usable_changes(changes, as_of).groupBy("product_id").agg(F.max(change_image()).alias("_w"))


def base_catalogue(products: DataFrame) -> DataFrame:
    """The catalogue before any change: copies of a row count once.

    Rows sharing a product_id are copies of one another, so keeping one row
    per id is the same as keeping distinct rows.
    """
    return products.select(*PRODUCT_COLUMNS).dropDuplicates(["product_id"])


def apply_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge the winning change of each product into the base catalogue."""
    b = base.alias("b")
    w = winners.alias("c")
    joined = b.join(w, F.col("b.product_id") == F.col("c.product_id"), "full_outer")
    changed = F.col("c._w").isNotNull()
    columns = [F.coalesce(F.col("c.product_id"), F.col("b.product_id")).alias("product_id")]
    columns += [F.when(changed, F.col(f"c._w.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in VALUE_COLUMNS]
    survivors = joined.where(~changed | (F.col("c._w.op") != F.lit("delete")))
    return survivors.select(*columns)


def merge_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The current catalogue: one row per surviving product."""
    return apply_winners(base_catalogue(products), winning_changes(changes))


def catalogue_as_of(products: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The catalogue as it stood at ``as_of``: only changes made by then take part."""
    return apply_winners(base_catalogue(products), winning_changes(changes, as_of))


def catalogue_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that a product's catalogue row ever had, with the interval in which it was valid.

    A product's landed row is its first version (``valid_from`` NULL). Each
    insert or update starts a version, each delete only ends one; of changes
    made at the same moment, the one with the greatest ``change_id`` counts.
    ``valid_to`` is the time of the product's next change, NULL if there is none.

    Only the times of changes are put in order, in ranges of balanced size, so
    neither long descriptions nor a product with very many changes burden a task.
    """
    usable = usable_changes(changes)
    times = usable.select("product_id", "changed_at").distinct()
    ranged = with_range_buckets(times, "product_id", [F.col("changed_at")], range_count(changes))
    ordered = ordered_neighbours(ranged, "product_id", [F.col("changed_at")], F.col("_rb"), ["changed_at"])
    next_change = ordered.select(
        F.col("product_id").alias("_id"), F.col("changed_at").alias("_at"), F.col("_next.changed_at").alias("valid_to")
    )

    started = usable.groupBy("product_id", "changed_at").agg(F.max(change_image()).alias("_w")).where("_w.op <> 'delete'")
    changed = started.join(next_change, (F.col("product_id") == F.col("_id")) & (F.col("changed_at") == F.col("_at")), "left")
    changed = changed.select(
        "product_id", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS], F.col("changed_at").alias("valid_from"), "valid_to"
    )

    first_change = usable.groupBy("product_id").agg(F.min("changed_at").alias("valid_to"))
    landed = base_catalogue(products).join(first_change, "product_id", "left").select(
        *PRODUCT_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return landed.unionByName(changed)
