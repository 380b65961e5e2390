"""Gross prices and price-list reports of catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.measures import strip_space
from pricewright.functions.pricing import gross_price, total_discount
from pricewright.operators.validation import clean_products

PRICE_LIST_COLUMNS = ("product_id", "description", "cost", "gross_price")


def with_gross_price(df: DataFrame) -> DataFrame:
    """Every row, copies kept, plus the unrounded double ``gross_price``."""
    return df.withColumn("gross_price", gross_price())


def price_list(df: DataFrame) -> DataFrame:
    """Id, description, cost text as given and gross price of every row (no validation)."""
    return df.select("product_id", "description", "cost", gross_price().alias("gross_price"))


def distinct_clean(df: DataFrame) -> DataFrame:
    """Distinct rows that break no rule."""
    return clean_products(df).distinct()


def _segment(c: str):
    return F.lower(strip_space(c))


def gross_price_by_segment(df: DataFrame) -> DataFrame:
    """Gross-price summary of distinct clean products per classification and elasticity.

    Segment labels are compared without surrounding white space and case;
    NULL is a segment of its own. Aggregation is partial (map-side), so a
    large segment does not concentrate rows in one task.
    """
    priced = distinct_clean(df).select(
        _segment("product_classification").alias("product_classification"),
        _segment("elasticity").alias("elasticity"),
        "product_id",
        gross_price().alias("gross_price"),
    )
    return priced.groupBy("product_classification", "elasticity").agg(
        F.count_distinct("product_id").alias("products"),
        F.count("gross_price").alias("priced"),
        F.avg("gross_price").alias("avg_gross_price"),
        F.min("gross_price").alias("min_gross_price"),
        F.max("gross_price").alias("max_gross_price"),
    )


def top_discounted_products(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` distinct clean products with the largest combined discount.

    Ties are broken by the smaller product id. ``orderBy(...).limit(k)`` is
    planned as a per-partition top-k followed by a merge of k rows per task,
    so the catalogue is never fully sorted; the final numbering runs over k
    rows only.
    """
    candidates = (
        distinct_clean(df)
        .select("product_id", total_discount().alias("total_discount"), gross_price().alias("gross_price"))
        .where(F.col("total_discount").isNotNull())
    )
    top = candidates.orderBy(F.col("total_discount").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("total_discount").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "total_discount", "gross_price"
    )


def segment_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Change of each segment's average gross price from one catalogue to another.

    A segment counts if either catalogue has it; a product counts under the
    segment that each catalogue gives it.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return gross_price_by_segment(df).select(
            F.col("product_classification").alias(f"{name}_classification"),
            F.col("elasticity").alias(f"{name}_elasticity"),
            F.col("products").alias(f"{name}_products"),
            F.col("avg_gross_price").alias(f"{name}_avg_gross_price"),
            F.lit(True).alias(f"in_{name}"),
        )

    same = F.col("from_classification").eqNullSafe(F.col("to_classification")) & F.col("from_elasticity").eqNullSafe(F.col("to_elasticity"))
    both = side(earlier, "from").join(side(later, "to"), same, "full")
    either = lambda c: F.when(F.col("in_from"), F.col(f"from_{c}")).otherwise(F.col(f"to_{c}"))
    return both.select(
        either("classification").alias("product_classification"),
        either("elasticity").alias("elasticity"),
        F.coalesce("from_products", F.lit(0)).alias("from_products"),
        F.coalesce("to_products", F.lit(0)).alias("to_products"),
        "from_avg_gross_price",
        "to_avg_gross_price",
        (F.col("to_avg_gross_price") - F.col("from_avg_gross_price")).alias("change"),
    )
