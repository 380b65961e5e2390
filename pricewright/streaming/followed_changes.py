"""Watches two feeds together: catalogue changes that no new price followed.

Changes wait for a price of their product in the state of a join, and for
their report in that of an aggregation. The watermark is that of the feed which
is further behind, so a change is only reported once no price can follow it any
more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.changes import normalized_op
from pricewright.streaming.common import with_trigger

UNFOLLOWED = "change_id bigint, product_id bigint, changed_at timestamp"
FOLLOW_DAYS = 7
LATE_DAYS = 30


def unfollowed_changes(changes: DataFrame, prices: DataFrame, follow_days: int = FOLLOW_DAYS, late_days: int = LATE_DAYS) -> DataFrame:
    """Inserts and updates without a price record of their product in the ``follow_days`` after them.

    Price records that landed more than ``late_days`` after they took effect
    do not count. Repeated changes are reported once. Reports come once both
    feeds are ``late_days`` past the end of the wait, to the millisecond.

    The join goes by product and period, so that a product with very many
    records is spread over tasks. A price is kept once, in its own period; a
    change looks in its own and in the next, which is as far as it waits. The
    join is a semi join: a change comes out of it at its first price only,
    however many follow. What is then known of a change, itself and that it was
    followed, is put together by the aggregation.
    """

    def period(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / (follow_days * 86_400))

    lateness = f"{late_days} days"
    changed = changes.where(normalized_op().isin("insert", "update")).select("change_id", "product_id", "changed_at")
    changed = changed.withWatermark("changed_at", lateness).dropDuplicates(["change_id", "changed_at"])
    priced = prices.where(F.col("landed_at") <= F.col("updated_time") + F.expr(f"interval {late_days * 24} hours"))
    priced = priced.select(F.col("product_id").alias("priced_id"), "updated_time").withWatermark("updated_time", lateness)
    priced = priced.withColumn("priced_period", period("updated_time"))
    waiting = changed.withColumn("period", F.explode(F.array(period("changed_at"), period("changed_at") + 1)))
    follows = F.expr(f"priced_id = product_id and priced_period = period and updated_time >= changed_at and updated_time <= changed_at + interval {follow_days * 24} hours")
    followed = waiting.join(priced, follows, "left_semi").drop("period").withColumn("followed", F.lit(True))
    known = changed.withColumn("followed", F.lit(False)).unionByName(followed)
    return known.groupBy(*changed.columns).agg(F.max("followed").alias("followed")).where("not followed").drop("followed")


def start_unfollowed_changes(changes: DataFrame, prices: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each report once to the Parquet files under ``output``; a restart goes on from ``checkpoint``."""
    writer = unfollowed_changes(changes, prices).writeStream.format("parquet").outputMode("append")
    return with_trigger(writer.option("path", output).option("checkpointLocation", checkpoint), once).start()
