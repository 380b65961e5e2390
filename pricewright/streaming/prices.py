"""Streaming price-feed jobs: current prices, dedupe of repeated deliveries and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.price_history import record_order
from pricewright.schemas import PRICE
from pricewright.sources.merge_log import MergeLog
from pricewright.streaming.common import row_log, start_first_deliveries, with_trigger


def empty_versions(spark: SparkSession) -> DataFrame:
    """An empty table of price versions."""
    return spark.createDataFrame(
        [],
        "product_id bigint, _r struct<updated_time:timestamp,landed_at:timestamp,"
        "price_product_unique_id:string,price:decimal(12,2),active:boolean>",
    )


def latest_in_batch(batch: DataFrame) -> DataFrame:
    """Each product's last record of the batch in record order (a partial aggregation)."""
    return batch.groupBy("product_id").agg(F.max(record_order()).alias("_r"))


def resolve_latest(versions: DataFrame) -> DataFrame:
    """The later record per product across batches.

    Record order decides, so a record landing late with an older effective
    time never replaces a newer one, and a repeated record changes nothing.
    """
    return versions.groupBy("product_id").agg(F.max("_r").alias("_r"))


def current_from_versions(resolved: DataFrame) -> DataFrame:
    """Current-price rows of the resolved versions."""
    return resolved.select(
        "product_id",
        F.col("_r.price").alias("price"),
        F.col("_r.updated_time").alias("updated_time"),
        F.col("_r.active").alias("active"),
        F.col("_r.landed_at").alias("landed_at"),
    )


def current_price_log(spark: SparkSession, root: str) -> MergeLog:
    """The streamed current-price table: one delta of latest records per batch."""
    return MergeLog(spark, root, lambda: empty_versions(spark), resolve_latest)


def current_prices(log: MergeLog) -> DataFrame:
    """The streamed current prices as they stand now."""
    return current_from_versions(log.current())


def start_current_prices(
    price_stream: DataFrame, log: MergeLog, checkpoint: str, once: bool = True, compact_every: int | None = None
) -> StreamingQuery:
    """Each batch writes its latest record per product; the log keeps the later one."""
    writer = price_stream.writeStream.foreachBatch(log.batch_writer(latest_in_batch, compact_every)).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, once).start()


def record_log(spark: SparkSession, root: str) -> MergeLog:
    """The streamed table of distinct price records."""
    return row_log(spark, root, PRICE)


def start_dedupe(
    price_stream: DataFrame, log: MergeLog, checkpoint: str, once: bool = True, arrival_allowance: str | None = None
) -> StreamingQuery:
    """Write each distinct price record once, dropping repeated deliveries.

    Without ``arrival_allowance`` the dedupe state keeps every distinct
    record, which is exact whatever the arrival order. When records are known
    to land in ``landed_at`` order, an allowance such as ``'1 hour'`` lets
    the state forget records older than that behind the newest arrival.
    """
    if arrival_allowance:
        price_stream = price_stream.withWatermark("landed_at", arrival_allowance)
    return start_first_deliveries(price_stream, log, checkpoint, once)


def hourly_stats(price_stream: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Price updates and average price per hour of effective time.

    The watermark trails the newest effective time seen by ``lateness``; an
    hour the watermark has passed is closed, and records arriving for it are
    not counted. Repeated deliveries of a record within the allowance count
    once. Aggregation is partial before the shuffle, so a busy hour is not
    counted by one task.
    """
    windowed = (
        price_stream.withWatermark("updated_time", lateness)
        .dropDuplicatesWithinWatermark()
        .groupBy(F.window("updated_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("updates"), F.avg(F.col("price").cast("double")).alias("avg_price"))
    )
    return windowed.select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "updates", "avg_price"
    )


HOUR_VERSION = "_v struct<_batch:bigint,hour_end:timestamp,updates:bigint,avg_price:double>"


def hourly_log(spark: SparkSession, root: str) -> MergeLog:
    """Hourly statistics kept as per-batch updates; the latest update of each hour wins."""

    def empty() -> DataFrame:
        return spark.createDataFrame([], f"hour_start timestamp, {HOUR_VERSION}")

    def latest(versions: DataFrame) -> DataFrame:
        return versions.groupBy("hour_start").agg(F.max("_v").alias("_v"))

    return MergeLog(spark, root, empty, latest)


def _hour_delta(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.select(
        "hour_start",
        F.struct(
            F.lit(batch_id).cast("long").alias("_batch"), "hour_end", "updates", "avg_price"
        ).alias("_v"),
    )


def hourly_table(log: MergeLog) -> DataFrame:
    """Every hour seen so far with its latest statistics; closed hours are final."""
    return log.current().select(
        "hour_start",
        F.col("_v.hour_end").alias("hour_end"),
        F.col("_v.updates").alias("updates"),
        F.col("_v.avg_price").alias("avg_price"),
    )


def start_hourly_stats(
    price_stream: DataFrame, log: MergeLog, checkpoint: str, lateness: str = "1 day", once: bool = True
) -> StreamingQuery:
    """Keep hourly statistics current: each batch writes the hours it changed.

    Hours still open carry their statistics so far; once the watermark passes
    an hour it receives no more updates.
    """
    writer = (
        hourly_stats(price_stream, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(log.batch_writer(_hour_delta, pass_batch_id=True))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, once).start()
