"""Event-time views of the order stream: hourly counts and late arrivals.

Purchase times are local times without a zone. Watermarks need zoned timestamps, so
each wall-clock time is mapped to the instant with the same reading in UTC (microseconds
since 1970-01-01 00:00:00) and back; no session time zone or daylight-saving rule
touches the values. Hourly counts use a watermark: an hour is emitted once the stream has seen
purchases ``allowed_lateness`` past its end, and orders arriving later than that are
not counted (they are what ``start_late_orders`` reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timestamps import EPOCH, micros_between, parse_timestamp
from ..functions.tokens import normalize_nulls
from ..plans.warehouse import Warehouse
from .epochs import EpochState

LATE_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("purchase_ts", T.TimestampNTZType()), T.StructField("latest_seen", T.TimestampNTZType()),
    T.StructField("hours_behind", T.DoubleType()), T.StructField("batch_id", T.LongType())])
STATE = "late_orders"


def _purchase_times(orders: DataFrame) -> DataFrame:
    o = normalize_nulls(orders)
    return o.where(F.col("order_status").isNotNull()) \
        .withColumn("purchase_ts", parse_timestamp("order_purchase_timestamp")) \
        .where(F.col("purchase_ts").isNotNull())


def wall_to_instant(col: str):
    """The instant whose UTC reading equals the zone-free wall time."""
    return F.timestamp_micros(micros_between(col, EPOCH))


def instant_to_wall(col: str):
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, CAST(unix_micros({col}) AS DECIMAL(20, 0)) / 1000000)")


def hourly_order_counts(orders: DataFrame, allowed_lateness: str = "2 days") -> DataFrame:
    """Orders per purchase hour (window_start, window_end, orders), final once the
    watermark passes the hour's end."""
    timed = _purchase_times(orders).select(wall_to_instant("purchase_ts").alias("event_time"))
    counted = (timed.withWatermark("event_time", allowed_lateness)
               .groupBy(F.window("event_time", "1 hour"))
               .agg(F.count(F.lit(1)).alias("orders")))
    return counted.select(instant_to_wall("window.start").alias("window_start"),
                          instant_to_wall("window.end").alias("window_end"), "orders")


def start_hourly_order_counts(orders: DataFrame, sink_path: str, checkpoint: str, allowed_lateness: str = "2 days",
                              available_now: bool = True) -> StreamingQuery:
    """Append each completed hour to parquet files under ``sink_path`` (exactly once)."""
    writer = (hourly_order_counts(orders, allowed_lateness).writeStream.outputMode("append")
              .format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_late_orders(orders: DataFrame, warehouse: Warehouse, checkpoint: str, threshold_hours: float = 72.0,
                      available_now: bool = True) -> StreamingQuery:
    """Report orders whose purchase time is more than ``threshold_hours`` behind the latest
    purchase time seen in earlier micro-batches.

    The latest time stands beside the reports, so a restart gives the same ones.
    """
    state = EpochState(warehouse, STATE)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        held = state.before(epoch_id)
        seen = held.get("_seen")
        timed = _purchase_times(batch).select("order_id", "order_status", "purchase_ts").persist()
        try:
            late = (timed.withColumn("latest_seen", F.lit(seen).cast("timestamp_ntz"))
                    .withColumn("hours_behind", micros_between("latest_seen", "purchase_ts") / 3.6e9)
                    .where(F.col("hours_behind") > threshold_hours)
                    .withColumn("batch_id", F.lit(epoch_id).cast("long")))
            entries = state.with_rows(held, "late", epoch_id, late.select(*LATE_ORDERS.names))
            latest = timed.agg(F.date_format(F.max("purchase_ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
            if latest or seen:
                entries["_seen"] = max(filter(None, (seen, latest)))
            state.publish(epoch_id, entries)
        finally:
            timed.unpersist()

    writer = orders.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_orders(warehouse: Warehouse) -> DataFrame:
    """All late orders reported so far."""
    return EpochState(warehouse, STATE).rows("late", LATE_ORDERS)
