"""Alerts for orders that stay unpaid, from the stream of order messages.

The stream's own state keeps the first order and payment times of every order, so a message sent again,
however late, changes nothing. The sink keeps the orders that are still to be paid, with the time
at which each is due. A micro-batch reports those whose due time the stream has just passed. Each due time
is passed once, so no order is reported twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.warehouse import Warehouse
from .epochs import EpochState

DUE_ORDERS = T.StructType([T.StructField("order_no", T.LongType()), T.StructField("placed_at", T.TimestampNTZType()),
                           T.StructField("due_at", T.TimestampNTZType())])
STATE = "unpaid_orders"


def order_times(messages: DataFrame) -> DataFrame:
    """By order: when it was first placed and first paid or canceled, and its latest message."""
    def first(*kinds):
        return F.min(F.when(F.col("event_type").isin(*kinds), F.col("received_at")))

    return messages.groupBy("order_no").agg(first("placed").alias("placed_at"), first("paid", "canceled").alias("settled_at"),
                                            F.max("received_at").alias("latest"))


def start_unpaid_order_alerts(messages: DataFrame, warehouse: Warehouse, checkpoint: str, hours: int = 72,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``messages`` (order_no, event_type, received_at) come in the order of
    received_at. An order is reported once a message of any order shows that ``hours`` have passed
    since it was placed, unless it was paid or canceled by then. ``unpaid_orders`` reads the reports."""
    state = EpochState(warehouse, STATE)

    def each_batch(updated: DataFrame, epoch_id: int) -> None:
        updated = updated.persist()
        try:
            held = state.before(epoch_id)
            seen_before = held.get("_seen", dt.datetime.min.isoformat())
            latest = updated.agg(F.max("latest")).first()[0]
            seen = max(seen_before, latest.isoformat(timespec="microseconds") if latest else seen_before)
            changed = updated.where("placed_at IS NOT NULL").withColumn("due_at", F.expr(f"placed_at + INTERVAL {int(hours)} HOURS"))
            late = F.col("settled_at").isNull() | (F.col("settled_at") > F.col("due_at"))
            undecided = F.col("due_at") >= F.lit(seen_before).cast("timestamp_ntz")
            waiting = state.rows("waiting", DUE_ORDERS, held).join(updated, "order_no", "left_anti").unionByName(
                changed.where(late & undecided).select(*DUE_ORDERS.names)).persist()
            try:
                passed = F.col("due_at") < F.lit(seen).cast("timestamp_ntz")
                entries = state.with_rows(held, "alerts", epoch_id, waiting.where(passed))
                entries |= {"waiting": state.write("waiting", waiting.where(~passed)), "_seen": seen}
                state.publish(epoch_id, entries)
            finally:
                waiting.unpersist()
        finally:
            updated.unpersist()

    writer = (order_times(messages).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def unpaid_orders(warehouse: Warehouse) -> DataFrame:
    """All orders reported so far: order_no, placed_at, due_at."""
    return EpochState(warehouse, STATE).rows("alerts", DUE_ORDERS)
