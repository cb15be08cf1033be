"""Orders received per day, from a feed that sends some messages again.

The sink remembers the orders of the last days only. A message that comes again within that time is
not counted; what is remembered is bounded by the orders of those days, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.warehouse import Warehouse
from .epochs import EpochState

RECEIVED = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("received_date", T.DateType())])
PER_DAY = T.StructType([T.StructField("received_date", T.DateType()), T.StructField("orders", T.LongType())])
STATE = "order_arrivals"


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("received_date").agg(F.sum("orders").alias("orders"))


def start_received_orders(messages: DataFrame, warehouse: Warehouse, checkpoint: str, remembered_days: int = 14,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``messages`` (order_id, received_date) come in the order of received_date.
    An order counts on the first day that brought it. If it comes again more than
    ``remembered_days`` later, in another micro-batch, it counts as a new one. ``received_orders`` reads the counts."""
    state = EpochState(warehouse, STATE)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        held = state.before(epoch_id)
        first = batch.groupBy("order_id").agg(F.min("received_date").alias("received_date")).persist()
        try:
            recent = state.rows("recent", RECEIVED, held)
            known = recent.select("order_id", F.col("received_date").alias("before"))
            again = (F.col("before") >= F.date_sub("received_date", remembered_days)) & (first["order_id"] == known["order_id"])
            new = first.join(known, again, "left_anti")
            entries = state.with_rows(held, "counts", epoch_id, new.groupBy("received_date").agg(F.count(F.lit(1)).alias("orders")), summed)
            latest = first.agg(F.max("received_date")).first()[0]
            kept = F.lit(True) if latest is None else F.col("received_date") >= F.date_sub(F.lit(latest), remembered_days)
            state.publish(epoch_id, {**entries, "recent": state.write("recent", recent.unionByName(new).where(kept))})
        finally:
            first.unpersist()

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def received_orders(warehouse: Warehouse) -> DataFrame:
    """By received_date: the orders first received on that day."""
    return summed(EpochState(warehouse, STATE).rows("counts", PER_DAY))
