"""Daily revenue kept up to date from streams of orders and payments.

Orders and payments arrive in any order and any delay: a payment may come weeks before
or after its order, so no watermark can bound a stream-stream join without dropping
rows. Instead each micro-batch is stored as one batch of a ``RevenueStore`` (keyed by the
epoch id), and what its orders change is merged into the daily totals. Spark's
checkpoint records which epochs are done; a restart replays an unfinished epoch, and
storing that epoch again replaces its rows, so nothing is counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.incremental import RevenueStore
from ..schemas import RAW_ORDERS, RAW_PAYMENTS

ORDER_COLUMNS = RAW_ORDERS.column_names
PAYMENT_COLUMNS = RAW_PAYMENTS.column_names


def order_and_payment_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One stream of both kinds of rows, tagged by ``kind``; columns of the other kind are NULL."""
    o = orders.select(F.lit("order").alias("kind"), *ORDER_COLUMNS,
                      *[F.lit(None).cast(payments.schema[c].dataType).alias(f"p_{c}") for c in PAYMENT_COLUMNS])
    p = payments.select(F.lit("payment").alias("kind"),
                        *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in ORDER_COLUMNS],
                        *[F.col(c).alias(f"p_{c}") for c in PAYMENT_COLUMNS])
    return o.unionByName(p)


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = events.where(F.col("kind") == "order").select(*ORDER_COLUMNS)
    payments = events.where(F.col("kind") == "payment").select(*[F.col(f"p_{c}").alias(c) for c in PAYMENT_COLUMNS])
    return orders, payments


def start_daily_revenue(orders: DataFrame, payments: DataFrame, store: RevenueStore, checkpoint: str,
                        available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the stream. The current result is ``store.mart()``."""
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            o, p = split_events(batch)
            store.apply_batch(f"e{epoch_id:012d}", o, p)
        finally:
            batch.unpersist()

    writer = (order_and_payment_events(orders, payments).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
