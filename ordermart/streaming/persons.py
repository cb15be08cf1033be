"""Running delivered-order counts and latest purchase per person from the order stream.

Each micro-batch counts its orders by account, looks up the person of each account (the account
table is fixed) and stores what it adds to each person. A hot account is one row of that join, and
no totals are read or written again, so a micro-batch costs what its own orders cost. The additions are
summed when they are read, and when folders of them are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.tokens import normalize_nulls
from ..plans import marts, staging
from ..plans.warehouse import Warehouse
from .epochs import EpochState

PERSON_COUNTS = T.StructType([T.StructField("customer_unique_id", T.StringType()), T.StructField("delivered_orders", T.LongType()),
                              T.StructField("last_purchase", T.TimestampNTZType())])
STATE = "person_additions"


def summed(counts: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Counts added up, and the latest purchase, by ``key``."""
    return counts.groupBy(key).agg(F.sum("delivered_orders").alias("delivered_orders"), F.max("last_purchase").alias("last_purchase"))


def person_order_counts(orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Delivered orders of known accounts counted per person."""
    staged = staging.stage_orders(normalize_nulls(orders), dedupe=False)
    accounts = summed(marts.delivered(staged).select("customer_id", F.lit(1).alias("delivered_orders"), F.col("order_purchase_timestamp").alias("last_purchase")), "customer_id")
    return summed(accounts.join(staged_customers.select("customer_id", "customer_unique_id"), "customer_id"))


def start_person_order_counts(orders: DataFrame, staged_customers: DataFrame, warehouse: Warehouse,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``person_counts`` reads the current result."""
    state = EpochState(warehouse, STATE)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        added = person_order_counts(batch, staged_customers).select(*PERSON_COUNTS.names)
        state.publish(epoch_id, state.with_rows(state.before(epoch_id), "added", epoch_id, added, summed))

    writer = orders.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def person_counts(warehouse: Warehouse) -> DataFrame:
    """By person: delivered_orders and last_purchase."""
    return summed(EpochState(warehouse, STATE).rows("added", PERSON_COUNTS))
