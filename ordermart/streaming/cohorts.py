"""Cohort retention kept up to date as delivered orders stream in.

A person's cohort is the month of their first delivered purchase, so a late order can
move a person, and all of their months, to an earlier cohort. The sink keeps the distinct
(person, purchase month) pairs, and how many persons of each cohort bought in each later month. A
micro-batch gathers the months of each person once, counts those of its own persons without and with
their new months, and adds the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import month_offset, month_start, to_date
from ..functions.tokens import normalize_nulls
from ..plans import marts, staging
from ..plans.warehouse import Warehouse
from .epochs import EpochState

PERSON_MONTHS = T.StructType([T.StructField("customer_unique_id", T.StringType()), T.StructField("purchase_month", T.DateType())])
ACTIVE = T.StructType([T.StructField("cohort_month", T.DateType()), T.StructField("month_offset", T.IntegerType()),
                       T.StructField("active_customers", T.LongType())])
STATE = "cohort_retention"


def person_months(orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """(person, purchase month) of delivered orders of known accounts, without NULL persons or
    NULL purchase times. The months are gathered by account before the person is looked up, so an
    account with many orders is one row of that join."""
    staged = staging.stage_orders(normalize_nulls(orders), dedupe=False)
    months = (marts.delivered(staged).where(F.col("order_purchase_timestamp").isNotNull()).groupBy("customer_id")
              .agg(F.collect_set(month_start(to_date("order_purchase_timestamp"))).alias("months")))
    persons = staged_customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return months.join(persons, "customer_id").select("customer_unique_id", F.explode("months").alias("purchase_month"))


def changed_persons(known: DataFrame, new: DataFrame) -> DataFrame:
    """Persons with a month in ``new`` that ``known`` lacks: their ``known`` months and the ``added`` ones."""
    pairs = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    months = pairs.groupBy("customer_unique_id").agg(
        F.collect_set(F.when(~F.col("is_new"), F.col("purchase_month"))).alias("known"),
        F.collect_set(F.when(F.col("is_new"), F.col("purchase_month"))).alias("new"))
    return months.select("customer_unique_id", "known", F.array_except("new", "known").alias("added")).where(F.size("added") > 0)


def active_changes(persons: DataFrame) -> DataFrame:
    """By cohort and month offset: how the number of active persons changes with the added months."""
    before = F.struct(F.col("known").alias("months"), F.lit(-1).alias("sign"))
    after = F.struct(F.concat("known", "added").alias("months"), F.lit(1).alias("sign"))
    return (persons.select(F.inline(F.array(before, after)))
            .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("purchase_month"), "sign")
            .groupBy("cohort_month", month_offset("purchase_month", "cohort_month").alias("month_offset"))
            .agg(F.sum("sign").alias("active_customers")))


def start_cohort_retention(orders: DataFrame, staged_customers: DataFrame, warehouse: Warehouse,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``retention_rates`` reads the current result."""
    state = EpochState(warehouse, STATE)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        held = state.before(epoch_id)
        persons = changed_persons(state.rows("pairs", PERSON_MONTHS, held), person_months(batch, staged_customers)).persist()
        try:
            entries = state.with_rows(held, "pairs", epoch_id, persons.select("customer_unique_id", F.explode("added").alias("purchase_month")))
            active = state.rows("active", ACTIVE, held).unionByName(active_changes(persons)).groupBy("cohort_month", "month_offset").agg(
                F.sum("active_customers").alias("active_customers")).where("active_customers > 0")
            state.publish(epoch_id, {**entries, "active": state.write("active", active)})
        finally:
            persons.unpersist()

    writer = orders.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def retention_rates(warehouse: Warehouse) -> DataFrame:
    """By cohort_month and month_offset: active_customers, cohort_size and retention_rate."""
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (EpochState(warehouse, STATE).rows("active", ACTIVE).withColumn("cohort_size", size)
            .withColumn("retention_rate", F.col("active_customers").cast("double") / F.col("cohort_size")))
