"""Cohort, retention and churn metrics.

All read the purchases per person and day (``buyer_days``), which leave out unknown
persons and orders without a purchase time. A person's cohort is the month of their first
delivered purchase, so every person buys at month offset 0; group sizes are therefore read
from the offset-0 rows instead of a second distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import days_between, month_start
from .buyer_days import with_previous_day


def _rates(active: DataFrame, group: str, size_name: str, rate_name: str = "retention_rate") -> DataFrame:
    """Add the group size (active persons at offset 0) and the rate to per-offset counts.
    The window runs over aggregated (group, offset) rows only."""
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy(group))
    return (active.withColumn(size_name, size)
            .withColumn(rate_name, F.col("active_customers").cast("double") / F.col(size_name)))


def cohort_retention_rate(days: DataFrame) -> DataFrame:
    """Share of each monthly cohort buying in each later calendar month (offset 0 = 1.0)."""
    months = days.groupBy("customer_unique_id", "cohort_month", "month_offset").agg(F.lit(1).alias("_active"))
    active = months.groupBy("cohort_month", "month_offset").agg(F.count("_active").alias("active_customers"))
    return _rates(active, "cohort_month", "cohort_size").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size", "retention_rate")


def repeat_order_distribution(days: DataFrame) -> DataFrame:
    """Number of persons with exactly 1, 2, 3, ... delivered orders."""
    per_person = days.groupBy("customer_unique_id").agg(F.sum("orders").alias("order_count"))
    return per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))


def churned_share(days: DataFrame, group: Column, name: str, inactive_days: int = 180,
                  as_of: dt.date | None = None) -> DataFrame:
    """Persons, churned persons and their share per ``group``, an expression that is constant
    for each person.

    as_of defaults to the latest purchase date; purchases after it are ignored. A person has
    churned when as_of minus their last purchase is more than ``inactive_days`` days. Persons
    are counted per group and last purchase date before as_of comes in, so finding the latest
    date costs no second pass over the purchases.
    """
    if as_of is not None:
        days = days.where(F.col("purchase_date") <= F.lit(as_of))
    last = days.groupBy("customer_unique_id", group.alias(name)).agg(F.max("purchase_date").alias("last_date"))
    counts = last.groupBy(name, "last_date").agg(F.count(F.lit(1)).alias("_persons"))
    # One row, so the broadcast is bounded.
    latest = counts.agg((F.max("last_date") if as_of is None else F.lit(as_of).cast("date")).alias("_as_of"))
    churned = days_between("_as_of", "last_date") > F.lit(inactive_days)
    return (counts.crossJoin(F.broadcast(latest)).groupBy(name)
            .agg(F.sum("_persons").alias("customers"),
                 F.sum(F.when(churned, F.col("_persons")).otherwise(0)).alias("churned"))
            .withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers")))


def customer_churn(days: DataFrame, inactive_days: int = 180, as_of: dt.date | None = None) -> DataFrame:
    """Per cohort: persons, churned persons and the churned share."""
    return churned_share(days, F.col("cohort_month"), "cohort_month", inactive_days, as_of)


def churn_by_state(days_with_first_order: DataFrame, inactive_days: int = 180) -> DataFrame:
    """Churned share per buyer state, taking the state of each person's first order."""
    return churned_share(days_with_first_order, F.col("first_order.customer_state"), "customer_state", inactive_days)


def cohort_retention_pivot(days: DataFrame, max_offset: int = 12) -> DataFrame:
    """Retention as a matrix: m0..m12 per cohort. 0.0 for a month without purchases that
    has already happened (not after the latest purchase month), NULL for future months."""
    rates = cohort_retention_rate(days)
    wide = rates.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.max(F.add_months("cohort_month", F.col("month_offset"))).alias("_last"),
        *[F.max(F.when(F.col("month_offset") == k, F.col("retention_rate"))).alias(f"m{k}")
          for k in range(max_offset + 1)])
    latest = wide.agg(F.max("_last").alias("_latest"))
    return wide.crossJoin(F.broadcast(latest)).select("cohort_month", "cohort_size", *[
        F.coalesce(F.col(f"m{k}"), F.when(F.add_months("cohort_month", k) <= F.col("_latest"), F.lit(0.0))).alias(f"m{k}")
        for k in range(max_offset + 1)])


def cohort_revenue_matrix(days: DataFrame) -> DataFrame:
    """Orders and revenue of each cohort in each calendar month after it."""
    return (days.groupBy("cohort_month", "month_offset")
            .agg(F.sum("orders").alias("orders"),
                 F.sum("order_revenue").cast("decimal(20,2)").alias("revenue")))


def cohort_ltv_curve(days: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort member at every offset up to the cohort's last one.
    A month without purchases repeats the total of the month before."""
    months = days.groupBy("cohort_month", "month_offset").agg(
        F.sum("order_revenue").alias("_revenue"),
        F.count_if(F.col("purchase_date") == F.col("first_purchase_date")).alias("_new"))
    cohort = Window.partitionBy("cohort_month")
    by_month = cohort.orderBy("month_offset")
    totals = months.select(
        "cohort_month", "month_offset",
        F.sum("_revenue").over(by_month).cast("decimal(20,2)").alias("cumulative_revenue"),
        F.sum("_new").over(cohort).alias("_size"),
        F.coalesce(F.lead("month_offset").over(by_month) - 1, F.col("month_offset")).alias("_until"))
    return totals.select("cohort_month", F.explode(F.sequence("month_offset", "_until")).alias("month_offset"),
                         "cumulative_revenue",
                         (F.col("cumulative_revenue").cast("double") / F.col("_size")).alias("revenue_per_customer"))


def first_payment_types(staged_payments: DataFrame) -> DataFrame:
    """Per order id: type of the payment with the smallest sequence number (NULL last),
    ties broken by type ascending."""
    ranked = F.min(F.struct(
        F.col("payment_sequential").isNull().alias("a"), F.col("payment_sequential").alias("b"),
        F.col("payment_type").isNull().alias("c"), F.col("payment_type").alias("d")))
    return (staged_payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(ranked.alias("_first"))
            .select("order_id", F.col("_first.d").alias("payment_type")))


def retention_by_first_payment_type(days_with_first_order: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Retention by month offset for persons grouped by how their first order was paid."""
    months = days_with_first_order.groupBy(
        "customer_unique_id", "month_offset", F.col("first_order.order_id").alias("order_id")).agg(F.lit(1).alias("_active"))
    active = (months.join(first_payment_types(raw_payments), "order_id", "left")
              .groupBy(F.coalesce("payment_type", F.lit("none")).alias("first_payment_type"), "month_offset")
              .agg(F.count("_active").alias("active_customers")))
    return _rates(active, "first_payment_type", "group_size").select(
        "first_payment_type", "month_offset", "active_customers", "group_size", "retention_rate")


def second_order_conversion(days: DataFrame, within_days: int = 90) -> DataFrame:
    """Per cohort: persons whose second delivered order came within ``within_days`` days of
    the first: another order on the first day, or any purchase within that time."""
    later = days_between("purchase_date", "first_purchase_date")
    soon = F.when(later == 0, F.col("orders") > 1).otherwise(later <= within_days)
    per_person = days.groupBy("customer_unique_id", "cohort_month").agg(
        F.max(soon).alias("_converted"))
    return (per_person.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_converted").alias("converted"))
            .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("customers")))


# Gap buckets: label, order, inclusive lower bound, inclusive upper bound (None = open).
GAP_BUCKETS = (
    ("0", 1, 0, 0),
    ("1-7", 2, 1, 7),
    ("8-30", 3, 8, 30),
    ("31-90", 4, 31, 90),
    ("91-180", 5, 91, 180),
    ("181-365", 6, 181, 365),
    ("366+", 7, 366, None),
)


def days_between_orders_histogram(days: DataFrame) -> DataFrame:
    """Counts of gaps between consecutive delivered orders in fixed day buckets, all seven
    present. A day with n orders holds n - 1 gaps of zero days. ``days`` should include
    the unknown person, whose gaps count too."""
    gaps = with_previous_day(days).select(F.explode(F.array(
        F.struct(F.lit(0).alias("gap"), (F.col("orders") - 1).alias("n")),
        F.struct(F.col("gap_days").alias("gap"), F.lit(1).cast("long").alias("n")))).alias("g")) \
        .select("g.*").where(F.col("gap").isNotNull())
    label = F.lit(None).cast("string")
    for name, _, low, high in reversed(GAP_BUCKETS):
        inside = F.col("gap") >= low if high is None else F.col("gap").between(low, high)
        label = F.when(inside, F.lit(name)).otherwise(label)
    counted = gaps.groupBy(label.alias("bucket")).agg(F.sum("n").alias("gaps"))
    schema = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("bucket_order", T.IntegerType())])
    labels = days.sparkSession.createDataFrame([(n, o) for n, o, _, _ in GAP_BUCKETS], schema)
    return (labels.join(counted, "bucket", "left")
            .select("bucket", "bucket_order", F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps")))


def repeat_purchase_share_monthly(days: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those from returning persons, and the share.
    All orders but each person's first are repeat orders."""
    firsts = F.count_if(F.col("purchase_date") == F.col("first_purchase_date"))
    return (days.groupBy(month_start("purchase_date").alias("purchase_month"))
            .agg(F.sum("orders").alias("orders"), (F.sum("orders") - firsts).alias("repeat_orders"))
            .withColumn("repeat_share", F.col("repeat_orders").cast("double") / F.col("orders")))
