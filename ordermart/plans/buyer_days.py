"""Purchases per person and day: the input of cohort, retention, churn and spend metrics.

These metrics need totals, not each order's place in its person's history. Orders are
therefore counted per account and day first, which shrinks a hot account to one row a
day, and only then joined to the accounts and summed per person. A person has at most one
row for each day of the span, however many orders they place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import days_between, month_offset, month_start, to_date
from ..functions.text import normalize_state
from .marts import delivered, order_payment_totals


def account_days(staged_orders: DataFrame, staged_customers: DataFrame, staged_payments: DataFrame | None = None,
                 first_order: bool = False) -> DataFrame:
    """Delivered orders with a purchase time, per known account and purchase date.

    Columns: customer_unique_id (may be NULL), purchase_date, orders; with payments also
    order_revenue (sum of non-NULL amounts, 0 if none); with ``first_order`` also
    first_order, the day's earliest order as (purchased_at, order_id, customer_state).
    """
    orders = delivered(staged_orders).where(F.col("order_purchase_timestamp").isNotNull())
    totals = [F.count(F.lit(1)).alias("orders")]
    if staged_payments is not None:
        orders = orders.join(order_payment_totals(staged_payments), "order_id", "left")
        totals.append(F.coalesce(F.sum("order_revenue"), F.lit(0)).alias("order_revenue"))
    if first_order:
        totals.append(F.min(F.struct(F.col("order_purchase_timestamp").alias("purchased_at"), "order_id"))
                      .alias("first_order"))
    per_account = orders.groupBy("customer_id", to_date("order_purchase_timestamp").alias("purchase_date")).agg(*totals)
    joined = per_account.join(staged_customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    if first_order:
        joined = joined.withColumn("first_order", F.struct(
            "first_order.purchased_at", "first_order.order_id", normalize_state("customer_state").alias("customer_state")))
    return joined.drop("customer_id", "customer_state")


def buyer_days(staged_orders: DataFrame, staged_customers: DataFrame, staged_payments: DataFrame | None = None,
               first_order: bool = False, unknown_person: bool = False) -> DataFrame:
    """One row per person and purchase date.

    Columns: customer_unique_id, purchase_date, orders, the optional columns of
    ``account_days``, first_purchase_date, cohort_month (its month) and month_offset.
    ``first_order`` is the person's first order on all of their rows. Accounts without a
    person are left out, or with ``unknown_person`` count as one NULL person.
    """
    rows = account_days(staged_orders, staged_customers, staged_payments, first_order)
    if not unknown_person:
        rows = rows.where(F.col("customer_unique_id").isNotNull())
    totals = [F.sum("orders").alias("orders")]
    if staged_payments is not None:
        totals.append(F.sum("order_revenue").cast("decimal(20,2)").alias("order_revenue"))
    if first_order:
        totals.append(F.min("first_order").alias("first_order"))
    days = rows.groupBy("customer_unique_id", "purchase_date").agg(*totals)
    person = Window.partitionBy("customer_unique_id")
    days = days.withColumn("first_purchase_date", F.min("purchase_date").over(person))
    if first_order:
        days = days.withColumn("first_order", F.min("first_order").over(person))
    return (days.withColumn("cohort_month", month_start("first_purchase_date"))
            .withColumn("month_offset", month_offset("purchase_date", "cohort_month")))


def with_previous_day(days: DataFrame) -> DataFrame:
    """``days`` with gap_days: calendar days since the person's previous purchase date."""
    by_date = Window.partitionBy("customer_unique_id").orderBy("purchase_date")
    return days.withColumn("gap_days", days_between("purchase_date", F.lag("purchase_date").over(by_date)))
