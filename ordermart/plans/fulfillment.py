"""Order fulfilment: delivery times, late deliveries, approval lag, funnel, buying times.

These read raw orders (tokens as NULL) because staging drops the milestone times. Rows
are those staging keeps (status not NULL), with the purchase time parsed by the staging
rule; with unique order ids this equals joining staged orders back to their raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_date
from ..functions.timestamps import EPOCH, micros_between, parse_timestamp, parse_timestamp_or_fail
from ..operators.earlier import with_earlier

MONEY_SUM = "decimal(20,2)"


def staged_with_milestones(raw_orders: DataFrame) -> DataFrame:
    """Staged order rows with the raw milestone texts kept next to the parsed purchase time."""
    return (raw_orders.where(F.col("order_status").isNotNull())
            .withColumn("purchase_ts", parse_timestamp_or_fail("order_purchase_timestamp")))


def _seconds_between(end: str, start: str):
    return micros_between(end, start) / F.lit(1_000_000.0)


def delivery_time_monthly(raw_orders: DataFrame) -> DataFrame:
    """Average and longest days from purchase to delivery per purchase month."""
    rows = (staged_with_milestones(raw_orders)
            .where((F.col("order_status") == "delivered") & F.col("purchase_ts").isNotNull())
            .withColumn("delivered_ts", parse_timestamp("order_delivered_customer_date"))
            .where(F.col("delivered_ts").isNotNull())
            .withColumn("days", _seconds_between("delivered_ts", "purchase_ts") / 86400.0))
    return (rows.groupBy(month_start(to_date("purchase_ts")).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"),
                 F.max("days").alias("max_days")))


def _delivered_with_promise(raw_orders: DataFrame) -> DataFrame:
    """Delivered orders with a purchase time and valid delivery and promise times."""
    return (staged_with_milestones(raw_orders)
            .where((F.col("order_status") == "delivered") & F.col("purchase_ts").isNotNull())
            .withColumns({"delivered_ts": parse_timestamp("order_delivered_customer_date"),
                          "estimate_ts": parse_timestamp("order_estimated_delivery_date")})
            .where(F.col("delivered_ts").isNotNull() & F.col("estimate_ts").isNotNull())
            .withColumn("late", to_date("delivered_ts") > to_date("estimate_ts")))


def late_delivery_rate(raw_orders: DataFrame) -> DataFrame:
    """Share of delivered orders whose delivery date is after the promised date."""
    rows = _delivered_with_promise(raw_orders)
    late = F.col("late")
    return (rows.groupBy(month_start(to_date("purchase_ts")).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"))
            .withColumn("late_rate", F.col("late_orders").cast("double") / F.col("orders")))


def approval_lag_daily(raw_orders: DataFrame) -> DataFrame:
    """Average and longest hours from purchase to payment approval per purchase date."""
    rows = (staged_with_milestones(raw_orders)
            .where(F.col("purchase_ts").isNotNull())
            .withColumn("approved_ts", parse_timestamp("order_approved_at"))
            .where(F.col("approved_ts").isNotNull())
            .withColumn("hours", _seconds_between("approved_ts", "purchase_ts") / 3600.0))
    return (rows.groupBy(to_date("purchase_ts").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours")))


def fulfillment_funnel(raw_orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, and how many reached approval, hand-over and delivery."""
    rows = staged_with_milestones(raw_orders)
    return (rows.groupBy(month_start(to_date("purchase_ts")).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
                 F.count("order_delivered_customer_date").alias("delivered_to_customer"),
                 F.count_if(F.col("order_status") == "delivered").alias("status_delivered")))


def order_status_monthly(staged_orders: DataFrame) -> DataFrame:
    """Staged orders per purchase month and status text as written."""
    return (staged_orders.groupBy(month_start(to_date("order_purchase_timestamp")).alias("purchase_month"),
                                  "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def orders_by_weekday_hour(staged_orders: DataFrame) -> DataFrame:
    """Order counts by ISO weekday (1 Monday .. 7 Sunday) and hour of the local purchase time."""
    ts = F.col("order_purchase_timestamp")
    return (staged_orders.where(ts.isNotNull())
            .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def installments_distribution(raw_payments: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    """Card payments per number of instalments: rows, total and mean amount."""
    return (raw_payments.where(F.col("payment_type") == payment_type)
            .groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY_SUM).alias("total_value"),
                 (F.sum("payment_value").cast("double") / F.count("payment_value")).alias("avg_value")))


def late_delivery_by_state(raw_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Late-delivery share per buyer state (trimmed, upper case; missing as NULL), for
    delivered orders of known accounts. Counted per account first, so the join with the
    accounts carries one row per account even for a hot account."""
    per_account = _delivered_with_promise(raw_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"))
    accounts = staged_customers.select("customer_id", F.upper(F.trim("customer_state")).alias("customer_state"))
    return (per_account.join(accounts, "customer_id")
            .groupBy("customer_state")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("late_orders").cast("long").alias("late_orders"))
            .withColumn("late_rate", F.col("late_orders").cast("double") / F.col("orders")))


WAITING = ("awaiting_approval", "awaiting_handover", "in_transit")


def open_orders_daily(raw_orders: DataFrame) -> DataFrame:
    """Orders open at the end of each day, by the step they wait for, from the first to the
    last purchase date.

    Each order adds one on the day it enters a step and takes one away on the day it leaves,
    so the running total over days gives the backlog without a row per order and day.
    Canceled and unavailable orders, and delivered ones without a delivery time, are left out.
    """
    def day(column):
        return to_date(parse_timestamp(column))

    orders = staged_with_milestones(raw_orders).where(
        F.col("purchase_ts").isNotNull() & ~F.col("order_status").isin("canceled", "unavailable")).select(
        "order_status", to_date("purchase_ts").alias("bought"), day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"), day("order_delivered_customer_date").alias("delivered")
    ).where((F.col("order_status") != "delivered") | F.col("delivered").isNotNull())
    # A missing milestone lies after every day.
    never = F.lit("9999-12-31").cast("date")
    approved, handed, delivered = (F.coalesce(c, never) for c in ("approved", "handed", "delivered"))
    spans = {WAITING[0]: (F.col("bought"), F.least(approved, handed, delivered)),
             WAITING[1]: (F.greatest("bought", approved), F.least(handed, delivered)),
             WAITING[2]: (F.greatest("bought", handed), delivered)}
    moves = F.array(*[F.struct(F.when(start < end, at).alias("day"), F.lit(step).alias("step"), F.lit(change).alias("change"))
                      for step, (start, end) in spans.items() for at, change in ((start, 1), (end, -1))])
    # Every order also names its purchase date, which sets the span of the calendar.
    bought = F.array(F.struct(F.col("bought").alias("day"), F.lit("bought").alias("step"), F.lit(1).alias("change")))
    changes = (orders.select(F.explode(F.concat(moves, bought)).alias("m")).select("m.*").where(F.col("day").isNotNull())
               .groupBy("day").agg(*[F.sum(F.when(F.col("step") == s, F.col("change")).otherwise(0)).alias(s)
                                     for s in (*WAITING, "bought")]))
    span = changes.where(F.col("bought") > 0).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in WAITING]
    ).withColumn("open_orders", sum((F.col(s) for s in WAITING[1:]), F.col(WAITING[0])))


def open_orders_at_purchase(raw_orders: DataFrame) -> DataFrame:
    """For each order, how many of its account's earlier orders were still on their way.

    The orders are those of ``open_orders_daily`` that name an account. Each adds one to its account
    for all later times and takes it back when it is delivered, so no order meets another one.
    """
    orders = staged_with_milestones(raw_orders).select(
        "order_id", "customer_id", "order_status", F.col("purchase_ts").alias("purchased_at"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at")
    ).where(F.col("customer_id").isNotNull() & F.col("purchased_at").isNotNull() & ~F.col("order_status").isin("canceled", "unavailable")
            & ((F.col("order_status") != "delivered") | F.col("delivered_at").isNotNull()))
    # At equal times a delivery comes before a purchase.
    bought, delivered = (micros_between(c, EPOCH) * 2 + after for c, after in (("purchased_at", 1), ("delivered_at", 0)))
    was_open = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("purchased_at"))
    moves = F.array(F.struct(bought.alias("at"), was_open.cast("long").alias("change")),
                    F.when(was_open & F.col("delivered_at").isNotNull(), F.struct(delivered.alias("at"), F.lit(-1).cast("long").alias("change"))))
    rows = orders.select("order_id", "customer_id", "purchased_at", F.posexplode(F.array_compact(moves)).alias("move", "m")).select(
        "order_id", "customer_id", "purchased_at", "move", "m.*")
    counted = with_earlier(rows, "customer_id", "at", 2 * 3_600_000_000, totals={"earlier_open": F.col("change")})
    return counted.where("move = 0").select("order_id", "customer_id", "purchased_at", "earlier_open")
