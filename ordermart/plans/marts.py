"""The two marts: daily revenue and per-person purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import days_between, month_start, to_date
from ..functions.ids import packed, unpacked
from ..operators.sequence import ordered_sequence, time_buckets
from ..operators.skew import salted_lookup_join

DELIVERED = "delivered"


def delivered(staged_orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and blanks count)."""
    return staged_orders.where(F.col("order_status") == F.lit(status))


def order_payment_totals(staged_payments: DataFrame) -> DataFrame:
    """Per order id: sum of non-NULL amounts (NULL if all NULL) and payment rows.

    The partial aggregate runs before the shuffle, and the result is hash-partitioned by
    order_id, which is what the join with orders needs, so it costs no extra exchange.
    """
    return (staged_payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("payment_value").alias("order_revenue"),
                 F.count(F.lit(1)).alias("payment_rows")))


def matched_order_revenue(staged_orders: DataFrame, staged_payments: DataFrame,
                          status: str = DELIVERED) -> DataFrame:
    """Delivered orders that have payment rows, with their payment totals.

    Columns: order_id, customer_id, order_purchase_timestamp, order_revenue, payment_rows.
    """
    orders = delivered(staged_orders, status).select("order_id", "customer_id", "order_purchase_timestamp")
    orders, payments = (rows.withColumn("order_id", packed("order_id")) for rows in (orders, staged_payments))
    return orders.join(order_payment_totals(payments), "order_id", "inner").withColumn("order_id", unpacked("order_id"))


def daily_revenue(staged_orders: DataFrame, staged_payments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Sum of payments of delivered orders per purchase date, NULL date last.

    Revenue belongs to the purchase date; dates without payments are absent; orders
    without a purchase time form one NULL-date row; all-NULL amounts sum to NULL.
    """
    matched = matched_order_revenue(staged_orders, staged_payments, status)
    return (matched.groupBy(to_date("order_purchase_timestamp").alias("order_date"))
            .agg(F.sum("order_revenue").cast("decimal(20,2)").alias("daily_revenue"))
            .orderBy(F.col("order_date").asc_nulls_last()))


def delivered_orders_with_person(staged_orders: DataFrame, staged_customers: DataFrame,
                                 status: str = DELIVERED, salted: bool = True) -> DataFrame:
    """Delivered orders of known accounts with the person behind the account.

    Columns: customer_id, order_id, order_purchase_timestamp, customer_unique_id.
    The account side is not broadcast: it grows with the orders. A hot account (one
    reseller places a tenth of all orders) is salted over several tasks. A streaming
    ``staged_orders`` uses ``salted=False``: finding hot keys needs an aggregate over the
    whole input, and a micro-batch bounds the skew anyway.
    """
    orders = delivered(staged_orders, status).select("order_id", "customer_id", "order_purchase_timestamp")
    accounts = staged_customers.select("customer_id", "customer_unique_id")
    if not salted or orders.isStreaming:
        return orders.join(accounts, "customer_id", "inner")
    orders, accounts = orders.withColumn("order_id", packed("order_id")), accounts.withColumn("customer_unique_id", packed("customer_unique_id"))
    joined = salted_lookup_join(orders, accounts, "customer_id", identity=["order_id"])
    return joined.withColumns({c: unpacked(c) for c in ("order_id", "customer_unique_id")})


def purchase_sequence(orders_with_person: DataFrame, revenue_col: str | None = None) -> DataFrame:
    """Number each person's orders and attach cohort, previous date and gap.

    Per person (all NULL persons one person) orders run by purchase time ascending,
    NULL last, then order_id. With ``revenue_col`` also adds ``cumulative_revenue``.
    """
    dated = orders_with_person.withColumn("purchase_date", to_date("order_purchase_timestamp"))
    running = {"cumulative_revenue": revenue_col} if revenue_col else {}
    seq = ordered_sequence(
        dated,
        group="customer_unique_id",
        order=[F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc()],
        buckets=time_buckets("order_purchase_timestamp", "order_id"),
        seq="order_seq_num",
        lags={"prev_purchase_date": "purchase_date"},
        running_sums=running,
        group_mins={"_first_date": "purchase_date"},
    )
    return (seq.withColumn("cohort_month", month_start("_first_date"))
            .withColumn("days_since_prev_order",
                        days_between("purchase_date", "prev_purchase_date").cast("int"))
            .drop("_first_date"))


RETENTION_COLUMNS = ["cohort_month", "customer_unique_id", "days_since_prev_order", "order_id",
                     "order_seq_num", "prev_purchase_date", "purchase_date"]


def customer_retention(staged_orders: DataFrame, staged_customers: DataFrame,
                       status: str = DELIVERED) -> DataFrame:
    """Purchase-history mart: every delivered order of a known account.

    cohort_month is the month of the person's earliest delivered purchase date (the
    filter runs before the windows); one-time buyers stay with a NULL gap.
    """
    orders = delivered_orders_with_person(staged_orders, staged_customers, status)
    return purchase_sequence(orders).select(*RETENTION_COLUMNS)
