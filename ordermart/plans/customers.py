"""Per-person metrics: spend ranking, lifetime value, RFM scores, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import quantile_scores
from ..session import shared_dir
from .marts import RETENTION_COLUMNS, delivered_orders_with_person, order_payment_totals, purchase_sequence
from .revenue import per_account_revenue

MONEY_SUM = "decimal(20,2)"


def top_customers_by_spend(staged_orders: DataFrame, staged_payments: DataFrame, staged_customers: DataFrame,
                           top: int = 100) -> DataFrame:
    """The ``top`` persons by spend on delivered orders; ties by person id, NULL spend last.
    Per-partition top-k then a merge: no global sort of all persons."""
    accounts = per_account_revenue(staged_orders, staged_payments, staged_customers) \
        .where(F.col("customer_unique_id").isNotNull())
    persons = accounts.groupBy("customer_unique_id").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("spend"))
    order = [F.col("spend").desc_nulls_last(), F.col("customer_unique_id").asc()]
    best = persons.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "customer_unique_id", "orders", "spend")


def customer_lifetime_value(days: DataFrame) -> DataFrame:
    """First and last purchase, delivered orders, total paid and average days between orders,
    from the purchases per person and day with revenue."""
    per = days.groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("first_purchase_date"), F.max("purchase_date").alias("last_purchase_date"),
        F.sum("orders").alias("delivered_orders"), F.sum("order_revenue").cast(MONEY_SUM).alias("revenue"))
    avg = F.when(F.col("delivered_orders") > 1,
                 F.datediff("last_purchase_date", "first_purchase_date") / (F.col("delivered_orders") - 1))
    return per.withColumn("avg_days_between", avg.cast("double"))


def recency_frequency_spend(days: DataFrame) -> DataFrame:
    """Per person: recency_days before the latest purchase date of all, frequency and monetary."""
    clv = customer_lifetime_value(days)
    as_of = clv.agg(F.max("last_purchase_date").alias("_as_of"))
    return clv.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id",
        F.datediff("_as_of", "last_purchase_date").cast("int").alias("recency_days"),
        F.col("delivered_orders").alias("frequency"), F.col("revenue").alias("monetary"))


def rfm_scores(days: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1..5 by exact rank."""
    base = recency_frequency_spend(days)
    # Four plans read the per-person base (three score tables and the final join), and
    # the range partitioning behind each score samples its input once more. Writing the
    # base once to the shared checkpoint folder keeps it from being recomputed.
    shared_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    # Each score table has one row per distinct value; all three come from the same base.
    scored = (base.join(quantile_scores(base, "recency_days", "r_score", buckets, descending=True),
                        "recency_days", "left")
              .join(quantile_scores(base, "frequency", "f_score", buckets), "frequency", "left")
              .join(quantile_scores(base, "monetary", "m_score", buckets), "monetary", "left"))
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def order_history_with_revenue(staged_orders: DataFrame, staged_customers: DataFrame,
                               staged_payments: DataFrame) -> DataFrame:
    """The purchase history (all rows) with each order's revenue and the running spend."""
    totals = order_payment_totals(staged_payments).select("order_id", "order_revenue")
    orders = delivered_orders_with_person(staged_orders, staged_customers).join(totals, "order_id", "left")
    seq = purchase_sequence(orders, revenue_col="order_revenue")
    return seq.select(*RETENTION_COLUMNS, F.col("order_revenue").cast(MONEY_SUM).alias("order_revenue"),
                      F.col("cumulative_revenue").cast(MONEY_SUM).alias("cumulative_revenue"))


def purchase_episodes(staged_orders: DataFrame, staged_customers: DataFrame, gap_days: int = 30) -> DataFrame:
    """Buying episodes per person: a new one starts after more than ``gap_days`` days
    (exactly, in seconds) without a purchase.

    Orders placed within the same hour always share an episode, so they are first summed per
    person and hour; the windows then see at most one row per hour of the span for a person.
    """
    orders = delivered_orders_with_person(staged_orders, staged_customers).where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    at = F.col("order_purchase_timestamp")
    hours = orders.groupBy("customer_unique_id", F.date_trunc("hour", at.cast("timestamp_ntz")).alias("hour")).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count(F.lit(1)).alias("n"))
    by_hour = Window.partitionBy("customer_unique_id").orderBy("first_at")
    since = F.col("first_at") - F.expr(f"INTERVAL {gap_days} DAYS")
    starts = hours.withColumn("start", F.coalesce(F.lag("last_at").over(by_hour) < since, F.lit(True)).cast("int"))
    return (starts.withColumn("episode", F.sum("start").over(by_hour))
            .groupBy("customer_unique_id", "episode")
            .agg(F.min("first_at").alias("episode_start"), F.max("last_at").alias("episode_end"),
                 F.sum("n").alias("orders"))
            .drop("episode"))


def multi_account_persons(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Persons owning two or more accounts, with their orders and delivered orders."""
    accounts = raw_customers.where(F.col("customer_unique_id").isNotNull()) \
        .select("customer_unique_id", "customer_id").distinct()
    multi = accounts.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("accounts")) \
        .where(F.col("accounts") >= 2)
    per_account = raw_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"))
    owned = accounts.join(multi.select("customer_unique_id"), "customer_unique_id") \
        .join(per_account, "customer_id", "left")
    return (owned.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
                 F.coalesce(F.sum("delivered_orders"), F.lit(0)).cast("long").alias("delivered_orders")))
