"""Approximate versions of revenue, buyer and city queries for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_date
from ..functions.text import city_key, normalize_state
from ..operators.approx import approx_distinct, approx_percentiles, bernoulli_sample
from .buyer_days import account_days
from .marts import delivered
from .revenue import delivered_order_values

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_order_value_percentiles(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivered order value per month, rank error at most
    n / 10,000 (exact for months with fewer than 10,000 orders)."""
    values = delivered_order_values(staged_orders, staged_payments)
    out = approx_percentiles(values, ["order_month"], "order_value", {"p50": 0.5, "p90": 0.9})
    return out.select("order_month", F.col("n").cast("long").alias("orders"),
                      F.col("p50").cast("decimal(20,2)").alias("p50"), F.col("p90").cast("decimal(20,2)").alias("p90"))


def approx_distinct_buyers_daily(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Orders and estimated distinct persons per purchase date."""
    known = account_days(staged_orders, staged_customers).where(F.col("customer_unique_id").isNotNull())
    out = approx_distinct(known, ["purchase_date"], "customer_unique_id", "buyers", cap="rows", weight="orders")
    return out.select("purchase_date", F.col("rows").alias("orders"), F.col("buyers").cast("long").alias("buyers"))


def approx_distinct_persons_by_state(raw_customers: DataFrame) -> DataFrame:
    """Accounts and estimated distinct persons per normalised state."""
    accounts = raw_customers.where(F.col("customer_unique_id").isNotNull()) \
        .withColumn("customer_state", normalize_state("customer_state"))
    out = approx_distinct(accounts, ["customer_state"], "customer_unique_id", "persons", cap="rows")
    return out.select("customer_state", F.col("rows").alias("accounts"), F.col("persons").cast("long").alias("persons"))


def sampled_revenue_estimate(staged_orders: DataFrame, raw_payments: DataFrame,
                             fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Monthly delivered revenue estimated from a Bernoulli sample of payment rows.

    The sample is drawn from the payment scan, so the join only sees about
    ``fraction`` of the payments. Each kept value is weighted by 1 / fraction.
    """
    sample = bernoulli_sample(raw_payments, fraction, seed) \
        .where(F.col("order_id").isNotNull() & F.col("payment_value").isNotNull()) \
        .select("order_id", "payment_value")
    orders = delivered(staged_orders).where(F.col("order_purchase_timestamp").isNotNull()) \
        .select("order_id", month_start(to_date("order_purchase_timestamp")).alias("order_month"))
    rows = sample.join(orders, "order_id")
    return (rows.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 (F.sum("payment_value").cast("double") / F.lit(fraction)).alias("estimated_revenue")))


def approx_top_cities(raw_customers: DataFrame, share: float = 0.01) -> DataFrame:
    """City keys holding at least ``share`` of accounts with a known city.

    Counts are aggregated per spelling (map-side combine), keyed, and summed; the
    result is exact, which is within any stated error. Only cities at or above the
    threshold are returned.
    """
    spellings = raw_customers.where(F.col("customer_city").isNotNull()) \
        .groupBy("customer_city").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("city_key", city_key("customer_city")).where(F.col("city_key") != "")
    cities = keyed.groupBy("city_key").agg(F.sum("_n").cast("long").alias("accounts"))
    total = spellings.agg(F.sum("_n").alias("_total"))
    return (cities.crossJoin(F.broadcast(total))
            .where(F.col("accounts") >= F.lit(share) * F.col("_total"))
            .select("city_key", "accounts"))
