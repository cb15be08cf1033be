"""Revenue breakdowns of delivered orders.

"Matched payments" are payment rows whose order_id equals that of a staged order with
status exactly 'delivered'; repeated rows each count. Breakdowns by place also join the
order's account by exact customer_id (orders without a known account drop out).
City keys are computed on distinct spellings after a partial aggregate, so the Python
normalisation runs once per spelling and not once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_date
from ..functions.text import city_key, normalize_state
from ..operators.ranking import nearest_rank_values
from .marts import daily_revenue, delivered, matched_order_revenue

MONEY_SUM = "decimal(20,2)"


def matched_payment_rows(staged_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Payment rows of delivered orders, with the order's customer_id and purchase time."""
    orders = delivered(staged_orders).select("order_id", "customer_id", "order_purchase_timestamp")
    return raw_payments.where(F.col("order_id").isNotNull()).join(orders, "order_id", "inner")


def with_account(df: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Attach the account's person, state (trimmed, upper case) and raw city text."""
    accounts = staged_customers.select(
        "customer_id", "customer_unique_id", "customer_city",
        normalize_state("customer_state").alias("customer_state"))
    return df.join(accounts, "customer_id", "inner")


def per_account_revenue(staged_orders: DataFrame, staged_payments: DataFrame, staged_customers: DataFrame,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """Delivered revenue and order count per account (and ``by`` columns of the matched
    rows), joined to the account. Aggregating per account before the join collapses the
    hot reseller account to one row, so the join carries no skewed key. Each order has
    one account, so sums and order counts add up exactly in later groupings."""
    if by:
        rows = matched_payment_rows(staged_orders, staged_payments)
        agg = rows.groupBy("customer_id", *by).agg(
            F.sum("payment_value").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    else:
        rows = matched_order_revenue(staged_orders, staged_payments)
        agg = rows.groupBy("customer_id").agg(
            F.sum("order_revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return with_account(agg, staged_customers)


def monthly_revenue(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Revenue of delivered orders per purchase month (NULL month for NULL times)."""
    return (matched_order_revenue(staged_orders, staged_payments)
            .groupBy(month_start(to_date("order_purchase_timestamp")).alias("order_month"))
            .agg(F.sum("order_revenue").cast(MONEY_SUM).alias("monthly_revenue")))


def revenue_by_payment_type(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Matched payment rows, distinct orders and revenue per payment type."""
    rows = matched_payment_rows(staged_orders, staged_payments)
    return (rows.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").cast(MONEY_SUM).alias("revenue")))


def revenue_by_state(staged_orders: DataFrame, staged_payments: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Delivered orders with payments and their revenue per normalised buyer state."""
    accounts = per_account_revenue(staged_orders, staged_payments, staged_customers)
    return (accounts.groupBy("customer_state")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def _by_city_key(per_spelling: DataFrame, sums: list[str], group: list[str] | None = None) -> DataFrame:
    """Re-aggregate rows keyed by raw city text to city keys; empty keys are dropped."""
    group = group or []
    keyed = per_spelling.where(F.col("customer_city").isNotNull()) \
        .withColumn("city_key", city_key("customer_city")).where(F.col("city_key") != "")
    return keyed.groupBy(*group, "city_key").agg(*[F.sum(c).alias(c) for c in sums])


def top_cities_by_revenue(staged_orders: DataFrame, staged_payments: DataFrame, staged_customers: DataFrame,
                          top: int = 20) -> DataFrame:
    """The ``top`` cities (by city key) with the highest delivered revenue."""
    accounts = per_account_revenue(staged_orders, staged_payments, staged_customers)
    per_spelling = accounts.groupBy("customer_city").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    cities = _by_city_key(per_spelling, ["revenue", "orders"])
    order = [F.col("revenue").desc_nulls_last(), F.col("city_key").asc()]
    best = cities.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "city_key",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"), F.col("orders").cast("long").alias("orders"))


def dated_revenue(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """daily_revenue without the NULL-date row."""
    return daily_revenue(staged_orders, staged_payments).where(F.col("order_date").isNotNull())


def running_revenue_total(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Daily revenue with the running total since the first date (NULL days count 0).
    The window runs over one row per calendar day, however many orders there are."""
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("daily_revenue").over(so_far), F.lit(0)).cast(MONEY_SUM)
    return dated_revenue(staged_orders, staged_payments).select(
        "order_date", "daily_revenue", total.alias("cumulative_revenue"))


def revenue_moving_average_7d(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Trailing seven-day revenue and its average for every calendar day from the first
    to the last sale date. Each day's revenue is added to the seven days it counts for,
    then summed per day: no window and no pairing of days."""
    days = dated_revenue(staged_orders, staged_payments) \
        .select("order_date", F.coalesce(F.col("daily_revenue"), F.lit(0)).alias("rev"))
    span = days.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("order_date"))
    spread = days.select(F.explode(F.sequence("order_date", F.date_add("order_date", 6))).alias("order_date"), "rev")
    sums = spread.groupBy("order_date").agg(F.sum("rev").alias("_sum"))
    out = calendar.join(sums, "order_date", "left") \
        .withColumn("revenue_7d", F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY_SUM))
    return out.select("order_date", "revenue_7d", (F.col("revenue_7d").cast("double") / 7).alias("avg_7d"))


def average_order_value_daily(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Per purchase date: delivered orders with a non-NULL amount, revenue, average."""
    orders = matched_order_revenue(staged_orders, staged_payments) \
        .where(F.col("order_revenue").isNotNull()) \
        .withColumn("order_date", to_date("order_purchase_timestamp")) \
        .where(F.col("order_date").isNotNull())
    return (orders.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").cast(MONEY_SUM).alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders")))


def top_revenue_days_per_month(staged_orders: DataFrame, staged_payments: DataFrame, top: int = 3) -> DataFrame:
    """The best ``top`` revenue days of each month; equal revenues share a rank."""
    days = dated_revenue(staged_orders, staged_payments).where(F.col("daily_revenue").isNotNull()) \
        .withColumn("order_month", F.trunc("order_date", "month"))
    ranked = days.withColumn("rank", F.rank().over(
        Window.partitionBy("order_month").orderBy(F.col("daily_revenue").desc())).cast("int"))
    return ranked.where(F.col("rank") <= top).select("order_month", "order_date", "daily_revenue", "rank")


def year_over_year_monthly_revenue(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Monthly revenue next to the same month a year earlier, with the growth rate."""
    months = monthly_revenue(staged_orders, staged_payments).where(F.col("order_month").isNotNull())
    earlier = months.select(F.add_months("order_month", 12).alias("order_month"),
                            F.col("monthly_revenue").alias("prev_year_revenue"))
    out = months.join(earlier, "order_month", "left")
    growth = F.when(F.col("prev_year_revenue") != 0,
                    F.col("monthly_revenue").cast("double") / F.col("prev_year_revenue").cast("double") - 1)
    return out.select("order_month", "monthly_revenue", "prev_year_revenue", growth.alias("growth"))


def revenue_rollup_state_city(staged_orders: DataFrame, staged_payments: DataFrame,
                              staged_customers: DataFrame) -> DataFrame:
    """Revenue and orders per (state, city key), per state, and in total."""
    accounts = per_account_revenue(staged_orders, staged_payments, staged_customers)
    per_spelling = accounts.groupBy("customer_state", "customer_city").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    keyed = per_spelling.withColumn(
        "city_key", F.when(F.col("customer_city").isNotNull(), city_key("customer_city")))
    keyed = keyed.withColumn("city_key", F.when(F.col("city_key") != "", F.col("city_key")))
    rolled = keyed.rollup("customer_state", "city_key").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("orders").cast("long").alias("orders"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "customer_state", "city_key", "revenue", "orders")


def revenue_cube_type_state(staged_orders: DataFrame, staged_payments: DataFrame,
                            staged_customers: DataFrame) -> DataFrame:
    """Revenue and matched payment rows for every (payment type, state) grouping set."""
    rows = per_account_revenue(staged_orders, staged_payments, staged_customers, by=("payment_type",))
    cubed = rows.cube("payment_type", "customer_state").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("payments").cast("long").alias("payments"),
        F.grouping("payment_type").alias("_gt"), F.grouping("customer_state").alias("_gs"))
    return cubed.select("payment_type", "customer_state", (F.col("_gt") == 1).alias("grouped_type"),
                        (F.col("_gs") == 1).alias("grouped_state"), "revenue", "payments")


def delivered_order_values(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Per delivered order with a purchase time and a non-NULL paid amount: month and value."""
    return (matched_order_revenue(staged_orders, staged_payments)
            .where(F.col("order_revenue").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
            .select(month_start(to_date("order_purchase_timestamp")).alias("order_month"),
                    F.col("order_revenue").alias("order_value")))


def order_value_percentiles_monthly(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivered order value per month."""
    values = delivered_order_values(staged_orders, staged_payments)
    out = nearest_rank_values(values, ["order_month"], "order_value", {"p50": (1, 2), "p90": (9, 10)})
    return out.select("order_month", F.col("n").cast("long").alias("orders"),
                      F.col("p50").cast(MONEY_SUM).alias("p50"), F.col("p90").cast(MONEY_SUM).alias("p90"))


def monthly_revenue_restatement(staged_orders: DataFrame, staged_payments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How each month's revenue changed after the month ended, because orders came in late.

    ``arrivals`` holds the messages that brought the orders (order_id, received_date); an
    order counts as received with its earliest message, and late if it has none.
    """
    received = arrivals.groupBy("order_id").agg(F.min("received_date").alias("received"))
    orders = (matched_order_revenue(staged_orders, staged_payments)
              .where(F.col("order_purchase_timestamp").isNotNull())
              .join(received, "order_id", "left")
              .withColumn("order_month", month_start(to_date("order_purchase_timestamp"))))
    in_time = F.coalesce(F.col("received") <= F.last_day("order_month"), F.lit(False))
    paid = F.coalesce("order_revenue", F.lit(0))
    months = orders.groupBy("order_month").agg(
        F.sum(F.when(in_time, paid).otherwise(0)).cast(MONEY_SUM).alias("first_revenue"),
        F.sum(F.when(in_time, 0).otherwise(paid)).cast(MONEY_SUM).alias("late_revenue"),
        F.sum(paid).cast(MONEY_SUM).alias("final_revenue"))
    return months.withColumn("late_share", F.when(
        F.col("final_revenue") != 0, F.col("late_revenue").cast("double") / F.col("final_revenue").cast("double")))
