"""Entry points of the form ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the delivered tables ``buyer_accounts``, ``purchase_orders`` and
``order_payments`` (parquet). Each job reads them, applies the load rules (missing-value
tokens become NULL) and staging rules, and returns its result. Jobs that fill tables (named in
their section below, and the staging and mart jobs) replace the tables of ``warehouse(spark)``
and run at once; the others are lazy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import account_history as history
from .plans import cohorts, customers, estimates, events, fulfillment, marts, models, order_feed, quality, revenue, staging
from .plans import refresh
from .plans.buyer_days import buyer_days
from .plans.warehouse import Warehouse
from .schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_TABLES, STAGING_CUSTOMERS, STAGING_ORDERS,
                      STAGING_PAYMENTS, TableSpec)
from .session import shared_dir
from .sources.raw import read_raw_tables, source_path


@dataclass
class Staged:
    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def staged_inputs(spark: SparkSession, data_dir: str) -> Staged:
    """Staged frames for analytics. The sources promise unique account and order ids,
    so the staging distinct is a no-op and is skipped (see ``plans.staging``)."""
    raw = read_raw_tables(spark, data_dir)
    return Staged(
        customers=staging.stage_customers(raw.customers, dedupe=False),
        orders=staging.stage_orders(raw.orders, dedupe=False),
        payments=staging.stage_payments(raw.payments),
    )


#: Session setting that names the folder of the standing warehouse.
WAREHOUSE_SETTING = "spark.ordermart.warehouse"


def warehouse(spark: SparkSession) -> Warehouse:
    """The standing warehouse, whose tables are staging.customers, marts.daily_revenue and so on.

    Its folder is the setting ``spark.ordermart.warehouse``, or else lies in the shared folder.
    """
    root = spark.conf.get(WAREHOUSE_SETTING, None) or f"{shared_dir(spark)}/ordermart-warehouse"
    spark.conf.set(WAREHOUSE_SETTING, root)  # one folder for the whole session
    return Warehouse(spark, root, prefix="")


def replaced(spark: SparkSession, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Replace the rows of one standing table with ``df`` and return the rows written. If ``df``
    can't be computed, nothing is published and the table keeps its rows."""
    wh = warehouse(spark)
    wh.init_layers((spec.layer,))
    path = wh.write(df, spec).path
    wh.commit({spec: path}, replace_schema=True)
    return spark.read.schema(spec.schema).parquet(path)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced(spark, STAGING_CUSTOMERS, staging.stage_customers(read_raw_tables(spark, data_dir).customers))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced(spark, STAGING_ORDERS, staging.stage_orders(read_raw_tables(spark, data_dir).orders))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced(spark, STAGING_PAYMENTS, staging.stage_payments(read_raw_tables(spark, data_dir).payments))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return replaced(spark, MART_DAILY_REVENUE, marts.daily_revenue(s.orders, s.payments)).orderBy(F.col("order_date").asc_nulls_last())


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return replaced(spark, MART_CUSTOMER_RETENTION, marts.customer_retention(s.orders, s.customers))


# --- purchase history and cohorts -------------------------------------------------

def _buyer_days(spark: SparkSession, data_dir: str, revenue: bool = False, **options) -> DataFrame:
    """Delivered purchases per person and day, with what was paid if ``revenue`` is set."""
    s = staged_inputs(spark, data_dir)
    return buyer_days(s.orders, s.customers, s.payments if revenue else None, **options)


def cohort_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_rate(_buyer_days(spark, data_dir))


def repeat_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repeat_order_distribution(_buyer_days(spark, data_dir))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_churn(_buyer_days(spark, data_dir))


def cohort_retention_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_pivot(_buyer_days(spark, data_dir))


def cohort_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_matrix(_buyer_days(spark, data_dir, revenue=True))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_ltv_curve(_buyer_days(spark, data_dir, revenue=True))


def retention_by_first_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_by_first_payment_type(
        _buyer_days(spark, data_dir, first_order=True), read_raw_tables(spark, data_dir).payments)


def second_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.second_order_conversion(_buyer_days(spark, data_dir))


def days_between_orders_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.days_between_orders_histogram(_buyer_days(spark, data_dir, unknown_person=True))


def repeat_purchase_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repeat_purchase_share_monthly(_buyer_days(spark, data_dir))


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.churn_by_state(_buyer_days(spark, data_dir, first_order=True))


# --- per person ------------------------------------------------------------------

def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return customers.top_customers_by_spend(s.orders, s.payments, s.customers)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(_buyer_days(spark, data_dir, revenue=True))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_buyer_days(spark, data_dir, revenue=True))


def order_history_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return customers.order_history_with_revenue(s.orders, s.customers, s.payments)


def purchase_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return customers.purchase_episodes(s.orders, s.customers)


def multi_account_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return customers.multi_account_persons(raw.customers, raw.orders)


# --- revenue ---------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.monthly_revenue(s.orders, s.payments)


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.revenue_by_payment_type(s.orders, s.payments)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.revenue_by_state(s.orders, s.payments, s.customers)


def top_cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.top_cities_by_revenue(s.orders, s.payments, s.customers)


def running_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.running_revenue_total(s.orders, s.payments)


def revenue_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.revenue_moving_average_7d(s.orders, s.payments)


def average_order_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.average_order_value_daily(s.orders, s.payments)


def top_revenue_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.top_revenue_days_per_month(s.orders, s.payments)


def year_over_year_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.year_over_year_monthly_revenue(s.orders, s.payments)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    arrivals = spark.read.parquet(f"{data_dir}/order_arrivals.parquet")
    return revenue.monthly_revenue_restatement(s.orders, s.payments, arrivals)


def revenue_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.revenue_rollup_state_city(s.orders, s.payments, s.customers)


def revenue_cube_type_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.revenue_cube_type_state(s.orders, s.payments, s.customers)


def order_value_percentiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return revenue.order_value_percentiles_monthly(s.orders, s.payments)


# --- fulfilment ------------------------------------------------------------------

def delivery_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.delivery_time_monthly(read_raw_tables(spark, data_dir).orders)


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.late_delivery_rate(read_raw_tables(spark, data_dir).orders)


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return fulfillment.late_delivery_by_state(read_raw_tables(spark, data_dir).orders, s.customers)


def approval_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.approval_lag_daily(read_raw_tables(spark, data_dir).orders)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.open_orders_daily(read_raw_tables(spark, data_dir).orders)


def open_orders_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.open_orders_at_purchase(read_raw_tables(spark, data_dir).orders)


def fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.fulfillment_funnel(read_raw_tables(spark, data_dir).orders)


def order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.order_status_monthly(staged_inputs(spark, data_dir).orders)


def orders_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.orders_by_weekday_hour(staged_inputs(spark, data_dir).orders)


def installments_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.installments_distribution(read_raw_tables(spark, data_dir).payments)


# --- data quality ----------------------------------------------------------------

def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_tables(spark, data_dir).orders


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.primary_key_violations(read_raw_tables(spark, data_dir))


def invalid_purchase_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_purchase_timestamps(read_raw_tables(spark, data_dir).orders)


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_violations(read_raw_tables(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_report(read_raw_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(read_raw_tables(spark, data_dir))


def city_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_name_normalization(read_raw_tables(spark, data_dir).customers)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.orphan_payments(raw.payments, raw.orders)


def orders_without_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.orders_without_payments(raw.orders, raw.payments)


def orders_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.orders_unknown_customer(raw.orders, raw.customers)


def accounts_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.accounts_without_orders(raw.customers, raw.orders)


def duplicate_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_payment_rows(read_raw_tables(spark, data_dir).payments)


def mixed_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mixed_payment_orders(read_raw_tables(spark, data_dir).payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return quality.payment_reconciliation(raw.payments, raw.orders)


# --- approximate -----------------------------------------------------------------

def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return estimates.approx_order_value_percentiles(s.orders, s.payments)


def approx_distinct_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return estimates.approx_distinct_buyers_daily(s.orders, s.customers)


def approx_distinct_persons_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_persons_by_state(read_raw_tables(spark, data_dir).customers)


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return estimates.sampled_revenue_estimate(s.orders, read_raw_tables(spark, data_dir).payments)


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_cities(read_raw_tables(spark, data_dir).customers)


# --- user events and the second shop's order feed --------------------------------

def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A further table of the data folder, as delivered."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def click_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.click_to_purchase(table(spark, data_dir, "events"))


def errors_with_last_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.errors_with_last_action(table(spark, data_dir, "events"))


def order_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed.order_event_fields(table(spark, data_dir, "order_events"))


def monthly_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's buyers, then compare all months by their sketches."""
    wh = warehouse(spark)
    order_feed.store_monthly_buyers(wh, table(spark, data_dir, "order_events"))
    return order_feed.monthly_buyer_overlap(wh.table(order_feed.MONTHLY_BUYERS))


def account_history(spark: SparkSession, data_dir: str, single_days: int = 3) -> DataFrame:
    """Store all deliveries of account changes as dated versions: the older ones in one load, the last
    days each on its own, and the very last once more, as after a restart."""
    changes = table(spark, data_dir, "account_changes")
    days = [r["delivered_on"] for r in changes.select("delivered_on").distinct().orderBy(F.desc("delivered_on")).limit(single_days).collect()]
    stored = history.AccountHistory(warehouse(spark))
    stored.load(changes.where(~F.col("delivered_on").isin(days)))
    for day in [*reversed(days), *days[:1]]:
        stored.merge(changes.where(F.col("delivered_on") == day))
    return stored.versions()


# --- table-writing jobs -----------------------------------------------------------

def parquet_sources(data_dir: str) -> list:
    """The delivered files of a data folder as load sources, in load order."""
    return [refresh.SourceFile(spec, source_path(data_dir, spec.name), "parquet") for spec in RAW_TABLES]


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark)
    wh.init_tables()
    report = refresh.load_raw_tables(wh, parquet_sources(data_dir))
    return refresh.report_frame(spark, report).select("table_name", "status", "row_count")


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark)
    wh.init_tables()
    refresh.load_raw_tables(wh, parquet_sources(data_dir))
    return refresh.report_frame(spark, refresh.refresh_staging(wh)).select("table_name", "row_count")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark)
    wh.init_tables()
    refresh.load_raw_tables(wh, parquet_sources(data_dir))
    refresh.refresh_staging(wh)
    return refresh.report_frame(spark, refresh.build_marts(wh)).select("table_name", "row_count")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark)
    return refresh.report_frame(spark, refresh.full_refresh(wh, parquet_sources(data_dir)))


# --- models ----------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(_buyer_days(spark, data_dir, revenue=True))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_inputs(spark, data_dir)
    return models.revenue_forecast(s.orders, s.payments)


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_propensity(_buyer_days(spark, data_dir, revenue=True))


def next_purchase_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_purchase_days(_buyer_days(spark, data_dir, revenue=True))
