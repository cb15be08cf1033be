"""End-to-end refresh of the hand-made fixture: CSV load, staging, marts and cohorts."""

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_data import (EXPECTED_CHURN, EXPECTED_DAILY_REVENUE, EXPECTED_REPEAT_DISTRIBUTION,
                          EXPECTED_RETENTION, EXPECTED_RETENTION_RATE, write_files)
from ordermart.plans import cohorts, fulfillment, refresh, revenue
from ordermart.plans import customers as people
from ordermart.plans.buyer_days import buyer_days
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_CUSTOMERS, RAW_ORDERS,
                               RAW_PAYMENTS, STAGING_CUSTOMERS, STAGING_ORDERS, STAGING_PAYMENTS)


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def sources(folder):
    return [refresh.SourceFile(RAW_CUSTOMERS, os.path.join(folder, "customers.csv")),
            refresh.SourceFile(RAW_ORDERS, os.path.join(folder, "orders.csv")),
            refresh.SourceFile(RAW_PAYMENTS, os.path.join(folder, "payments.csv"))]


def new_warehouse(spark):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, tempfile.mkdtemp(prefix="ordermart-wh-"), prefix=f"t{tag}_")


@pytest.fixture(scope="module")
def refreshed(spark):
    wh = new_warehouse(spark)
    report = refresh.full_refresh(wh, sources(write_files()))
    return wh, report


def test_report(refreshed):
    _, report = refreshed
    counts = {name: (status, rows) for _, name, status, rows in report}
    assert counts["raw.customers"] == ("loaded", 7)
    assert counts["raw.orders"] == ("loaded", 14)
    assert counts["raw.payments"] == ("loaded", 15)
    assert counts["staging.customers"] == ("built", 7)
    assert counts["staging.orders"] == ("built", 13)
    assert counts["staging.payments"] == ("built", 15)
    assert counts["marts.daily_revenue"] == ("built", 7)
    assert counts["marts.customer_retention"] == ("built", 10)


def test_raw_values(refreshed):
    wh, _ = refreshed
    customers = {r["customer_id"]: r for r in wh.table(RAW_CUSTOMERS).collect()}
    assert customers["c1"]["customer_zip_code_prefix"] == 1310
    assert customers["c2"]["customer_city"] == "rio, centro"
    assert customers["c4"]["customer_city"] is None
    assert customers["c5"]["customer_unique_id"] is None
    orders = {r["order_id"]: r for r in wh.table(RAW_ORDERS).collect()}
    assert orders["o01"]["order_approved_at"] is None
    payments = wh.table(RAW_PAYMENTS).where("order_id = 'o04'").collect()
    assert payments[0]["payment_value"] == Decimal("1.01")


def test_daily_revenue_rows_and_order(refreshed):
    wh, _ = refreshed
    rows = [(r["order_date"], r["daily_revenue"]) for r in wh.table(MART_DAILY_REVENUE).collect()]
    expected = [(d(a), None if b is None else Decimal(b)) for a, b in EXPECTED_DAILY_REVENUE]
    assert sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.date.min)) == expected


def test_daily_revenue_sorted_output(spark, refreshed):
    from ordermart.plans import marts
    wh, _ = refreshed
    out = marts.daily_revenue(wh.table(STAGING_ORDERS), wh.table(STAGING_PAYMENTS)).collect()
    assert [r["order_date"] for r in out] == [d(a) for a, _ in EXPECTED_DAILY_REVENUE]


def test_customer_retention(refreshed):
    wh, _ = refreshed
    mart = wh.table(MART_CUSTOMER_RETENTION)
    assert mart.columns == ["cohort_month", "customer_unique_id", "days_since_prev_order", "order_id",
                            "order_seq_num", "prev_purchase_date", "purchase_date"]
    got = sorted((tuple(r) for r in mart.collect()), key=lambda r: r[3])
    exp = sorted(((d(a), b, c, o, s, d(p), d(q)) for a, b, c, o, s, p, q in EXPECTED_RETENTION), key=lambda r: r[3])
    assert got == exp


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(lines):
    """Expected rows with ISO dates as dates and amounts, written as text, as decimals."""
    def value(v):
        if isinstance(v, str) and v[:1].isdigit():
            return d(v) if v.count("-") == 2 else Decimal(v)
        return v
    return sorted((tuple(value(v) for v in line) for line in lines), key=repr)


def test_cohort_metrics(refreshed):
    wh, _ = refreshed
    orders, customers, payments = (wh.table(t) for t in (STAGING_ORDERS, STAGING_CUSTOMERS, STAGING_PAYMENTS))
    days = buyer_days(orders, customers, payments, first_order=True)
    assert rows(cohorts.cohort_retention_rate(days)) == expected(EXPECTED_RETENTION_RATE)
    assert rows(cohorts.repeat_order_distribution(days)) == EXPECTED_REPEAT_DISTRIBUTION
    assert rows(cohorts.customer_churn(days)) == expected(EXPECTED_CHURN)
    assert rows(cohorts.customer_churn(days, as_of=dt.date(2018, 2, 1))) == expected(
        [("2018-01-01", 2, 0, 0.0), ("2018-02-01", 1, 0, 0.0)])
    assert rows(cohorts.churn_by_state(days)) == [("MG", 1, 1, 1.0), ("PR", 1, 1, 1.0), ("SP", 1, 0, 0.0)]
    assert rows(cohorts.cohort_revenue_matrix(days)) == expected([
        ("2018-01-01", 0, 2, "110.10"), ("2018-01-01", 1, 2, "21.01"), ("2018-01-01", 10, 1, "12.34"),
        ("2018-02-01", 0, 2, "30.00")])
    curve = {r["month_offset"]: (r["cumulative_revenue"], r["revenue_per_customer"])
             for r in cohorts.cohort_ltv_curve(days).where("cohort_month = '2018-01-01'").collect()}
    assert sorted(curve) == list(range(11))
    assert curve[9] == (Decimal("131.11"), 65.555) and curve[10][0] == Decimal("143.45")
    assert rows(cohorts.second_order_conversion(days)) == expected([("2018-01-01", 2, 1, 0.5), ("2018-02-01", 1, 1, 1.0)])
    assert rows(cohorts.repeat_purchase_share_monthly(days)) == expected([
        ("2018-01-01", 2, 0, 0.0), ("2018-02-01", 4, 3, 0.75), ("2018-11-01", 1, 1, 1.0)])
    by_type = {(r[0], r[1]): r[2] for r in
               cohorts.retention_by_first_payment_type(days, wh.table(RAW_PAYMENTS)).collect()}
    assert by_type == {("credit_card", 0): 3, ("credit_card", 1): 1, ("credit_card", 10): 1}
    gaps = {r["bucket"]: r["gaps"] for r in cohorts.days_between_orders_histogram(
        buyer_days(orders, customers, unknown_person=True)).collect()}
    assert gaps == {"0": 2, "1-7": 2, "8-30": 0, "31-90": 0, "91-180": 0, "181-365": 1, "366+": 0}


def test_person_metrics(refreshed):
    wh, _ = refreshed
    orders, customers, payments = (wh.table(t) for t in (STAGING_ORDERS, STAGING_CUSTOMERS, STAGING_PAYMENTS))
    value = {r["customer_unique_id"]: r for r in
             people.customer_lifetime_value(buyer_days(orders, customers, payments)).collect()}
    assert {k: (r["delivered_orders"], r["revenue"]) for k, r in value.items()} == {
        "u1": (4, Decimal("143.45")), "u2": (2, Decimal("30.00")), "u3": (1, Decimal("0.00"))}
    assert value["u1"]["avg_days_between"] == 277 / 3 and value["u3"]["avg_days_between"] is None
    episodes = people.purchase_episodes(orders, customers).groupBy("customer_unique_id").agg(
        F.sort_array(F.collect_list("orders")).alias("orders"))
    assert rows(episodes) == [("u1", [1, 3]), ("u2", [2]), ("u3", [1])]


def test_late_orders_restate_their_month(spark, refreshed):
    wh, _ = refreshed
    arrivals = spark.createDataFrame(
        [("o02", d("2018-01-31")), ("o02", d("2018-02-03")), ("o13", d("2018-02-01")), ("o03", d("2018-03-01")),
         ("o04", d("2018-02-28"))], "order_id string, received_date date")
    got = revenue.monthly_revenue_restatement(wh.table(STAGING_ORDERS), wh.table(STAGING_PAYMENTS), arrivals)
    assert rows(got.drop("late_share")) == expected([
        ("2018-01-01", "110.10", "0.00", "110.10"), ("2018-02-01", "1.01", "50.00", "51.01"),
        ("2018-03-01", "0.00", "40.00", "40.00"), ("2018-11-01", "0.00", "12.34", "12.34")])


def test_open_orders_by_step(spark):
    at = "order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date".split()
    made_up = [("delivered", "2018-01-01", "2018-01-02", "2018-01-03", "2018-01-04"),
               ("shipped", "2018-01-02", None, "2018-01-04", None),
               ("delivered", "2018-01-01", "2018-01-01", "2018-01-01", "2018-01-01"),
               ("canceled", "2017-12-01", None, None, None), ("delivered", "2017-12-01", None, None, None),
               ("created", "2018-01-05", "not a time", None, None)]
    orders = spark.createDataFrame(made_up, ", ".join(f"{c} string" for c in ["order_status", *at]))
    assert rows(fulfillment.open_orders_daily(orders)) == expected([
        ("2018-01-01", 1, 0, 0, 1), ("2018-01-02", 1, 1, 0, 2), ("2018-01-03", 1, 0, 1, 2),
        ("2018-01-04", 0, 0, 1, 1), ("2018-01-05", 1, 0, 1, 2)])


def test_second_refresh_is_identical(spark, refreshed):
    wh, report = refreshed
    before = sorted((tuple(r) for r in wh.table(MART_CUSTOMER_RETENTION).collect()), key=lambda r: r[3])
    again = refresh.full_refresh(wh, sources(write_files()))
    assert again == report
    assert sorted((tuple(r) for r in wh.table(MART_CUSTOMER_RETENTION).collect()), key=lambda r: r[3]) == before


def test_catalog_survives_reregistration(spark, refreshed):
    wh, _ = refreshed
    spark.sql(f"DROP TABLE {wh.table_name(STAGING_CUSTOMERS)}")
    wh.init_tables()
    assert wh.row_count(STAGING_CUSTOMERS) == 7
