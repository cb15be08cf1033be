"""Approximate queries stay within their stated error against exact answers."""

import math
import os

from pyspark.sql import functions as F

from data_folder import data_root
from ordermart import jobs
from ordermart.functions.text import normalize_state
from ordermart.sources.raw import read_raw_tables

DATA = os.path.join(data_root(), "sf0.01")


def test_approx_percentiles_within_rank_error(spark):
    approx = {r["order_month"]: r for r in jobs.approx_order_value_percentiles(spark, DATA).collect()}
    s = jobs.staged_inputs(spark, DATA)
    from ordermart.plans.revenue import delivered_order_values
    values = {}
    for r in delivered_order_values(s.orders, s.payments).collect():
        values.setdefault(r["order_month"], []).append(r["order_value"])
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            got = approx[month][col]
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, (month, col)
            tolerance = 0 if n < 100 else 0.01 * n
            assert min(abs(p - target) for p in positions) <= tolerance


def test_approx_distinct_buyers(spark):
    got = jobs.approx_distinct_buyers_daily(spark, DATA).collect()
    hist = jobs.customer_retention(spark, DATA).where("customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL")
    exact = {r["purchase_date"]: (r["n"], r["d"]) for r in hist.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("d")).collect()}
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, d = exact[r["purchase_date"]]
        assert r["orders"] == n and r["buyers"] <= n
        assert abs(r["buyers"] - d) <= 0.1 * d + 2
        close += abs(r["buyers"] - d) <= 0.05 * d + 1
    assert close >= 0.99 * len(got)


def test_approx_persons_by_state(spark):
    got = {r["customer_state"]: r for r in jobs.approx_distinct_persons_by_state(spark, DATA).collect()}
    raw = read_raw_tables(spark, DATA).customers.where("customer_unique_id IS NOT NULL")
    exact = raw.groupBy(normalize_state("customer_state").alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("d")).collect()
    for r in exact:
        assert got[r["s"]]["accounts"] == r["n"]
        assert abs(got[r["s"]]["persons"] - r["d"]) <= 0.05 * r["d"] + 1


def test_sampled_revenue_is_repeatable(spark):
    a = sorted(tuple(r) for r in jobs.sampled_revenue_estimate(spark, DATA).collect())
    b = sorted(tuple(r) for r in jobs.sampled_revenue_estimate(spark, DATA).collect())
    assert a == b and a
    total_sampled = sum(r[1] for r in a)
    rows = jobs.staged_inputs(spark, DATA)
    population = rows.payments.where("payment_value IS NOT NULL").count()
    assert 0.003 * population < total_sampled < 0.03 * population


def test_approx_top_cities(spark):
    got = {r["city_key"]: r["accounts"] for r in jobs.approx_top_cities(spark, DATA).collect()}
    exact = {r["city_key"]: r["accounts"] for r in jobs.city_name_normalization(spark, DATA).collect()}
    n = sum(exact.values())
    for city, count in exact.items():
        if count >= 0.01 * n:
            assert city in got
        if count < 0.009 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * n
