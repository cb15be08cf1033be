"""Laws the marts and metrics must satisfy on the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from data_folder import data_root
from ordermart import jobs

DATA = os.path.join(data_root(), "sf0.01")


def test_revenue_total_equals_delivered_payments(spark):
    s = jobs.staged_inputs(spark, DATA)
    total = jobs.daily_revenue(spark, DATA).agg(F.sum("daily_revenue")).collect()[0][0]
    delivered = s.orders.where("order_status = 'delivered'").select("order_id")
    paid = s.payments.join(delivered, "order_id").agg(F.sum("payment_value")).collect()[0][0]
    assert total == paid
    monthly = jobs.monthly_revenue(spark, DATA).agg(F.sum("monthly_revenue")).collect()[0][0]
    by_type = jobs.revenue_by_payment_type(spark, DATA).agg(F.sum("revenue")).collect()[0][0]
    assert monthly == total == by_type


def test_sequences_and_gaps(spark):
    r = jobs.customer_retention(spark, DATA)
    per = r.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_seq_num").alias("lo"), F.max("order_seq_num").alias("hi"),
        F.count_distinct("order_seq_num").alias("d"), F.sum("days_since_prev_order").alias("gaps"),
        F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"),
        F.count_if(F.col("purchase_date").isNull()).alias("nulls"))
    bad = per.where("lo != 1 OR hi != n OR d != n").count()
    assert bad == 0
    gap_bad = per.where("nulls = 0 AND n > 1 AND gaps != datediff(last, first)").count()
    assert gap_bad == 0


def test_retention_rate_laws(spark):
    rates = jobs.cohort_retention_rate(spark, DATA)
    assert rates.where("month_offset = 0 AND retention_rate != 1.0").count() == 0
    assert rates.where("retention_rate <= 0 OR retention_rate > 1").count() == 0
    dist = jobs.repeat_order_distribution(spark, DATA).agg(
        F.sum(F.col("order_count") * F.col("customers")).alias("rows"), F.sum("customers").alias("persons")).collect()[0]
    hist = jobs.customer_retention(spark, DATA).where("customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL")
    assert dist["rows"] == hist.count()
    assert dist["persons"] == hist.select("customer_unique_id").distinct().count()


def test_results_do_not_depend_on_time_zone_or_partitioning(spark):
    def snapshot():
        return (sorted(tuple(r) for r in jobs.daily_revenue(spark, DATA).where("order_date IS NOT NULL").collect()),
                sorted(tuple(r) for r in jobs.customer_retention(spark, DATA)
                       .select("order_id", "order_seq_num", "purchase_date", "cohort_month").collect()))
    base = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_cumulative_and_rollup_laws(spark):
    running = jobs.running_revenue_total(spark, DATA).orderBy("order_date").collect()
    assert running[-1]["cumulative_revenue"] == sum(r["daily_revenue"] or 0 for r in running)
    roll = jobs.revenue_rollup_state_city(spark, DATA)
    total = roll.where("level = 'total'").collect()[0]["revenue"]
    states = roll.where("level = 'state'").agg(F.sum("revenue")).collect()[0][0]
    assert total == states
    history = jobs.order_history_with_revenue(spark, DATA)
    last = history.groupBy("customer_unique_id").agg(
        F.max_by("cumulative_revenue", "order_seq_num").alias("c"), F.sum(F.coalesce("order_revenue", F.lit(0))).alias("t"))
    assert last.where("c != t").count() == 0
