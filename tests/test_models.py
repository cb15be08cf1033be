"""Models: deterministic segments and held-out quality against simple baselines."""

import datetime as dt
import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from data_folder import data_root
from ordermart import jobs
from ordermart.plans import marts, models
from ordermart.plans.buyer_days import buyer_days
from ordermart.session import shared_dir

DATA = os.path.join(data_root(), "sf0.01")


def test_segments_cover_everyone_and_are_ordered_by_spend(spark):
    a = jobs.customer_segments_kmeans(spark, DATA)
    rows = a.collect()
    persons = jobs.customer_lifetime_value(spark, DATA).count()
    assert len(rows) == persons
    assert {r["segment"] for r in rows} == set(range(5))
    means = (a.groupBy("segment").agg(F.avg(F.log1p(F.col("monetary").cast("double"))).alias("m"))
             .orderBy("segment").collect())
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)
    b = {r["customer_unique_id"]: r["segment"] for r in jobs.customer_segments_kmeans(spark, DATA).collect()}
    assert b == {r["customer_unique_id"]: r["segment"] for r in rows}


def test_forecast_beats_mean_on_held_out_month(spark):
    s = jobs.staged_inputs(spark, DATA)
    actual = marts.daily_revenue(s.orders, s.payments).where("order_date IS NOT NULL").collect()
    last = max(r["order_date"] for r in actual)
    cutoff = last - dt.timedelta(days=60)
    train_orders = s.orders.where(F.to_date("order_purchase_timestamp") <= F.lit(cutoff))
    forecast = {r["order_date"]: r["forecast_revenue"] for r in models.revenue_forecast(train_orders, s.payments).collect()}
    assert len(forecast) == 30 and min(forecast) == cutoff + dt.timedelta(days=1)
    by_day = {r["order_date"]: float(r["daily_revenue"] or 0) for r in actual}
    train = [v for d, v in by_day.items() if d <= cutoff]
    mean = sum(train) / len(train)
    truth = {d: by_day.get(d, 0.0) for d in forecast}
    mae_model = sum(abs(forecast[d] - truth[d]) for d in truth) / len(truth)
    mae_mean = sum(abs(mean - truth[d]) for d in truth) / len(truth)
    assert mae_model < mae_mean


def auc(scored):
    """Area under the ROC curve: the chance a positive outranks a negative (ties half)."""
    pos = [p for p, y in scored if y == 1.0]
    neg = [p for p, y in scored if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _history_rows(spark):
    """Made-up purchase histories: steady buyers keep buying every 20 days until mid-2018,
    lapsed buyers stop at some point in 2017, so churn is predictable from recency."""
    import random
    rnd = random.Random(3)
    rows = []
    start, end = dt.date(2017, 1, 1), dt.date(2018, 6, 30)
    for p in range(400):
        lapsed = p % 2 == 0
        stop = start + dt.timedelta(days=rnd.randrange(60, 330)) if lapsed else end
        first = day = start + dt.timedelta(days=rnd.randrange(0, 20))
        while day <= stop:
            rows.append((f"u{p:04d}", day, 1, rnd.randrange(1000, 20000) / 100, first))
            day += dt.timedelta(days=rnd.randrange(15, 26))
    return spark.createDataFrame(rows, "customer_unique_id string, purchase_date date, orders bigint, "
                                       "order_revenue double, first_purchase_date date")


def test_churn_model_ranks_held_out_persons(spark):
    days = _history_rows(spark)
    shared_dir(spark)
    data = models.churn_training_set(days).checkpoint()
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    scored = models.churn_model(train).transform(test).select(
        "label", vector_to_array("probability")[1].alias("p")).collect()
    assert auc([(r["p"], r["label"]) for r in scored]) > 0.9
    scores = models.churn_propensity(days)
    assert scores.count() == 400


def test_churn_scores_on_the_tables_are_probabilities(spark):
    out = jobs.churn_propensity_model(spark, DATA)
    assert out.count() == jobs.customer_lifetime_value(spark, DATA).count()
    assert out.where("churn_probability < 0 OR churn_probability > 1 OR churn_probability IS NULL").count() == 0


def test_next_purchase_beats_mean_on_held_out_persons(spark):
    s = jobs.staged_inputs(spark, DATA)
    examples = models.next_purchase_examples(buyer_days(s.orders, s.customers, s.payments)).where("label IS NOT NULL")
    held_out = F.pmod(F.xxhash64("customer_unique_id"), F.lit(5)) == 0
    train, test = examples.where(~held_out), examples.where(held_out)
    mean = train.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
    pred = models.next_purchase_model(train).transform(test)
    error = {name: F.sum(F.abs(guess - F.col("label")) * F.col("weight")) for name, guess in
             (("model", F.col("prediction")), ("mean", F.lit(mean)))}
    result = pred.agg(*[e.alias(name) for name, e in error.items()]).first()
    assert result["model"] < result["mean"]
    out = jobs.next_purchase_days_model(spark, DATA)
    assert out.where("predicted_days < 0").count() == 0 and out.count() > 0


def test_each_person_weighs_the_same_in_the_next_purchase_model(spark):
    weights = models.next_purchase_examples(_history_rows(spark)).where("label IS NOT NULL") \
        .groupBy("customer_unique_id").agg(F.sum("weight").alias("w"))
    assert weights.where("abs(w - 1) > 1e-9").count() == 0


def test_an_order_on_the_same_day_is_a_label_of_zero_days(spark):
    days = spark.createDataFrame([("p", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 3, 9.0), ("p", dt.date(2024, 1, 11), dt.date(2024, 1, 1), 1, 9.0),
                                  ("q", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, 9.0)],
                                 "customer_unique_id string, purchase_date date, first_purchase_date date, orders long, order_revenue double")
    rows = {(r["customer_unique_id"], r["label"]): round(r["weight"], 6) for r in models.next_purchase_examples(days).where("label IS NOT NULL").collect()}
    assert rows == {("p", 0.0): round(2 / 3, 6), ("p", 10.0): round(1 / 3, 6)}


def test_models_score_after_observed_table_writes(spark):
    # Table writes observe row counts; fitted models must still serialize afterwards.
    small = os.path.join(data_root(), "sf0.001")
    jobs.load_raw_tables(spark, small).collect()
    assert jobs.churn_propensity_model(spark, small).count() > 0
    assert jobs.customer_segments_kmeans(spark, small).count() > 0
