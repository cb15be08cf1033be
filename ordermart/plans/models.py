"""Models on the purchase history, trained with Spark ML (distributed fitting).

* ``customer_segments_kmeans``: five k-means segments of persons by recency,
  frequency and spend (log-scaled, standardised); segments are numbered by mean spend.
* ``revenue_forecast``: daily delivered revenue for the 30 days after the last purchase
  date, from a linear model of trend and weekday fitted to the calendar-filled history.
* ``churn_propensity``: logistic regression scoring each person's chance of not
  buying within 180 days, trained on the history up to 180 days before the last date
  (labels from the following 180 days) and applied to everyone's current features.
* ``next_purchase_days``: gradient-boosted trees predicting the days from a purchase to
  the person's next one, applied to each returning person's latest purchase.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .buyer_days import with_previous_day
from .customers import recency_frequency_spend
from .revenue import dated_revenue

SEED = 42


def _materialized(df: DataFrame, key: str) -> DataFrame:
    """Fitting passes over its input many times; write the features once to the shared
    checkpoint folder so the history behind them is computed once. Rows are placed by a
    hash of ``key`` into a fixed number of partitions and sorted there by all columns, so the fit sees
    the same partitions in the same order on every run and seeded models repeat."""
    shared_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(parts, key).sortWithinPartitions(key, *[c for c in df.columns if c != key]).checkpoint(eager=True)


def _fit(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit, then save the model to the shared folder and load it back. A loaded model has
    no training summary; a fitted one keeps the session in its summary, and its
    prediction functions would then fail to serialize once the session has observed
    metrics (the table writes observe row counts)."""
    model = pipeline.fit(df)
    path = f"{shared_dir(df.sparkSession)}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    return PipelineModel.load(path)


def customer_segments_kmeans(days: DataFrame, k: int = 5) -> DataFrame:
    """Per person: segment (0 = lowest mean spend .. k-1) and the three features."""
    rfm = recency_frequency_spend(days).withColumns({
        "_r": F.col("recency_days").cast("double"),
        "_f": F.log1p(F.col("frequency").cast("double")),
        "_m": F.log1p(F.col("monetary").cast("double"))})
    rfm = _materialized(rfm, "customer_unique_id")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=SEED, maxIter=50),
    ])
    scored = _fit(pipeline, rfm).transform(rfm)
    # One row per cluster: renumber clusters by their mean spend so labels are stable.
    order = scored.groupBy("_cluster").agg(F.avg("_m").alias("_mean_m")).withColumn(
        "segment", (F.row_number().over(Window.orderBy("_mean_m", "_cluster")) - 1).cast("int"))
    return scored.join(F.broadcast(order.select("_cluster", "segment")), "_cluster").select(
        "customer_unique_id", "segment", "recency_days", "frequency", "monetary")


def _calendar_revenue(staged_orders: DataFrame, staged_payments: DataFrame) -> DataFrame:
    days = dated_revenue(staged_orders, staged_payments).select(
        "order_date", F.coalesce(F.col("daily_revenue"), F.lit(0)).cast("double").alias("revenue"))
    span = days.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("order_date"), "_lo")
    return calendar.join(days, "order_date", "left").select(
        "order_date", F.datediff("order_date", "_lo").cast("double").alias("t"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _forecast_features(df: DataFrame) -> DataFrame:
    wd = F.weekday("order_date")
    return df.withColumns({f"_wd{i}": (wd == i).cast("double") for i in range(6)})


FORECAST_INPUTS = ["t"] + [f"_wd{i}" for i in range(6)]


def revenue_forecast(staged_orders: DataFrame, staged_payments: DataFrame, horizon: int = 30,
                     history_days: int | None = None) -> DataFrame:
    """Forecast per day after the last purchase date: order_date, forecast_revenue (>= 0).
    ``history_days`` limits the fit to the most recent days (all by default)."""
    hist = _materialized(_forecast_features(_calendar_revenue(staged_orders, staged_payments)), "order_date")
    if history_days:
        last_t = hist.agg(F.max("t").alias("_last"))
        hist = hist.crossJoin(F.broadcast(last_t)).where(F.col("t") > F.col("_last") - history_days).drop("_last")
    model = _fit(Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="revenue", regParam=0.01),
    ]), hist)
    last = hist.agg(F.max("order_date").alias("_last"), F.max("t").alias("_t"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last", "_t").select(
        F.date_add("_last", F.col("_h")).alias("order_date"), (F.col("_t") + F.col("_h")).alias("t"))
    return model.transform(_forecast_features(future)).select(
        "order_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"))


def _person_features(hist: DataFrame, as_of_col: str) -> DataFrame:
    """Features per person from their purchases up to the date in ``as_of_col``."""
    upto = hist.where(F.col("purchase_date") <= F.col(as_of_col))
    return upto.groupBy("customer_unique_id", as_of_col).agg(
        F.sum("orders").alias("_orders"), F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"), F.sum("order_revenue").alias("_spend")
    ).select(
        "customer_unique_id",
        F.log1p(F.col("_orders").cast("double")).alias("f_orders"),
        F.datediff(as_of_col, "_last").cast("double").alias("f_recency"),
        F.datediff(as_of_col, "_first").cast("double").alias("f_tenure"),
        F.log1p(F.col("_spend").cast("double")).alias("f_spend"))


PERSON_INPUTS = ["f_orders", "f_recency", "f_tenure", "f_spend"]


def churn_training_set(days: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Persons who bought by the cutoff (last date - horizon), with features as of the
    cutoff and label 1.0 when they did not buy in the horizon after it."""
    ref = days.agg(F.max("purchase_date").alias("_as_of")).withColumn(
        "_cutoff", F.date_sub("_as_of", horizon_days))
    h = days.crossJoin(F.broadcast(ref))
    feats = _person_features(h, "_cutoff")
    later = h.where((F.col("purchase_date") > F.col("_cutoff")) & (F.col("purchase_date") <= F.col("_as_of"))) \
        .select("customer_unique_id").distinct().withColumn("_bought", F.lit(1))
    return feats.join(later, "customer_unique_id", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)).drop("_bought")


def churn_model(training: DataFrame) -> PipelineModel:
    return _fit(Pipeline(stages=[
        VectorAssembler(inputCols=PERSON_INPUTS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
    ]), training)


def churn_propensity(days: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Per person: churn_probability from current features, with the features used."""
    model = churn_model(_materialized(churn_training_set(days, horizon_days), "customer_unique_id"))
    now = days.crossJoin(F.broadcast(days.agg(F.max("purchase_date").alias("_as_of"))))
    scored = model.transform(_person_features(now, "_as_of"))
    return scored.select("customer_unique_id", *PERSON_INPUTS,
                         vector_to_array("probability")[1].alias("churn_probability"))


def next_purchase_examples(days: DataFrame) -> DataFrame:
    """Features of each person and purchase date, with label = days to the person's next order.

    The last order of a date looks to the next purchase date (NULL on the latest one). The others are
    followed by an order on the same day: one row with label 0 stands for all of them. By
    ``weight`` every person counts the same however often they buy.
    """
    person = Window.partitionBy("customer_unique_id")
    by_date = person.orderBy("purchase_date")
    gap = F.datediff(F.lead("purchase_date").over(by_date), "purchase_date").cast("double")
    followed = F.array(F.struct(gap.alias("label"), F.lit(1).cast("long").alias("times")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("orders") - 1).cast("long").alias("times")))
    rows = (with_previous_day(days).withColumns({"next": followed, "orders_so_far": F.sum("orders").over(by_date)})
            .withColumn("next", F.explode(F.filter("next", lambda n: n["times"] > 0))).select("*", "next.*"))
    labelled = F.sum(F.when(F.col("label").isNotNull(), F.col("times"))).over(person)
    return rows.select(
        "customer_unique_id", "purchase_date", "orders_so_far", "label",
        (F.col("times") / F.coalesce(labelled, F.lit(1))).alias("weight"),
        F.log1p(F.col("orders_so_far").cast("double")).alias("x_seq"),
        F.coalesce(F.col("gap_days").cast("double"), F.lit(-1.0)).alias("x_gap"),
        F.log1p(F.col("order_revenue").cast("double")).alias("x_value"),
        F.datediff("purchase_date", "first_purchase_date").cast("double").alias("x_age"),
        F.month("purchase_date").cast("double").alias("x_month"))


NEXT_INPUTS = ["x_seq", "x_gap", "x_value", "x_age", "x_month"]


def next_purchase_model(examples: DataFrame) -> PipelineModel:
    return _fit(Pipeline(stages=[
        VectorAssembler(inputCols=NEXT_INPUTS, outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=15, maxDepth=2,
                     minWeightFractionPerNode=0.05, seed=SEED),
    ]), examples.where(F.col("label").isNotNull()))


def next_purchase_days(days: DataFrame) -> DataFrame:
    """Per returning person (two or more orders): predicted days from their latest purchase
    to the next one, and the implied date."""
    examples = _materialized(next_purchase_examples(days), "customer_unique_id")
    model = next_purchase_model(examples)
    latest = examples.where(F.col("label").isNull() & (F.col("orders_so_far") >= 2))
    predicted = F.greatest(F.col("prediction"), F.lit(0.0))
    return model.transform(latest).select(
        "customer_unique_id", F.col("purchase_date").alias("last_purchase_date"),
        predicted.alias("predicted_days"),
        F.date_add("purchase_date", F.round(predicted).cast("int")).alias("predicted_next_date"))
