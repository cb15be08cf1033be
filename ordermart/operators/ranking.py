"""Exact ranks and nearest-rank percentiles without a single-partition window.

``Window.orderBy(x)`` with no partition moves every row to one task. These operators
first collapse the input to (value, count) pairs with a map-side partial aggregate, then
compute prefix counts over the sorted distinct values with range partitions: each
partition adds the totals of the partitions before it, a table with one row per
partition (its size is bounded by the partition count, so it is safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, isfinite

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_counts(counts: DataFrame, value: str, count: str = "count", boundaries: Sequence | None = None) -> DataFrame:
    """For (value, count) rows with distinct non-NULL values: add ``below``, the total
    count of all rows with a strictly smaller value.

    Values are split into ordered buckets by ``boundaries`` (sorted; by default
    approximate quantiles of the values, one bucket per shuffle partition). A bucket is
    a pure function of the value, so every evaluation places a value in the same bucket.
    Per-bucket totals form a table with one row per bucket, broadcast to add offsets.
    """
    if boundaries is None:
        boundaries = value_boundaries(counts, value, _partitions(counts))
    keyed = _with_bucket(counts, value, boundaries, "_bucket")
    in_bucket = Window.partitionBy("_bucket").orderBy(F.col(value).asc())
    local = keyed.withColumn("_below_local", F.coalesce(F.sum(count).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = keyed.groupBy("_bucket").agg(F.sum(count).alias("_bucket_total"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_bucket", "_offset")
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn("below", (F.col("_offset") + F.col("_below_local")).cast("long"))
            .drop("_bucket", "_offset", "_below_local"))


def value_boundaries(df: DataFrame, value: str, buckets: int) -> list:
    """Up to ``buckets - 1`` distinct cut points splitting the values into similar parts
    (approximate quantiles; only balance depends on them, never the result)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)
    return sorted(set(c for c in cuts if c is not None))


def _with_bucket(df: DataFrame, value: str, boundaries: Sequence, bucket: str) -> DataFrame:
    """Add the number of the range between ``boundaries`` that holds a value, by binary search:
    the number never falls as the value grows."""
    inner = sorted({float(b) for b in boundaries if isfinite(b)})
    if not inner:
        return df.withColumn(bucket, F.lit(0.0))
    ranges = Bucketizer(splits=[-inf, *inner, inf], inputCol="_double", outputCol=bucket, handleInvalid="keep")
    return ranges.transform(df.withColumn("_double", F.col(value).cast("double"))).drop("_double")


def quantile_scores(df: DataFrame, value: str, out: str, buckets: int = 5, descending: bool = False) -> DataFrame:
    """Score table (``value``, ``out``) over the distinct non-NULL values of ``df``:
    ``1 + floor(buckets * L / N)`` where L counts rows with a strictly smaller value
    (strictly larger when ``descending``) and N counts rows with a value.
    Equal values get equal scores. Join it back to ``df`` on ``value``."""
    key = F.col(value) if not descending else -F.col(value)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).alias(value)).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_score_key", key))
    ranked = prefix_counts(counts, "_score_key", "_n")
    total = counts.agg(F.sum("_n").alias("_total"))
    return ranked.crossJoin(F.broadcast(total)).select(
        value, (F.lit(1) + F.floor(F.lit(buckets) * F.col("below") / F.col("_total"))).cast("int").alias(out))


def nearest_rank_values(df: DataFrame, groups: Sequence[str], value: str,
                        quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    quantiles: output name -> (numerator, denominator) of Q. With n non-NULL values in a
    group sorted ascending, the result is the value at position ceil(Q * n), computed in
    integer arithmetic. Output: groups, ``n`` and one column per quantile.
    The per-group window runs over distinct values only, after a partial aggregate.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    per_group = Window.partitionBy(*groups)
    ordered = per_group.orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns({"_cum": F.sum("_c").over(ordered), "_n": F.sum("_c").over(per_group)})
    aggs: list[Column] = [F.max("_n").alias("n")]
    for name, (num, den) in quantiles.items():
        position = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs)
