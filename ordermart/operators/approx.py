"""Approximate aggregates for large histories, each with a stated error bound.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` with 2^14 buckets,
  relative standard error about 0.8%); small groups are counted exactly (list mode),
  and sketches of groups can be merged later with ``hll_union_agg``.
* Percentiles use Greenwald-Khanna summaries (``percentile_approx``): each returned
  value is an actual input value whose rank is within n / accuracy of the target.
* Sampling keeps each row with a fixed probability, by a hash of the seed and the row's
  place in its file, so that neither reruns nor the splits of a scan change the sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, groups: Sequence[str], value: str, out: str, cap: str | None = None,
                    weight: str | None = None) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, with the exact row count ``rows`` (or
    the sum of ``weight``, for rows that stand for several).
    With ``cap`` the estimate is limited to that column (a distinct count never exceeds it)."""
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    agg = df.groupBy(*groups).agg(rows.alias("rows"),
                                  F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(out))
    if cap:
        agg = agg.withColumn(out, F.least(F.col(out), F.col(cap)))
    return agg


def approx_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                       quantiles: dict[str, float], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per group: exact count ``n`` and approximate percentiles (actual values)."""
    names = list(quantiles)
    pct = F.percentile_approx(value, [quantiles[n] for n in names], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return agg.select(*groups, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a parquet scan with probability ``fraction``. The place of a row is
    its index in the file and the file's name and size, so a moved folder gives the same rows."""
    place = [F.col(f"_metadata.{field}") for field in ("file_name", "file_size", "row_index")]
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 30))
    return df.where(draw < F.lit(round(fraction * (1 << 30))))
