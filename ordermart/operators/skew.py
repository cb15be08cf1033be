"""Many-to-one joins that stay balanced when one key holds a large share of the rows.

One checkout account places about a tenth of all orders, and any key may hold far more.
``salted_lookup_join`` finds the keys holding more than ``1 / max_hot`` of the rows in one
pass over the key column, without a shuffle of keys. The list holds ``max_hot`` keys at most and
is broadcast. Rows of those keys get a salt from a hash of their
identity columns, and the lookup side's rows of those keys are repeated once per salt;
every other key uses salt 0. The join on (key, salt) then spreads a hot key over
``salts`` tasks, independent of any runtime skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import packed, unpacked

#: Keys that a sketch tracks for each one that may be hot.
TRACKED = 8
#: Sketches that are left after the first step.
COMBINED = 64


def hot_keys(df: DataFrame, key: str, max_hot: int = 1000) -> DataFrame:
    """Keys (non-NULL) whose row count exceeds 1 / max_hot of all rows with a key.

    One pass keeps the most frequent keys in a sketch of bounded size for each task; the sketches are
    combined in two steps, so that no task gets those of all tasks. Every such key is found; in large
    tables, keys that fall short of the share by up to a quarter may be among them.
    """
    tracked = TRACKED * max_hot
    parts = (df.where(F.col(key).isNotNull()).groupBy(F.pmod(F.spark_partition_id(), F.lit(COMBINED)))
             .agg(F.expr(f"approx_top_k_accumulate({key}, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")))
    top = parts.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {max_hot})").alias("top"), F.sum("n").alias("total"))
    return (top.select(F.explode("top").alias("one"), "total")
            .where(F.col("one.count") * F.lit(max_hot) > F.col("total"))
            .select(F.col("one.item").alias(key)))


def salted_lookup_join(rows: DataFrame, lookup: DataFrame, key: str, identity: Sequence[str],
                       salts: int = 32, max_hot: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` (at most one row per key is typical, but any
    number works) on ``key``; ``identity`` columns spread a hot key's rows over salts."""
    hot = F.broadcast(hot_keys(rows, key, max_hot).withColumn("_hot", F.lit(True)))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*identity), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    sides = [side.drop("_hot") for side in (salted_rows, salted_lookup)]
    texts = all(side.schema[key].dataType == T.StringType() for side in sides)
    if texts:
        sides = [side.withColumn(key, packed(key)) for side in sides]
    joined = sides[0].join(sides[1], [key, "_salt"], "inner").drop("_salt")
    return joined.withColumn(key, unpacked(key)) if texts else joined
