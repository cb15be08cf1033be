"""Operators against brute-force Python on small generated inputs with odd rows."""

import bisect
import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.ranking import nearest_rank_values, prefix_counts, quantile_scores
from ordermart.operators.sequence import ordered_sequence, time_buckets


def _orders(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(n):
        r = rnd.random()
        person = "hot" if r < 0.35 else (None if r < 0.40 else f"p{rnd.randrange(300)}")
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randrange(0, 86400 * 60))
        if rnd.random() < 0.05 and rows:  # equal times on purpose
            ts = rows[-1][2]
        rows.append((f"{rnd.randrange(16**6):06x}{i:05d}", person, ts, Decimal(rnd.randrange(0, 10000)) / 100))
    return rows, spark.createDataFrame(rows, "order_id string, person string, ts timestamp_ntz, value decimal(10,2)")


def test_ordered_sequence_matches_single_window(spark):
    rows, df = _orders(spark)
    out = ordered_sequence(
        df.withColumn("d", F.col("ts").cast("date")), group="person",
        order=[F.col("ts").asc_nulls_last(), F.col("order_id").asc()],
        buckets=time_buckets("ts", "order_id"), seq="seq",
        lags={"prev_d": "d"}, running_sums={"cum": "value"}, group_mins={"first_d": "d"})
    w = Window.partitionBy("person").orderBy(F.col("ts").asc_nulls_last(), F.col("order_id").asc())
    ref = (df.withColumn("d", F.col("ts").cast("date"))
           .withColumn("seq", F.row_number().over(w).cast("long"))
           .withColumn("prev_d", F.lag("d").over(w))
           .withColumn("cum", F.sum(F.coalesce("value", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("first_d", F.min("d").over(Window.partitionBy("person"))))
    cols = ["order_id", "person", "seq", "prev_d", "cum", "first_d"]
    got = sorted(tuple(r) for r in out.select(*cols).collect())
    exp = sorted(tuple(r) for r in ref.select(*cols).collect())
    assert len(got) == len(rows)
    assert got == exp


def test_rank_buckets_running_sum(spark):
    df = spark.range(1, 20001).select(F.col("id").alias("seq"), F.lit("g").alias("g"), (F.col("id") % 3).alias("x"))
    thousands = [("thousand", F.floor((F.col("seq") - 1) / 1000))]
    out = ordered_sequence(df, "g", [F.col("seq")], thousands, seq="n", running_sums={"cum": "x"})
    got = {r["seq"]: (r["n"], r["cum"]) for r in out.collect()}
    total = 0
    for i in range(1, 20001):
        total += i % 3
        assert got[i] == (i, total)


def test_prefix_counts_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([rnd.randrange(50), rnd.randrange(100000)]) for _ in range(5000)]
    counts = spark.createDataFrame([(v,) for v in values], "v long").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    got = {r["v"]: r["below"] for r in prefix_counts(counts, "v", "n").collect()}
    ordered = sorted(values)
    assert all(got[v] == bisect.bisect_left(ordered, v) for v in set(values))


def test_quantile_scores_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.choice([1, 1, 1, 2, 3, rnd.randrange(40)]) for _ in range(997)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    n = len(values)
    for desc in (False, True):
        got = {r["v"]: r["s"] for r in quantile_scores(df, "v", "s", 5, descending=desc).collect()}
        for v in set(values):
            below = sum(1 for x in values if (x > v if desc else x < v))
            assert got[v] == 1 + (5 * below) // n


def test_nearest_rank_values_brute_force(spark):
    rnd = random.Random(9)
    rows = [(g, Decimal(rnd.randrange(0, 500)) / 10) for g in "abc" for _ in range(rnd.randrange(1, 300))]
    rows.append(("d", Decimal("1.00")))
    df = spark.createDataFrame(rows, "g string, v decimal(10,2)")
    out = {r["g"]: r for r in nearest_rank_values(df, ["g"], "v", {"p50": (1, 2), "p90": (9, 10)}).collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert out[g]["n"] == n
        assert out[g]["p50"] == vals[math.ceil(n / 2) - 1]
        assert out[g]["p90"] == vals[math.ceil(9 * n / 10) - 1]


def test_salted_lookup_join_equals_plain_join(spark):
    from ordermart.operators.skew import hot_keys, salted_lookup_join
    rnd = random.Random(13)
    rows = [(f"o{i}", "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randrange(200)}")) for i in range(3000)]
    big = spark.createDataFrame(rows, "order_id string, key string")
    lookup = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k1", "B")] + [(f"k{i}", f"v{i}") for i in range(2, 150)],
                                   "key string, value string")
    assert [r["key"] for r in hot_keys(big, "key", max_hot=10).collect()] == ["hot"]
    got = sorted(tuple(r) for r in salted_lookup_join(big, lookup, "key", ["order_id"], salts=8, max_hot=10)
                 .select("order_id", "key", "value").collect())
    exp = sorted(tuple(r) for r in big.join(lookup, "key").select("order_id", "key", "value").collect())
    assert got == exp


def test_hot_keys_respect_the_broadcast_bound(spark):
    from ordermart.operators.skew import hot_keys
    rows = [(f"k{i % 40}",) for i in range(4000)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "key string")
    # 40 keys with 1/40 of the rows each: all above 1/50, none above 1/20.
    assert len(hot_keys(df, "key", max_hot=50).collect()) == 40
    assert hot_keys(df, "key", max_hot=20).count() == 0
    for max_hot in (10, 50, 100):
        assert hot_keys(df, "key", max_hot=max_hot).count() < max_hot
