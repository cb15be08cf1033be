"""What the warehouse stores and moves for long ids."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ordermart.functions.ids import packed, unpacked
from ordermart.plans import marts
from ordermart.plans.changed_rows import row_changes
from ordermart.plans.refresh import repeated_keys
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import STAGING_CUSTOMERS, STAGING_ORDERS, STAGING_PAYMENTS


def test_ids_take_little_more_than_their_information(spark, tmp_path):
    draw = random.Random(5)
    rows = [(f"{draw.getrandbits(128):032x}", f"{draw.getrandbits(128):032x}", "x", "y") for _ in range(20_000)]
    written = Warehouse(spark, str(tmp_path)).write(spark.createDataFrame(rows, STAGING_CUSTOMERS.schema).coalesce(1), STAGING_CUSTOMERS)
    size = sum(os.path.getsize(f"{written.path}/{name}") for name in os.listdir(written.path))
    assert size < 20_000 * 2 * 24  # 16 bytes of information, written as 32 digits


def test_repeated_keys_are_counted(spark):
    def count(ids):
        return repeated_keys(spark.createDataFrame([(i, "p", "x", "y") for i in ids], STAGING_CUSTOMERS.schema), STAGING_CUSTOMERS)

    assert count(["a", "b", None, None]) == (0, 0)
    assert count(["a", "b", "a", "c", "c", "c", None]) == (2, 5)


def test_changed_rows_are_found_without_moving_their_text(spark):
    before = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("d", "d")], "x string, y string")
    after = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), ("b", "c"), ("d", None)], "x string, y string")
    changes = row_changes(before, after)
    assert sorted(row.change for row in changes.collect()) == [-1, -1, 1, 1]
    assert changes.columns == ["change"]


def test_packed_texts_come_back(spark):
    texts = ["", "0", "00", "ab12", "AB12", "aB", "abc", "0abc", "ab\n", "\x01ab", "\x00", "x", "São", "0" * 32, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed("t").alias("p")).select("t", "p", unpacked("p").alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.p) for r in rows if r.p is not None}) == len(texts) - 1
    assert len(rows[texts.index("0" * 32)].p) == 17


def shuffled_bytes(df) -> int:
    """Bytes that the exchanges of ``df`` write."""
    def written(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        own = metric.get().value() if metric.isDefined() and "Exchange" in node.nodeName() and "Reused" not in node.nodeName() else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


def test_marts_move_ids_as_bytes(spark):
    draw = random.Random(6)

    def new_id():
        return f"{draw.getrandbits(128):032x}"

    n, start = 5_000, dt.datetime(2018, 1, 1)
    rows = [(new_id(), new_id(), "delivered", start + dt.timedelta(minutes=draw.randrange(500_000))) for _ in range(n)]
    orders = spark.createDataFrame(rows, STAGING_ORDERS.schema)
    payments = spark.createDataFrame([(row[0], "card", None) for row in rows], STAGING_PAYMENTS.schema)
    persons = orders.withColumn("customer_unique_id", F.reverse("customer_id"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [shuffled_bytes(df) / n for df in (marts.purchase_sequence(persons).select(*marts.RETENTION_COLUMNS), marts.daily_revenue(orders, payments))]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sizes[0] < 168 and sizes[1] < 68  # with ids as texts: 181 and 79
