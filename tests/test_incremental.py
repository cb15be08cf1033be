"""Merging batches into the daily revenue mart: corrections, late payments and moved orders."""

import random
import tempfile
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from ordermart.plans import row_log
from ordermart.plans.incremental import RevenueStore
from ordermart.schemas import RAW_ORDERS, RAW_PAYMENTS


def frame(spark, spec, names, rows):
    """Rows with values for some columns; the others are NULL."""
    full = [tuple(dict(zip(names, row)).get(c) for c in spec.column_names) for row in rows]
    return spark.createDataFrame(full, spec.schema)


def apply_rows(spark, store, batch_id, orders, payments):
    """Apply a batch and return the mart."""
    store.apply_batch(
        batch_id,
        frame(spark, RAW_ORDERS, ("order_id", "order_purchase_timestamp", "order_status", "customer_id"),
              [(o, t, s, "c1") for o, t, s in orders]),
        frame(spark, RAW_PAYMENTS, ("order_id", "payment_sequential", "payment_value"),
              [(o, n, None if v is None else Decimal(v)) for o, n, v in payments]))
    return {str(r["order_date"]): None if r["daily_revenue"] is None else str(r["daily_revenue"])
            for r in store.mart().collect()}


@pytest.fixture()
def apply(spark):
    return partial(apply_rows, spark, RevenueStore(spark, tempfile.mkdtemp(prefix="store-")))


JAN, FEB, MAR = ("2018-01-01 10:00:00", "2018-02-01 10:00:00", "2018-03-01 10:00:00")
FIRST = ("b1", [("a", JAN, "delivered"), ("b", FEB, "delivered"), ("c", FEB, "canceled")],
         [("a", 1, "10.00"), ("b", 1, "5.50"), ("b", 2, "0.50"), ("c", 1, "99.00")])


def test_payments_may_come_before_or_after_their_order(apply):
    assert apply("b1", [("a", JAN, "delivered")], [("b", 1, "7.00")]) == {}
    assert apply("b2", [("b", JAN, "delivered"), ("n", None, "delivered")], [("a", 1, "1.00"), ("n", 1, None)]) == {
        "2018-01-01": "8.00", "None": None}


def test_same_batch_again_changes_nothing(apply):
    wanted = {"2018-01-01": "10.00", "2018-02-01": "6.00"}
    assert apply(*FIRST) == wanted
    assert apply(*FIRST) == wanted


def test_corrected_batch_takes_back_what_it_no_longer_holds(apply):
    apply(*FIRST)
    assert apply("b1", FIRST[1], [("b", 1, "5.50")]) == {"2018-02-01": "5.50"}
    assert apply("b1", FIRST[1][:1], FIRST[2]) == {"2018-01-01": "10.00"}


def test_latest_batch_of_an_order_decides_its_date_and_status(apply):
    apply(*FIRST)
    assert apply("b2", [("a", MAR, "delivered"), ("b", FEB, "canceled")], []) == {"2018-03-01": "10.00"}
    assert apply("b2", [], []) == {"2018-01-01": "10.00", "2018-02-01": "6.00"}


def test_random_batches_equal_a_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_log, "MERGED", 2)
    pick, store, batches = random.Random(4), RevenueStore(spark, str(tmp_path), buckets=3), {}
    for _ in range(8):
        name = f"b{pick.randrange(4)}"
        orders = [(f"o{n}", pick.choice([JAN, FEB, MAR, None]), pick.choice(["delivered", "delivered", "canceled"])) for n in pick.sample(range(12), 5)]
        payments = [(f"o{pick.randrange(12)}", n, pick.choice(["1.00", "2.50", None])) for n in range(6)]
        batches[name] = orders, payments
        got = apply_rows(spark, store, name, orders, payments)

        latest = {o: (t, s) for _, (rows, _) in sorted(batches.items()) for o, t, s in rows}
        wanted = {}
        for order, _, value in (p for _, rows in batches.values() for p in rows):
            when, status = latest.get(order, (None, None))
            if status == "delivered":
                wanted.setdefault(str(when and when[:10]), []).extend([] if value is None else [Decimal(value)])
        assert got == {day: str(sum(values)) if values else None for day, values in wanted.items()}


def test_a_batch_reads_only_the_buckets_of_its_orders(spark, tmp_path, monkeypatch):
    store, read = RevenueStore(spark, str(tmp_path), buckets=16), []
    apply_rows(spark, store, "b1", [(f"o{n}", JAN, "delivered") for n in range(200)], [(f"o{n}", 1, "1.00") for n in range(200)])
    stored = store._stored

    def watched(*args):
        read.append(stored(*args))
        return read[-1]

    monkeypatch.setattr(store, "_stored", watched)
    assert apply_rows(spark, store, "b2", [], [("o7", 2, "5.00")]) == {"2018-01-01": "205.00"}
    folders = {file.rsplit("/", 2)[1] for rows in read for file in rows.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert len(read) == 4 and len(folders) == 1


def test_a_batch_reads_stored_rows_once(spark, tmp_path, monkeypatch):
    store, read = RevenueStore(spark, str(tmp_path), buckets=1), []
    apply_rows(spark, store, "b1", [("a", JAN, "delivered")], [("a", 1, "1.00")])
    stored = store._stored

    def watched(*args):
        rows = stored(*args)
        read.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(store, "_stored", watched)
    assert apply_rows(spark, store, "b2", [("a", FEB, "delivered")], [("a", 2, "5.00")]) == {"2018-02-01": "6.00"}
    assert len(read) == len(set(read)) == 4


def test_the_commit_does_not_grow_with_the_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_log, "MERGED", 2)
    store = RevenueStore(spark, str(tmp_path), buckets=1)
    for n in range(1, 9):
        apply_rows(spark, store, f"b{n}", [(f"o{n}", JAN, "delivered")], [(f"o{n}", 1, "1.00")])
    # One folder for each kind of rows, the totals and two numbers.
    assert len(store.warehouse.current("batches")) == 6
    assert [str(r["daily_revenue"]) for r in store.mart().collect()] == ["8.00"]
