"""Streams that keep state of their own: made-up messages in several runs, one of them run again."""

import datetime as dt
import os
import random

import pytest

from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import RAW_ORDERS
from ordermart.plans import row_log
from ordermart.streaming import epochs
from ordermart.streaming.arrivals import received_orders, start_received_orders
from ordermart.streaming.cohorts import person_months, retention_rates, start_cohort_retention
from ordermart.streaming.persons import person_counts, start_person_order_counts
from ordermart.streaming.sessions import event_sessions, start_event_sessions
from ordermart.streaming.unpaid import start_unpaid_order_alerts, unpaid_orders

START = dt.datetime(2024, 1, 1)


def run_parts(spark, folder, parts, schema, start, repeated):
    """Run a stream once for each part. Before the next run, the checkpoint forgets that the parts
    in ``repeated`` were done, as if the stream had been stopped just before it noted them."""
    wh = Warehouse(spark, f"{folder}/tables")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/part-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in/*")
        start(stream, wh, f"{folder}/checkpoint").awaitTermination()
        if i in repeated:
            done = f"{folder}/checkpoint/commits"
            last = max((n for n in os.listdir(done) if n.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                os.remove(f"{done}/{name}")
            start(stream, wh, f"{folder}/checkpoint").awaitTermination()
    return wh


def test_unpaid_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_log, "MERGED", 2)
    draw = random.Random(1)
    rows = sorted(((draw.randrange(60), draw.choice(["placed", "placed", "paid", "canceled", "Paid", None]),
                    START + dt.timedelta(hours=draw.randrange(600))) for _ in range(150)), key=lambda r: r[2])
    # Due at 300 exactly: 90 is paid in time, 91 just too late, and 92 when nothing is seen after.
    at = [START + dt.timedelta(hours=h) for h in (228, 300)]
    rows += [(90, "placed", at[0]), (90, "paid", at[1]), (91, "placed", at[0]), (91, "paid", at[1] + dt.timedelta(microseconds=1)),
             (92, "placed", rows[-1][2] - dt.timedelta(hours=72))]
    rows.sort(key=lambda r: r[2])
    expected = set()
    for order in {r[0] for r in rows}:
        placed = min((r[2] for r in rows if r[:2] == (order, "placed")), default=None)
        if placed:
            due = placed + dt.timedelta(hours=72)
            if rows[-1][2] > due and not any(r[0] == order and r[1] in ("paid", "canceled") and r[2] <= due for r in rows):
                expected.add((order, placed, due))
    parts = [rows[:40], rows[40:42], rows[42:90], rows[90:]]
    wh = run_parts(spark, tmp_path, parts, "order_no long, event_type string, received_at timestamp_ntz", start_unpaid_order_alerts, {1, 2})
    got = [tuple(r) for r in unpaid_orders(wh).collect()]
    assert len(got) == len(expected) > 10 and set(got) == expected and 91 in {r[0] for r in got} and not {90, 92} & {r[0] for r in got}


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions(spark, tmp_path, seed):
    draw = random.Random(seed)
    rows = [(i, START + dt.timedelta(minutes=draw.randrange(0, 6000, 10)), draw.randrange(3)) for i in range(300)]
    rows += [*rows[:30], (900, None, 1), (901, START, None)]
    draw.shuffle(rows)
    sessions = []
    for user in range(3):
        previous = None
        for _, ts, _ in sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]):
            if previous is None or ts - previous > dt.timedelta(minutes=30):
                sessions.append([user, ts, ts, 0])
            sessions[-1][2:] = ts, sessions[-1][3] + 1
            previous = ts
    wh = run_parts(spark, tmp_path, [rows[:150], rows[150:160], rows[160:]], "event_id long, ts timestamp_ntz, user_id long", start_event_sessions, {1})
    assert sorted(tuple(r) for r in event_sessions(wh).collect()) == sorted(map(tuple, sessions))


def test_received_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_log, "MERGED", 2)
    day = START.date()
    rows = [(f"o{i % 70}", day + dt.timedelta(days=i // 10)) for i in range(100)]  # o0 to o29 come again after 7 days
    rows += [("o1", day + dt.timedelta(days=30)), ("x", day + dt.timedelta(days=30))] * 2  # long after: counts as new
    wh = run_parts(spark, tmp_path, [rows[:25], rows[25:60], rows[60:100], rows[100:]], "order_id string, received_date date", start_received_orders, {1, 2})
    expected = {day + dt.timedelta(days=n): 10 for n in range(7)} | {day + dt.timedelta(days=30): 2}
    assert {r["received_date"]: r["orders"] for r in received_orders(wh).collect()} == expected


def test_person_counts_and_retention(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_log, "MERGED", 2)
    draw = random.Random(3)
    accounts = spark.createDataFrame([(f"a{i}", f"p{i // 2}" if i else None, "x", "y") for i in range(20)],
                                     "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    times = [START + dt.timedelta(days=draw.randrange(300)) for _ in range(120)]
    rows = [(f"o{i}", f"a{draw.randrange(21)}", draw.choice(["delivered"] * 3 + ["shipped"]), str(t) if i % 20 else None) for i, t in enumerate(times)]
    orders = [tuple([*r, None, None, None, None]) for r in rows]
    parts, schema = [orders[:50], orders[50:55], orders[55:]], RAW_ORDERS.schema
    bought = {}
    for _, account, status, at in rows:
        if status == "delivered" and account != "a20":
            bought.setdefault(f"p{int(account[1:]) // 2}" if account != "a0" else None, []).append(at)

    wh = run_parts(spark, tmp_path / "persons", parts, schema, lambda *a: start_person_order_counts(a[0], accounts, *a[1:]), {1, 2})
    got = {r[0]: (r[1], r[2] and str(r[2])) for r in person_counts(wh).collect()}
    assert got == {p: (len(at), max(filter(None, at), default=None)) for p, at in bought.items()}

    active = {}
    for person, at in bought.items():
        months = {int(t[:4]) * 12 + int(t[5:7]) for t in at if t and person}
        for month in months:
            active[min(months), month - min(months)] = active.get((min(months), month - min(months)), 0) + 1
    wh = run_parts(spark, tmp_path / "cohorts", parts, schema, lambda *a: start_cohort_retention(a[0], accounts, *a[1:]), {1, 2})
    got = {(r[0].year * 12 + r[0].month, r[1]): tuple(r)[2:] for r in retention_rates(wh).collect()}
    assert got == {(c, m): (n, active[c, 0], n / active[c, 0]) for (c, m), n in active.items()}


def test_a_new_checkpoint_needs_a_new_warehouse(spark, tmp_path):
    state = epochs.EpochState(Warehouse(spark, str(tmp_path)), "some_stream")
    state.publish(3, {"a": "x"})
    state.publish(3, {"a": "y"})
    assert state.before(3) == {} and state.before(4)["a"] == "y"
    with pytest.raises(ValueError):
        state.before(2)


def test_months_of_a_batch_are_gathered_by_account_before_the_join(spark):
    orders = spark.createDataFrame([(f"o{i}", "a", "delivered", f"2024-0{i % 2 + 1}-05", None, None, None, None) for i in range(50)], RAW_ORDERS.schema)
    accounts = spark.createDataFrame([("a", "p", "x", "y")], "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    months = person_months(orders, accounts.hint("merge"))
    assert months._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # one for each side
    assert sorted(str(r["purchase_month"]) for r in months.collect()) == ["2024-01-01", "2024-02-01"]


def test_person_counts_keep_no_second_copy_of_all_totals(spark, tmp_path):
    accounts = spark.createDataFrame([("a", "p", "x", "y")], "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    parts = [[(f"o{i}", "a", "delivered", f"2024-01-0{i}", None, None, None, None)] for i in (1, 2)]
    wh = run_parts(spark, tmp_path, parts, RAW_ORDERS.schema, lambda *a: start_person_order_counts(a[0], accounts, *a[1:]), {1})
    assert [tuple(r)[:2] for r in person_counts(wh).collect()] == [("p", 2)]
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
