"""Properties and monthly buyers of the order feed, on made-up messages."""

import datetime as dt
import os

from data_folder import data_root
from ordermart import jobs
from ordermart.plans import order_feed
from ordermart.plans.warehouse import Warehouse

DAY = dt.datetime(2024, 1, 31, 12)


def test_properties():
    text = '{"a": {"b": 1, "c": {}, "d.e": [ {"no": 1} ]}, "a": null, "f": "5", "g": true, "h": 1e3, "": "\\ud800"}'
    assert order_feed.properties(text) == {("a", "object"), ("a.b", "number"), ("a.c", "object"), ("a.d.e", "array"), ("a", "null"),
                                           ("f", "string"), ("g", "boolean"), ("h", "number"), ("", "string")}
    assert not any(map(order_feed.properties, ['{"a": 1', "[1]", "5", "", "null", '{"a": NaN}', "{} x", '"a"', '{"a":' * 100_000]))


def test_overlap_within_the_stated_error(spark):
    messages = jobs.table(spark, os.path.join(data_root(), "sf0.01"), "order_events")
    got = jobs.monthly_buyer_overlap(spark, os.path.join(data_root(), "sf0.01")).collect()
    first = {}
    for r in messages.where("event_type = 'placed'").select("order_no", "received_at", "buyer_no").collect():
        first[r["order_no"]] = min(first.get(r["order_no"], (dt.datetime.max, None)), (r["received_at"], r["buyer_no"]), key=lambda x: x[0])
    buyers = {}
    for at, buyer in first.values():
        if buyer is not None:
            buyers.setdefault(at.date().replace(day=1), set()).add(buyer)
    months = sorted(buyers)
    assert {(r[0], r[1]) for r in got} == {(a, b) for a in months for b in months if a < b}
    assert all(abs(n - len(buyers[a] & buyers[b])) <= 0.01 * len(buyers[a] | buyers[b]) + 1 for a, b, n in got)


def test_large_months_are_estimated_well(spark):
    """Two months with 400,000 buyers each, half of them the same."""
    rows = spark.range(800_000).selectExpr(
        "id AS order_no", "'placed' AS event_type", "if(id < 400000, id, id - 200000) AS buyer_no",
        "if(id < 400000, TIMESTAMP_NTZ'2024-01-05 00:00:00', TIMESTAMP_NTZ'2024-02-05 00:00:00') AS received_at")
    (a, b, common), = order_feed.monthly_buyer_overlap(order_feed.monthly_buyers(rows)).collect()
    assert abs(common - 200_000) <= 0.01 * 600_000


def test_later_months_without_the_older_messages(spark, tmp_path):
    schema = "order_no long, event_type string, buyer_no long, received_at timestamp_ntz"
    old = [(1, "placed", 7, DAY), (2, "placed", 8, DAY - dt.timedelta(days=90))]
    new = [(1, "placed", 7, DAY + dt.timedelta(days=1)), (3, "placed", 8, DAY + dt.timedelta(days=2)), (4, "paid", 7, DAY + dt.timedelta(days=2))]
    wh = Warehouse(spark, str(tmp_path))
    order_feed.store_monthly_buyers(wh, spark.createDataFrame(old, schema))
    # The messages of the oldest month are no longer there.
    order_feed.store_monthly_buyers(wh, spark.createDataFrame(old[:1] + new, schema), since=dt.date(2024, 2, 1))
    pairs = {(r[0].month, r[1].month): r[2] for r in order_feed.monthly_buyer_overlap(wh.table(order_feed.MONTHLY_BUYERS)).collect()}
    assert pairs == {(11, 1): 0, (11, 2): 1, (1, 2): 0}
