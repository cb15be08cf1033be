"""User events against plain passes over each user's events, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ordermart.operators.earlier import with_earlier
from ordermart.plans import events

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
START = dt.datetime(2024, 1, 1, 23, 0)


def made_up_events(seed, users=3, count=400, minutes=2000):
    draw = random.Random(seed)
    rows = [(i, START + dt.timedelta(minutes=draw.randrange(minutes) // 5 * 5), draw.randrange(users),
             draw.choice(["click", "purchase", "error", "view", "Click"]), 1.0) for i in range(count)]
    rows += rows[:20]  # sent twice
    return rows + [(900, None, 1, "click", 0.0), (901, START, None, "click", 0.0), (902, START, 1, None, 0.0)]


def by_user(rows):
    out = {}
    for row in sorted({r[:4] for r in rows if None not in r}, key=lambda r: (r[1], r[0], r[3])):
        out.setdefault(row[2], []).append(row)
    return out


def plain_conversions(rows, seconds=3600):
    """The rule read literally: one pass over a user's events, with all clicks kept."""
    clicks = [r[1] for r in rows if r[3] == "click"]
    last, found = None, 0
    for _, ts, _, _ in (r for r in rows if r[3] == "purchase"):
        if any(c < ts and (ts - c).total_seconds() <= seconds and (last is None or c >= last) for c in clicks):
            last, found = ts, found + 1
    return len(clicks), sum(r[3] == "purchase" for r in rows), found


@pytest.mark.parametrize("seed", [1, 2])
def test_conversions(spark, seed):
    rows = made_up_events(seed)
    expected = {user: plain_conversions(own) for user, own in by_user(rows).items()}
    got = events.click_to_purchase(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["user_id"]: (r["clicks"], r["purchases"], r["conversions"]) for r in got} == expected
    assert sum(c for _, _, c in expected.values()) > 20


def test_errors_with_last_action(spark):
    rows = made_up_events(3)
    expected = set()
    for own in by_user(rows).values():
        for event_id, ts, user, _ in (r for r in own if r[3] == "error"):
            last = max(((r[1], r[0], r[3]) for r in own if r[3] != "error" and r[1] < ts), default=(None,) * 3)
            expected.add((event_id, user, ts, last[1], last[2], last[0]))
    got = events.errors_with_last_action(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_earlier_rows_do_not_depend_on_the_span(spark):
    rows = spark.range(500).select((F.col("id") % 2).alias("k"), (F.col("id") * 7 % 90 - 40).alias("at"), "id")
    whole, cut = (with_earlier(rows, "k", "at", span, {"top": F.col("id")}, {"sum": F.col("id")}).orderBy("id").collect() for span in (1000, 7))
    assert whole == cut and whole[-1]["top"] is not None


def test_no_events(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert events.click_to_purchase(none).count() == events.errors_with_last_action(none).count() == 0
