"""The stored history of accounts against a plain replay of all changes, for made-up changes."""

import datetime as dt
import random

from ordermart.plans.account_history import AccountHistory
from ordermart.plans.warehouse import Warehouse

SCHEMA = ("change_id long, customer_id string, changed_at timestamp_ntz, delivered_on date, closed boolean, "
          "customer_zip_code_prefix int, customer_city string, customer_state string")
START = dt.datetime(2024, 1, 30, 12)


def made_up_changes(seed, count=240):
    draw = random.Random(seed)
    return [(i, draw.choice("aaabcde"), START + dt.timedelta(days=draw.randrange(60)), dt.date(2024, 5, 1) + dt.timedelta(days=draw.randrange(4)),
             draw.choice([True, False, False, None]), draw.choice([1, 2, None]), "x", draw.choice(["S", None])) for i in range(count)]


def plain_versions(changes):
    latest = {}
    for row in sorted(changes):
        latest[row[1], row[2]] = row
    out, current = [], {}
    for account, at in sorted(latest):
        row = latest[account, at]
        address = None if row[4] else row[5:]
        if account in current and current[account][2:] != (address,):
            out.append((account, current[account][1], at, *current[account][2]))
            del current[account]
        if address is not None and account not in current:
            current[account] = (account, at, address)
    return sorted(map(str, out + [(a, at, None, *address) for a, at, address in current.values()]))


def test_deliveries_in_any_order(spark, tmp_path):
    changes = made_up_changes(1)
    expected = plain_versions(changes)
    for name, order in (("forth", [0, 1, 2, 3]), ("back", [3, 1, 0, 2, 1])):
        history = AccountHistory(Warehouse(spark, str(tmp_path / name)), buckets=4)
        for day in order:
            history.merge(spark.createDataFrame([c for c in changes if c[3].day == day + 1], SCHEMA))
        assert sorted(str(tuple(r)) for r in history.versions().collect()) == expected
    when = START + dt.timedelta(days=30, hours=1)
    open_then = [r["customer_id"] for r in history.at(when).collect()]
    assert len(open_then) == len(set(open_then)) > 0


def test_empty_delivery(spark, tmp_path):
    history = AccountHistory(Warehouse(spark, str(tmp_path)), buckets=4)
    history.merge(spark.createDataFrame([], SCHEMA))
    assert history.versions().count() == 0
