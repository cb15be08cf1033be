"""Erasing persons from a refreshed warehouse."""

import os
from collections import Counter

import pytest

from data_folder import data_root
from ordermart import jobs
from ordermart.plans import refresh
from ordermart.plans.erasure import erase_persons
from ordermart.plans.warehouse import ALL_TABLES, Warehouse
from ordermart.schemas import MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_CUSTOMERS, RAW_ORDERS, STAGING_CUSTOMERS, STAGING_ORDERS


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {request.param}")
    return folder


def contents(wh):
    return {spec: [tuple(r) for r in wh.table(spec).collect()] for spec in ALL_TABLES}


def stored_text(folder):
    """Everything that the Parquet files below ``folder`` hold, as one text."""
    import pyarrow.parquet as pq
    files = [os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return " ".join(str(pq.read_table(f).to_pydict()) for f in files).lower()


def test_persons_leave_every_layer(spark, tmp_path, data_dir):
    wh = Warehouse(spark, str(tmp_path))
    refresh.full_refresh(wh, [s for s in jobs.parquet_sources(data_dir)])
    before = contents(wh)
    person = next(r[1] for r in before[MART_CUSTOMER_RETENTION] if r[1])
    requests = jobs.table(spark, data_dir, "erasure_requests").unionByName(spark.createDataFrame(
        [(person.upper(), None), (person, None), ("NA", None)], "customer_unique_id string, requested_on date"))
    gone = {r[0].lower() for r in requests.collect() if r[0] != "NA"}
    accounts = {r[0].lower() for r in before[RAW_CUSTOMERS] if r[1] and r[1].lower() in gone}
    report = {r[0]: r[1:] for r in erase_persons(wh, requests)}
    after = contents(wh)

    for spec in (RAW_CUSTOMERS, STAGING_CUSTOMERS):
        assert Counter(after[spec]) == Counter(r for r in before[spec] if r[0].lower() not in accounts)
    for spec in (RAW_ORDERS, STAGING_ORDERS):
        assert Counter(after[spec]) == Counter((r[0], None, *r[2:]) if r[1] and r[1].lower() in accounts else r for r in before[spec])
    assert Counter(after[MART_DAILY_REVENUE]) == Counter(before[MART_DAILY_REVENUE])
    for spec in ALL_TABLES:
        old, new = ({tuple(r[spec.column_names.index(k)] for k in spec.key): r for r in rows[spec]} for rows in (before, after))
        changes = (len(old.keys() - new.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys())) if spec.key else (0, 0)
        assert report[spec.qualified] == (*changes, len(after[spec]))
    assert report[RAW_CUSTOMERS.qualified][0] == len(accounts) > 0

    text = stored_text(tmp_path)
    assert not [i for i in gone | accounts if i in text]
    refresh.build_marts(wh)
    assert {s: Counter(r) for s, r in contents(wh).items()} == {s: Counter(r) for s, r in after.items()}
    assert all(r[1:3] == (0, 0) for r in erase_persons(wh, requests))


def test_files_of_other_runs_stay(spark, tmp_path, data_dir):
    refresh.full_refresh(Warehouse(spark, str(tmp_path)), jobs.parquet_sources(data_dir))
    later = Warehouse(spark, str(tmp_path))
    erase_persons(later, jobs.table(spark, data_dir, "erasure_requests"))
    left = later.superseded()
    assert len(left) > 3 and all(os.path.isdir(path) for path in left)
