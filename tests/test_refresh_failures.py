"""A refresh with one bad delivery: the error propagates and tables keep their rows."""

import tempfile

import pytest

from fixture_data import CUSTOMERS_CSV, ORDERS_CSV, PAYMENTS_CSV, write_files
from ordermart.plans import refresh
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_CUSTOMERS, RAW_ORDERS,
                               RAW_PAYMENTS, STAGING_ORDERS)
from test_fixture_refresh import new_warehouse, sources


@pytest.fixture()
def loaded(spark):
    wh = new_warehouse(spark)
    folder = write_files()
    refresh.full_refresh(wh, sources(folder))
    return wh


def counts(wh):
    return {spec.qualified: wh.row_count(spec) for spec in
            (RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, STAGING_ORDERS, MART_DAILY_REVENUE, MART_CUSTOMER_RETENTION)}


def test_missing_file_is_skipped(spark, loaded):
    folder = write_files(payments=None)
    report = refresh.full_refresh(loaded, sources(folder))
    assert ("raw", "raw.payments", "skipped", 15) in report
    assert loaded.row_count(RAW_PAYMENTS) == 15


def test_header_only_file_empties_table(spark, loaded):
    folder = write_files(payments=PAYMENTS_CSV.splitlines()[0] + "\n")
    report = refresh.load_raw_tables(loaded, sources(folder))
    assert ("raw", "raw.payments", "loaded", 0) in report
    assert loaded.row_count(RAW_PAYMENTS) == 0


@pytest.mark.parametrize("bad_payments", [
    "",  # zero-byte file
    PAYMENTS_CSV + "o02,4,voucher,1,5.00,extra\n",  # a later row with an extra field
    PAYMENTS_CSV.replace("payment_value", "payment_amount"),  # unknown header column
    PAYMENTS_CSV.replace("o05,1,credit_card,1,30.00", "o05,1,credit_card,three,30.00"),
    PAYMENTS_CSV.replace("o05,1,credit_card,1,30.00", "o05,1,credit_card,1,100000000.00"),
], ids=["zero_bytes", "extra_field", "unknown_column", "bad_int", "decimal_overflow"])
def test_rejected_payments_keep_rows(spark, loaded, bad_payments):
    before = counts(loaded)
    folder = write_files(payments=bad_payments)
    with pytest.raises(Exception):
        refresh.full_refresh(loaded, sources(folder))
    assert counts(loaded) == before


@pytest.mark.parametrize("bad_orders", [
    ORDERS_CSV + "o01,c1,delivered,2018-01-01 00:00:00\n",
    ORDERS_CSV + ",c1,delivered,2018-01-01 00:00:00\n",
], ids=["repeated_key", "empty_key"])
def test_rejected_orders_stop_later_files(spark, loaded, bad_orders):
    more_customers = CUSTOMERS_CSV + "u5,c8,10000,natal,RN\n"
    fewer_payments = "\n".join(PAYMENTS_CSV.splitlines()[:-1]) + "\n"
    folder = write_files(customers=more_customers, orders=bad_orders, payments=fewer_payments)
    with pytest.raises(refresh.LoadRejected):
        refresh.full_refresh(loaded, sources(folder))
    assert loaded.row_count(RAW_CUSTOMERS) == 8  # loaded before the orders file
    assert loaded.row_count(RAW_ORDERS) == 14
    assert loaded.row_count(RAW_PAYMENTS) == 15  # never tried


def test_overlong_state_rejected(spark, loaded):
    folder = write_files(customers=CUSTOMERS_CSV.replace("fortaleza,CE", "fortaleza,ABCDEFGHIJK"))
    with pytest.raises(refresh.LoadRejected):
        refresh.load_raw_tables(loaded, sources(folder))
    assert loaded.row_count(RAW_CUSTOMERS) == 7


def test_trailing_blanks_over_limit_are_cut(spark, loaded):
    folder = write_files(customers=CUSTOMERS_CSV.replace("fortaleza,CE", "fortaleza,CE            "))
    refresh.load_raw_tables(loaded, sources(folder))
    state = loaded.table(RAW_CUSTOMERS).where("customer_id = 'c7'").collect()[0]["customer_state"]
    assert state == "CE" + " " * 8


def test_bad_purchase_time_fails_staging_only(spark, loaded):
    before = counts(loaded)
    folder = write_files(orders=ORDERS_CSV.replace("o13,c4,delivered,2018-01-10 09:00:00",
                                                   "o13,c4,delivered,2018-02-30 00:00:00"))
    with pytest.raises(Exception):
        refresh.full_refresh(loaded, sources(folder))
    after = counts(loaded)
    assert after[STAGING_ORDERS.qualified] == before[STAGING_ORDERS.qualified]
    assert after[MART_CUSTOMER_RETENTION.qualified] == before[MART_CUSTOMER_RETENTION.qualified]
    bad = loaded.table(RAW_ORDERS).where("order_id = 'o13'").collect()[0]
    assert bad["order_purchase_timestamp"] == "2018-02-30 00:00:00"  # raw loaded the new file


def test_bad_time_on_order_without_status_is_ignored(spark, loaded):
    folder = write_files(orders=ORDERS_CSV.replace("o08,c4,,2018-03-01 10:00:00", "o08,c4,,yesterday"))
    report = refresh.full_refresh(loaded, sources(folder))
    assert ("staging", "staging.orders", "built", 13) in report


def test_interrupted_catalog_update_leaves_one_complete_version(spark, loaded, monkeypatch):
    folder = write_files(orders=ORDERS_CSV.replace("o14,c1,delivered", "o14,c1,canceled"))
    refresh.load_raw_tables(loaded, sources(folder))
    refresh.refresh_staging(loaded)
    point, calls = loaded._point, []

    def fail_on_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped between two catalog updates")
        point(*args)

    monkeypatch.setattr(loaded, "_point", fail_on_second)
    with pytest.raises(RuntimeError):
        refresh.build_marts(loaded)
    revenue, history = loaded.tables(MART_DAILY_REVENUE, MART_CUSTOMER_RETENTION)
    assert (revenue.count(), history.count()) == (6, 9)
    monkeypatch.setattr(loaded, "_point", point)
    loaded.init_tables()
    assert spark.table(loaded.table_name(MART_CUSTOMER_RETENTION)).count() == 9


def test_tables_of_another_warehouse_are_refused(spark, loaded):
    other = Warehouse(spark, tempfile.mkdtemp(prefix="ordermart-wh-"), loaded.prefix)
    other.init_tables()
    with pytest.raises(ValueError, match="another warehouse"):
        refresh.load_raw_tables(other, sources(write_files()))
    assert spark.table(loaded.table_name(RAW_ORDERS)).count() == 14
