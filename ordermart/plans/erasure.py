"""Erasing persons from all layers of a warehouse, without changing its revenue."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import normalize_nulls
from ..schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_CUSTOMERS, RAW_ORDERS, STAGING_CUSTOMERS,
                       STAGING_ORDERS, STAGING_PAYMENTS, TableSpec)
from . import marts
from .changed_rows import matching
from .refresh import write_all
from .warehouse import ALL_TABLES, Warehouse


#: So many accounts at most are sent to every task; more are joined by shuffling the tables.
SENT_ACCOUNTS = 1_000_000


def changed_rows(old: DataFrame, new: DataFrame, spec: TableSpec) -> tuple[int, int]:
    """How many keys of ``old`` are gone from ``new``, and how many have other values there."""
    def keyed(df, name):
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in spec.key], F.struct(*spec.column_names).alias(name))

    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in spec.key]
    both = keyed(old, "old").join(keyed(new, "new"), same, "left")
    return tuple(both.agg(F.count_if(F.col("new").isNull()), F.count_if(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))).first())


def marts_are_current(wh: Warehouse) -> bool:
    """Whether the stored purchase history was written after the staging tables."""
    def written(path):
        return path.rsplit("/", 1)[1]

    mart = wh.current("marts").get(MART_CUSTOMER_RETENTION.name)
    staged = [wh.current("staging").get(spec.name) for spec in (STAGING_ORDERS, STAGING_CUSTOMERS)]
    return all((mart, *staged)) and written(mart) > max(map(written, staged))


def erase_persons(wh: Warehouse, requests: DataFrame) -> list[tuple]:
    """Erase every person whose customer_unique_id ``requests`` names; ids compare without case.

    Their accounts are deleted, their orders stay without an account, and both marts follow; all of
    it is published in one commit. In the purchase history, only persons who lost an account are computed
    again, unless it is older than the staging tables. Files that this run wrote before and that hold erased
    ids are then deleted. ``Warehouse.superseded`` names those of earlier runs, which are left to whoever
    runs the warehouse. Returns (table, rows deleted, rows changed, rows left) for every table.
    """
    persons = normalize_nulls(requests).select(F.lower("customer_unique_id").alias("_person")).dropna().distinct()
    before = dict(zip(ALL_TABLES, wh.tables(*ALL_TABLES)))
    named = F.lower("customer_unique_id") == F.col("_person")
    accounts = before[RAW_CUSTOMERS].join(persons, named, "left_semi").select(F.lower("customer_id").alias("_account")).distinct().persist()
    try:
        return _erase_accounts(wh, before, accounts, F.broadcast if accounts.count() <= SENT_ACCOUNTS else lambda rows: rows)
    finally:
        accounts.unpersist()


def _erase_accounts(wh: Warehouse, before: dict, accounts: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> list[tuple]:
    def joined(spec, how):
        return before[spec].join(sent(accounts), F.lower("customer_id") == F.col("_account"), how)

    def without_names(spec):
        return joined(spec, "left").withColumn("customer_id", F.when(F.col("_account").isNull(), F.col("customer_id")))

    def now(spec):
        return wh.spark.read.schema(spec.schema).parquet(written[spec].path) if spec in written else before[spec]

    customers, orders = (RAW_CUSTOMERS, STAGING_CUSTOMERS), (RAW_ORDERS, STAGING_ORDERS)
    written = write_all(wh, {**{spec: joined(spec, "left_anti") for spec in customers}, **{spec: without_names(spec) for spec in orders}},
                        {spec: [F.count("_account").alias("changed")] for spec in orders})
    # The keys of these tables are unique, so the writes themselves tell what changed.
    changes = {**{spec: (before[spec].count() - written[spec].rows, 0) for spec in customers},
               **{spec: (0, written[spec].metrics["changed"]) for spec in orders}}

    left, history, compared = now(STAGING_CUSTOMERS), None, lambda rows: rows
    if marts_are_current(wh):
        touched = sent(joined(STAGING_CUSTOMERS, "left_semi").select("customer_unique_id").distinct())
        compared = partial(matching, key="customer_unique_id", values=touched)
        left, history = compared(left), compared(before[MART_CUSTOMER_RETENTION], how="left_anti")
    if history is None or not left.isEmpty():
        renewed = marts.customer_retention(now(STAGING_ORDERS), left)
        history = renewed if history is None else history.unionByName(renewed)
    written |= write_all(wh, {MART_DAILY_REVENUE: marts.daily_revenue(now(STAGING_ORDERS), now(STAGING_PAYMENTS)),
                              MART_CUSTOMER_RETENTION: history})
    changes[MART_DAILY_REVENUE] = changed_rows(before[MART_DAILY_REVENUE], now(MART_DAILY_REVENUE), MART_DAILY_REVENUE)
    changes[MART_CUSTOMER_RETENTION] = changed_rows(
        *[compared(rows) for rows in (before[MART_CUSTOMER_RETENTION], now(MART_CUSTOMER_RETENTION))], MART_CUSTOMER_RETENTION)
    report = [(spec.qualified, *changes.get(spec, (0, 0)), now(spec).count()) for spec in ALL_TABLES]
    wh.commit({spec: w.path for spec, w in written.items()})
    wh.delete_superseded()
    return report
