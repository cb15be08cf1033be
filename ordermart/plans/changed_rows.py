"""Bringing staging tables and marts up to date with a new delivery by what changed in it.

The new staging rows are compared with the stored ones. Only the purchase dates and persons
that a changed row concerns are computed again in the marts; all other mart rows are carried
over. Late corrections and withdrawn rows are changes like any other, so the tables always
equal those of a full refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import to_date
from ..schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, MART_TABLES, STAGING_CUSTOMERS, STAGING_ORDERS,
                       STAGING_PAYMENTS, STAGING_TABLES, TableSpec)
from ..session import shared_dir
from . import marts
from .refresh import SourceFile, load_raw_tables, staged_frames, write_all
from .warehouse import Warehouse


def concerned() -> dict[TableSpec, dict[str, Column]]:
    """What later steps need of a changed row. Ids are hashed: if two share a hash, a few more dates or persons
    are computed again, to the same rows."""
    return {
        STAGING_ORDERS: {"delivered": F.col("order_status").eqNullSafe(marts.DELIVERED), "order_date": to_date("order_purchase_timestamp"),
                         "account": F.xxhash64("customer_id")},
        STAGING_CUSTOMERS: {"person": F.xxhash64("customer_unique_id")},
        STAGING_PAYMENTS: {"order": F.xxhash64("order_id")},
    }


def row_changes(before: DataFrame, after: DataFrame, kept: dict[str, Column] | None = None) -> DataFrame:
    """One row for each distinct row whose number of copies differs, with ``change`` (copies after minus
    copies before) and the columns ``kept``, computed from the row.

    Rows compare on all columns, NULLs as equal, by 128 bits of hashes, so that long rows aren't shuffled.
    """
    # A hash passes over NULLs, so it also takes in where they are.
    values = [*before.columns, *[F.col(c).isNull() for c in before.columns]]
    digest = {"_hash": F.xxhash64(*values), "_other_hash": F.xxhash64(F.lit("other"), *values)}
    columns = [column.alias(name) for name, column in {**digest, **(kept or {})}.items()]
    both = before.select(*columns, F.lit(-1).alias("change")).unionByName(after.select(*columns, F.lit(1).alias("change")))
    return both.groupBy(*both.columns[:-1]).agg(F.sum("change").alias("change")).where(F.col("change") != 0).drop(*digest)


def _added_removed(changes: DataFrame) -> tuple[int, int]:
    n = F.col("change")
    row = changes.agg(F.coalesce(F.sum(F.when(n > 0, n)), F.lit(0)), F.coalesce(F.sum(F.when(n < 0, -n)), F.lit(0))).first()
    return int(row[0]), int(row[1])


def matching(rows: DataFrame, key: str | Column, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is (left_semi) or is not (left_anti) among ``values``; NULL equals NULL."""
    values = values.select(F.col(values.columns[0]).alias("_value"))
    return rows.join(values, (F.col(key) if isinstance(key, str) else key).eqNullSafe(F.col("_value")), how)


def touched_dates(changes: dict, orders: DataFrame) -> DataFrame:
    """Purchase dates of changed delivered orders, and of delivered orders with changed payments."""
    paid = marts.delivered(orders).select(to_date("order_purchase_timestamp").alias("order_date"), F.xxhash64("order_id").alias("order")) \
        .join(changes[STAGING_PAYMENTS].select("order"), "order", "left_semi")
    return changes[STAGING_ORDERS].where("delivered").select("order_date").unionByName(paid.select("order_date")).distinct()


def touched_persons(changes: dict, customers: DataFrame) -> DataFrame:
    """Hashes of persons with a changed account, and of those whose accounts have changed delivered orders."""
    buyers = customers.select(F.xxhash64("customer_id").alias("account"), F.xxhash64("customer_unique_id").alias("person")) \
        .join(changes[STAGING_ORDERS].where("delivered").select("account"), "account", "left_semi")
    return changes[STAGING_CUSTOMERS].select("person").unionByName(buyers.select("person")).distinct()


def incremental_refresh(wh: Warehouse, sources: list[SourceFile]) -> list[tuple]:
    """Load the files and update the staging tables and marts by the rows that changed.

    All five tables are published in one commit, so a failed run leaves them as they were, and
    a run without changes writes none. Returns (table_name, rows_added, rows_removed,
    row_count) per table.
    """
    shared_dir(wh.spark)
    specs = (*STAGING_TABLES, *MART_TABLES)
    before = dict(zip(specs, wh.tables(*specs)))
    load_raw_tables(wh, sources)
    after = staged_frames(wh)
    # Several steps read the changes, which are small next to the tables: keep them.
    changes = {spec: row_changes(before[spec], after[spec], kept).checkpoint() for spec, kept in concerned().items()}
    counts = {spec: _added_removed(change) for spec, change in changes.items()}
    frames = {spec: after[spec] for spec in STAGING_TABLES if any(counts[spec])}
    if frames:
        orders, customers, payments = after[STAGING_ORDERS], after[STAGING_CUSTOMERS], after[STAGING_PAYMENTS]
        dates = F.broadcast(touched_dates(changes, orders).checkpoint())  # as many as days at most
        persons = touched_persons(changes, customers).checkpoint()
        of_dates = matching(orders.withColumn("order_date", to_date("order_purchase_timestamp")), "order_date", dates)
        person = F.xxhash64("customer_unique_id")
        renewed = {
            MART_DAILY_REVENUE: ("order_date", dates, marts.daily_revenue(of_dates, payments)),
            MART_CUSTOMER_RETENTION: (person, persons, marts.customer_retention(orders, matching(customers, person, persons))),
        }
        for spec, (key, values, rows) in renewed.items():
            rows = rows.checkpoint()
            counts[spec] = _added_removed(row_changes(matching(before[spec], key, values), rows))
            if any(counts[spec]):
                frames[spec] = matching(before[spec], key, values, "left_anti").unionByName(rows)
        wh.commit({spec: w.path for spec, w in write_all(wh, frames).items()})
    return [(spec.qualified, *counts.get(spec, (0, 0)), wh.row_count(spec)) for spec in specs]
