"""Staging layer: cleaned copies of the raw tables.

Inputs are raw tables "as loaded": whole-cell missing-value tokens are already NULL.
``dedupe`` removes exact repeated rows, as the staging layer defines. When the input's
key is known to be unique (a validated raw table, or a source that promises it), every
projected row already differs in its key, so the distinct is a no-op; passing
``dedupe=False`` then saves a full shuffle of the table without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_timestamp, parse_timestamp_or_fail


def stage_customers(raw_customers: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accounts without the zip prefix; text kept exactly; NULL persons kept."""
    out = raw_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return out.distinct() if dedupe else out


def stage_orders(raw_orders: DataFrame, exclude_statuses: Iterable[str] = (), dedupe: bool = True,
                 strict: bool = True) -> DataFrame:
    """Orders with a status, purchase time parsed to ``timestamp_ntz``.

    Rows with a NULL status are dropped before parsing. With ``strict`` a kept row with
    non-NULL purchase text that is no valid time fails the job when it runs.
    ``exclude_statuses`` optionally drops further statuses (exact text).
    """
    kept = raw_orders.where(F.col("order_status").isNotNull())
    excluded = list(exclude_statuses)
    if excluded:
        kept = kept.where(~F.col("order_status").isin(excluded))
    parse = parse_timestamp_or_fail if strict else parse_timestamp
    out = kept.select(
        "order_id", "customer_id", "order_status",
        parse(F.col("order_purchase_timestamp")).alias("order_purchase_timestamp"),
    )
    return out.distinct() if dedupe else out


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Order id, payment type and amount of every payment row; repeats are kept."""
    return raw_payments.select("order_id", "payment_type", "payment_value")
