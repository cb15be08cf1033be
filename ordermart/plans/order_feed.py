"""The second shop's order messages: which properties they carry, and who buys again in later months."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import EPOCH, micros_between
from ..schemas import Column, TableSpec
from .warehouse import Warehouse

#: Properties that one task counts before it hands its counts on.
HELD = 100_000

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def no_json(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def properties(text: str) -> set[tuple[str, str]]:
    """The (path, type) of every property in a JSON object, none for any other text."""
    try:
        # Pairs, so that a repeated name shows each of its types.
        top = json.loads(text, object_pairs_hook=lambda pairs: {i: pair for i, pair in enumerate(pairs)}, parse_constant=no_json)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", top)] if isinstance(top, dict) else []
    while waiting:
        prefix, held = waiting.pop()
        for name, value in held.values():
            path = prefix + name
            found.add((path.encode("utf-8", "replace").decode(), KINDS[type(value)]))
            if isinstance(value, dict):
                waiting.append((f"{path}.", value))
    return found


def order_event_fields(messages: DataFrame) -> DataFrame:
    """Every property of ``details`` by event type, path and value type: the messages that carry it,
    and when the first and last of them came.

    Nested properties have their names joined by points; arrays are not searched. Nothing needs to be
    declared, so a new property has a row as soon as a message carries it.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[int]] = {}

        def handed_on() -> pa.RecordBatch:
            keys, numbers = zip(*held.items()) if held else ((), ())
            columns = list(zip(*[(*k, *n) for k, n in zip(keys, numbers)])) or [()] * 6
            types = [pa.string()] * 3 + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["event_type", "path", "value_type", "messages", "first", "last"])

        for batch in batches:
            for kind, text, at in zip(*[c.to_pylist() for c in batch.columns]):
                for path, value_type in properties(text):
                    seen = held.setdefault((kind, path, value_type), [0, at, at])
                    seen[0] += 1
                    seen[1], seen[2] = min(seen[1], at), max(seen[2], at)
            if len(held) > HELD:
                yield handed_on()
                held.clear()
        yield handed_on()

    rows = messages.where("details IS NOT NULL").select("event_type", "details", micros_between("received_at", EPOCH).alias("at"))
    parts = rows.mapInArrow(counted, "event_type string, path string, value_type string, messages long, first long, last long")

    def time(column):
        return (F.expr(EPOCH) + F.expr(f"make_dt_interval(0, 0, 0, CAST({column} AS DECIMAL(20, 0)) / 1000000)"))

    return parts.groupBy("event_type", "path", "value_type").agg(
        F.sum("messages").alias("messages"), F.min("first").alias("first"), F.max("last").alias("last")).select(
        "event_type", "path", "value_type", "messages", time("first").alias("first_received"), time("last").alias("last_received"))


MONTHLY_BUYERS = TableSpec("marts", "monthly_buyers", (
    Column("month", T.DateType()),
    Column("buyers", T.BinaryType()),
), key=("month",))

#: With 2^17 hashes a month, estimates err by 0.3% of both months' buyers in most cases, and
#: by 2% about never. A month with fewer buyers is counted exactly.
LOG_HASHES = 17
#: A placed message may be sent again for so many days; its order belongs to the first of them.
REPEAT_DAYS = 31


def monthly_buyers(messages: DataFrame) -> DataFrame:
    """A sketch of each month's buyers, by the first placed message of every order."""
    first = F.min(F.struct("received_at", F.col("buyer_no").isNull(), "buyer_no")).alias("first")
    orders = messages.where("event_type = 'placed'").groupBy("order_no").agg(first).select("first.received_at", "first.buyer_no")
    month = F.trunc(F.col("received_at").cast("date"), "month")
    return orders.where("buyer_no IS NOT NULL").groupBy(month.alias("month")).agg(
        F.theta_sketch_agg("buyer_no", LOG_HASHES).alias("buyers"))


def store_monthly_buyers(wh: Warehouse, messages: DataFrame, since: dt.date | None = None) -> None:
    """Store the months' sketches; with ``since``, the first day of a month, only from then on,
    without reading the messages of older months."""
    if since is None:
        rows = monthly_buyers(messages)
    else:
        recent = monthly_buyers(messages.where(F.col("received_at") >= F.lit(since - dt.timedelta(days=REPEAT_DAYS)).cast("timestamp_ntz")))
        rows = wh.table(MONTHLY_BUYERS).where(F.col("month") < F.lit(since)).unionByName(recent.where(F.col("month") >= F.lit(since)))
    wh.init_layers((MONTHLY_BUYERS.layer,))
    wh.commit({MONTHLY_BUYERS: wh.write(rows, MONTHLY_BUYERS).path}, replace_schema=True)


def monthly_buyer_overlap(sketches: DataFrame) -> DataFrame:
    """For every two months of ``monthly_buyers``, about how many buyers bought in both."""
    first, second = (sketches.select(F.col("month").alias(f"{name}_month"), F.col("buyers").alias(name)) for name in ("first", "second"))
    common = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return first.join(second, F.col("first_month") < F.col("second_month")).select("first_month", "second_month", common.alias("common_buyers"))
