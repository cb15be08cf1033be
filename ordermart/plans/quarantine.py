"""Loading delivered files with bad rows set aside, so that one of them can't stop a refresh.

The plain load rejects a whole file for one bad row. This one loads the good rows and keeps
the bad ones, as delivered and with the names of the rules they break, in a quarantine table
per raw table. Good and bad rows are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import is_valid_timestamp_text
from ..operators.quality import coerced_columns, length_violation, type_violation
from ..schemas import RAW_TABLES, Column, TableSpec
from .refresh import SourceFile, delivered_rows, write_all
from .warehouse import Warehouse


def quarantine_table(spec: TableSpec) -> TableSpec:
    """The table for bad rows of a raw table: its columns as delivered text, and the reasons."""
    text = tuple(Column(c.name, T.StringType()) for c in spec.columns)
    return TableSpec("quarantine", spec.name, (*text, Column("reasons", T.ArrayType(T.StringType()))))


def with_reasons(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Delivered rows with ``reasons``, the sorted names of the rules that each breaks:
    bad_purchase_time (an order with a status), key_missing, key_repeated (every copy),
    too_long and wrong_type."""
    broken = {"too_long": length_violation(spec), "wrong_type": type_violation(rows, spec)}
    if "order_purchase_timestamp" in spec.column_names:
        broken["bad_purchase_time"] = F.col("order_status").isNotNull() & ~is_valid_timestamp_text("order_purchase_timestamp")
    for key in spec.key:
        # Only repeated keys meet the rows again, so the rows themselves need no window.
        repeated = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
                    .where(F.col("_copies") > 1))
        rows = rows.join(repeated, key, "left")
        broken |= {"key_missing": F.col(key).isNull(), "key_repeated": F.col("_copies").isNotNull()}
    names = [F.when(broken[name], F.lit(name)) for name in sorted(broken)]
    return rows.withColumn("reasons", F.array_compact(F.array(*names)))


def load_with_quarantine(wh: Warehouse, sources: list[SourceFile]) -> DataFrame:
    """Load the good rows of each file and set the bad ones aside; both replace what their
    tables held. Returns table_name, row_key and reasons of every bad row."""
    frames = {}
    for source in sources:
        judged = with_reasons(delivered_rows(wh.spark, source), source.spec)
        good = judged.where(F.size("reasons") == 0)
        frames[source.spec] = good.select(*coerced_columns(good, source.spec))
        bad = quarantine_table(source.spec)
        frames[bad] = judged.where(F.size("reasons") > 0).select(
            *[F.col(c.name).cast(c.dtype).alias(c.name) for c in bad.columns])
    wh.init_layers(("raw", "quarantine"))
    written = write_all(wh, frames)
    wh.commit({spec: w.path for spec, w in written.items()})
    return quarantined(wh, [source.spec for source in sources])


def quarantined(wh: Warehouse, specs=RAW_TABLES) -> DataFrame:
    """The bad rows of the last load: the raw table they were meant for, their id and reasons."""
    out = None
    for spec, rows in zip(specs, wh.tables(*[quarantine_table(s) for s in specs])):
        part = rows.select(F.lit(spec.qualified).alias("table_name"),
                           F.col(spec.key[0] if spec.key else spec.column_names[0]).alias("row_key"), "reasons")
        out = part if out is None else out.unionByName(part)
    return out
