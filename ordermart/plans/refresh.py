"""The daily refresh: load delivered files into raw, rebuild staging, rebuild the marts.

Each stage writes new versions of its tables and publishes them with one commit, so a
failure at any point leaves every table of that stage, and of later stages, as it was,
and the error propagates. A rerun after a stopped or failed attempt recomputes from the
full files and ignores the unpublished folders that attempt left behind, so it ends in
the same tables a clean run gives.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.tokens import normalize_nulls
from ..operators.quality import coerced_columns, length_violation, type_violation
from ..schemas import (MART_CUSTOMER_RETENTION, MART_DAILY_REVENUE, RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS,
                       RAW_TABLES, STAGING_CUSTOMERS, STAGING_ORDERS, STAGING_PAYMENTS, TableSpec)
from ..sources.csv import align_to_spec, read_csv
from . import marts, staging
from .warehouse import Warehouse


class LoadRejected(RuntimeError):
    """A delivered file broke a load rule; its table keeps its previous rows."""


@dataclass(frozen=True)
class SourceFile:
    """A delivered file for one raw table: ``csv`` (header, UTF-8) or ``parquet``."""
    spec: TableSpec
    path: str
    fmt: str = "csv"
    multiline: bool = False


REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType())])


def _read_source(spark: SparkSession, source: SourceFile) -> DataFrame:
    if source.fmt == "csv":
        return read_csv(spark, source.path, source.multiline)
    if source.fmt == "parquet":
        return spark.read.parquet(source.path)
    raise ValueError(f"unknown source format {source.fmt}")


def delivered_rows(spark: SparkSession, source: SourceFile) -> DataFrame:
    """A delivered file's rows, columns matched by name and missing-value tokens as NULL."""
    return normalize_nulls(align_to_spec(_read_source(spark, source), source.spec))


def repeated_keys(table: DataFrame, spec: TableSpec) -> tuple[int, int]:
    """How many keys ``table`` holds more than once, and in how many rows.

    Equal keys have equal hashes, so the long keys themselves are only shuffled if a hash repeats.
    """
    keyed = table.where(F.col(spec.key[0]).isNotNull())

    def repeated(*key):
        return keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")

    if repeated(F.xxhash64(*spec.key)).isEmpty():
        return 0, 0
    return tuple(repeated(*spec.key).agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first())


def load_table(wh: Warehouse, source: SourceFile) -> int:
    """Validate and load one delivered file into its raw table; returns rows loaded.

    Columns match by header name; missing-value tokens become NULL; values convert to
    the declared types. Type, length and NULL-key checks are counted while the new
    version is written; repeated keys are checked on the written key column. Only a
    clean version is published, so a rejected file keeps the table's previous rows.
    """
    spec = source.spec
    aligned = delivered_rows(wh.spark, source)
    checks = [F.count_if(type_violation(aligned, spec)).alias("type_violations"),
              F.count_if(length_violation(spec)).alias("length_violations")]
    for key in spec.key:
        checks.append(F.count_if(F.col(key).isNull()).alias(f"null_{key}"))
    # The checks read the delivered text; the written rows are the converted values,
    # carried next to it under temporary names so both come from one pass.
    both = aligned.withColumns({
        f"_out_{col.name}": expr for col, expr in zip(spec.columns, coerced_columns(aligned, spec))})
    out_cols = [F.col(f"_out_{c}").alias(c) for c in spec.column_names]
    written = wh.write(both, spec, checks, out_cols)
    problems = {k: v for k, v in written.metrics.items() if k != "rows" and v}
    if spec.key:
        keys, rows = repeated_keys(wh.spark.read.parquet(written.path), spec)
        if keys:
            # plans.quality.primary_key_violations lists them.
            problems["repeated_keys"] = f"{keys} keys in {rows} rows"
    if problems:
        raise LoadRejected(f"{source.path} rejected for {spec.qualified}: {problems}")
    wh.commit({spec: written.path})
    return written.rows


def load_raw_tables(wh: Warehouse, sources: list[SourceFile]) -> list[tuple]:
    """Load files in order; skip missing ones; stop at the first rejected file.
    Returns (layer, table_name, status, row_count) per raw table."""
    report = []
    for source in sources:
        if not wh.exists(source.path):
            report.append(("raw", source.spec.qualified, "skipped", wh.row_count(source.spec)))
            continue
        rows = load_table(wh, source)
        report.append(("raw", source.spec.qualified, "loaded", rows))
    return report


def write_all(wh: Warehouse, frames: dict, metrics: dict | None = None) -> dict:
    """Write the tables of one layer as concurrent Spark jobs (the scheduler shares the
    cluster between them); raises the first error after all writes have ended. ``metrics`` are
    observed in the writes of some tables, over all columns of their frames."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {spec: pool.submit(wh.write, df, spec, (metrics or {}).get(spec), spec.column_names) for spec, df in frames.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {spec: f.result() for spec, f in futures.items()}


def staged_frames(wh: Warehouse) -> dict:
    """What the staging tables should hold, by the raw tables."""
    customers, orders, payments = wh.tables(RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS)
    return {
        STAGING_CUSTOMERS: staging.stage_customers(customers, dedupe=False),
        STAGING_ORDERS: staging.stage_orders(orders, dedupe=False),
        STAGING_PAYMENTS: staging.stage_payments(payments),
    }


def refresh_staging(wh: Warehouse) -> list[tuple]:
    """Rebuild the three staging tables from raw and publish them together.

    Raw tables passed the key checks on load, so their keys are unique and the staging
    distinct would change nothing; it is skipped to save a shuffle of each table.
    An unparsable purchase time on an order with a status fails the write of
    staging.orders, and no staging table changes.
    """
    written = write_all(wh, staged_frames(wh))
    wh.commit({spec: w.path for spec, w in written.items()})
    return [("staging", spec.qualified, "built", w.rows) for spec, w in written.items()]


def build_marts(wh: Warehouse) -> list[tuple]:
    """Rebuild both marts from staging; each replaces its table's rows and schema, and
    both are published together."""
    orders, customers, payments = wh.tables(STAGING_ORDERS, STAGING_CUSTOMERS, STAGING_PAYMENTS)
    frames = {
        MART_DAILY_REVENUE: marts.daily_revenue(orders, payments),
        MART_CUSTOMER_RETENTION: marts.customer_retention(orders, customers),
    }
    written = write_all(wh, frames)
    wh.commit({spec: w.path for spec, w in written.items()}, replace_schema=True)
    return [("marts", spec.qualified, "built", w.rows) for spec, w in written.items()]


def full_refresh(wh: Warehouse, sources: list[SourceFile]) -> list[tuple]:
    """Create what is missing, load raw, rebuild staging and marts; stop at the first
    failed stage (the error propagates). Returns one report row per table."""
    wh.init_tables()
    report = load_raw_tables(wh, sources)
    report += refresh_staging(wh)
    report += build_marts(wh)
    return report


def resume_refresh(wh: Warehouse, sources: list[SourceFile]) -> list[tuple]:
    """Finish the refresh after a stopped or failed attempt. Published tables are only
    ever complete versions, and unpublished folders are ignored, so rerunning the
    whole refresh from the files gives the clean-run tables and report."""
    return full_refresh(wh, sources)


def table_layout(wh: Warehouse, specs=RAW_TABLES) -> DataFrame:
    """One row per column of each table, with its place, its type and the table's row count."""
    rows = []
    for spec, table in zip(specs, wh.tables(*specs)):
        count = table.count()
        rows += [(spec.qualified, i, f.name, f.dataType.simpleString(), count) for i, f in enumerate(table.schema, 1)]
    return wh.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, table_rows bigint")


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    """The refresh report as a DataFrame (one row per table)."""
    return spark.createDataFrame(report, REPORT_SCHEMA)
