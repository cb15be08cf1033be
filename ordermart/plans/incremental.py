"""Incremental upkeep of the daily revenue mart from batches of new orders and payments.

An order that appears in several batches counts once, in its latest batch. Applying a batch id again
replaces its rows: the store takes back what the batch held before and adds what it holds now, so
nothing counts twice and rows that a corrected batch no longer holds stop counting.

Only the orders named by a batch, or by the version that it replaces, can change revenue. Stored rows
lie in buckets by order id, and only the buckets of these orders are read, once. What the orders add to each
date is computed without and with the batch, and the difference goes to the stored totals by date, so
the result equals a full rebuild. Rows, totals and mart are published in one commit: a batch that was
interrupted can simply be applied again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import to_date
from ..functions.ids import packed
from ..functions.tokens import normalize_nulls
from ..schemas import MART_DAILY_REVENUE
from . import marts, staging
from .row_log import RowLog, bucket_of
from .warehouse import Warehouse

REVENUE = T.DecimalType(38, 2)


def columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


TEXT, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
#: By date: revenue, paid orders, and those among them with an amount.
TOTALS, TOTALS_SCHEMA = "totals", columns(order_date=T.DateType(), revenue=REVENUE, orders=LONG, valued=LONG)
#: What each batch added to (or, below zero, took back from) the rows of an order.
ORDERS = columns(order_id=TEXT, order_status=TEXT, order_purchase_timestamp=T.TimestampNTZType(), batch_id=TEXT, copies=LONG, bucket=INT)
PAYMENTS = columns(order_id=TEXT, batch_id=TEXT, paid=T.DecimalType(28, 2), valued=LONG, copies=LONG, bucket=INT)
#: The buckets in which each batch has rows.
APPLIED = columns(batch_id=TEXT, buckets=T.ArrayType(INT))
SCHEMAS = {"orders": ORDERS, "payments": PAYMENTS}
MEASURES = ("paid", "valued", "copies")


def net(rows: DataFrame) -> DataFrame:
    """``rows`` with additions and withdrawals of the same row summed up, and without what is gone."""
    measures = [c for c in rows.columns if c in MEASURES]
    summed = rows.groupBy(*[c for c in rows.columns if c not in measures]).agg(
        *[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in measures])
    return summed.where(" OR ".join(f"{c} != 0" for c in measures)).select(*rows.columns)


class RevenueStore:
    """Stored batches of orders and payments, and the daily revenue mart built from them."""

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None, buckets: int = 32):
        """``prefix`` names the catalog schemas; by default it follows from ``root``. ``buckets`` counts
        for a new store only: choose more, the smaller a batch is next to the history."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.root}/tables", prefix)
        self.log = RowLog(self.warehouse, "batches")
        self.buckets = buckets

    def mart(self) -> DataFrame:
        return self.warehouse.table(MART_DAILY_REVENUE)

    def _staged(self, batch_id: str, buckets: int, raw_orders: DataFrame, raw_payments: DataFrame) -> dict[str, DataFrame]:
        """The rows of a batch, as they are stored."""
        tag, bucket, one = F.lit(batch_id).alias("batch_id"), bucket_of("order_id", buckets), F.lit(1).cast("long").alias("copies")
        orders = staging.stage_orders(normalize_nulls(raw_orders), dedupe=False)
        payments = staging.stage_payments(normalize_nulls(raw_payments)).where("order_id IS NOT NULL")
        amount = F.col("payment_value")
        return {"orders": orders.select("order_id", "order_status", "order_purchase_timestamp", tag, one, bucket),
                "payments": payments.select("order_id", tag, F.coalesce(amount, F.lit(0)).cast("decimal(28,2)").alias("paid"),
                                            amount.isNotNull().cast("long").alias("valued"), one, bucket)}

    def _stored(self, kind: str, entries: dict[str, str], buckets: list[int]) -> DataFrame:
        return self.log.rows(kind, SCHEMAS[kind], entries).where(F.col("bucket").isin(buckets))

    def _withdrawn(self, kind: str, batch_id: str, held: dict[str, str], buckets: list[int]) -> DataFrame:
        """What takes back all stored rows of a batch."""
        rows = self._stored(kind, held, buckets).where(F.col("batch_id") == batch_id)
        return rows.select(*[(-F.col(c)).cast(rows.schema[c].dataType).alias(c) if c in MEASURES else c for c in rows.columns])

    def _changes(self, held: dict[str, str], added: dict[str, str], buckets: list[int], touched: DataFrame) -> DataFrame:
        """What the ``touched`` orders add to each date once the rows of ``added`` join those of ``held``, and, below
        zero, what they added before."""
        def counted(kind: str) -> DataFrame:
            """Stored rows of the orders, with each measure as it counts now and as it counted before."""
            measures = [c for c in SCHEMAS[kind].names if c in MEASURES]
            now, before = (self._stored(kind, entries, buckets).withColumns({f"{c}_before": F.col(c) * share for c in measures})
                           for entries, share in ((added, 0), (held, 1)))
            return now.unionByName(before).withColumn("order_id", packed("order_id")).join(touched, "order_id", "left_semi")

        row = ("batch_id", "order_purchase_timestamp", "order_status")
        copies = counted("orders").groupBy("order_id", *row).agg(F.sum("copies").alias("now"), F.sum("copies_before").alias("before"))
        latest = copies.groupBy("order_id").agg(*[F.max(F.when(F.col(c) != 0, F.struct(*row))).alias(c) for c in ("now", "before")])
        paid = counted("payments").groupBy("order_id").agg(*[F.sum(f"{c}{when}").alias(f"{c}{when}") for c in MEASURES for when in ("", "_before")])
        both = F.array(*[F.struct(F.col(last).alias("last"), *[F.col(f"{c}{when}").alias(c) for c in MEASURES], F.lit(sign).alias("sign"))
                         for last, when, sign in (("now", "", 1), ("before", "_before", -1))])
        states = latest.join(paid, "order_id").select(F.inline(both)).where("copies > 0").select("last.*", *MEASURES, "sign")
        return marts.delivered(states).select(
            to_date("order_purchase_timestamp").alias("order_date"), (F.col("paid") * F.col("sign")).cast(REVENUE).alias("revenue"),
            F.col("sign").cast("long").alias("orders"), F.when(F.col("valued") > 0, F.col("sign")).otherwise(0).cast("long").alias("valued"))

    def apply_batch(self, batch_id: str, raw_orders: DataFrame, raw_payments: DataFrame) -> None:
        """Store one batch of raw rows (tokens are turned into NULL) and merge what it changes
        into the mart. Re-applying the same batch leaves the mart unchanged."""
        held = self.warehouse.current("batches")
        number, buckets = int(held.get("_applied", -1)) + 1, int(held.get("_buckets", self.buckets))
        lists = self.log.rows("applied", APPLIED, held).where(F.col("batch_id") == batch_id)
        before = [row[0] for row in lists.select(F.explode("buckets")).distinct().collect()]  # as many as buckets at most

        added, changes = {}, []
        for kind, rows in self._staged(batch_id, buckets, raw_orders, raw_payments).items():
            if before:  # rows that the batch held already cancel out
                rows = net(rows.unionByName(self._withdrawn(kind, batch_id, held, before)))
            added[f"{kind}.0.{number:012d}"] = self.log.write(kind, rows)
            changes.append(self.log.rows(kind, SCHEMAS[kind], added).select("order_id", "bucket"))
        entries = {**held, **added}
        touched = reduce(DataFrame.union, changes)
        read = sorted(row[0] for row in touched.select("bucket").distinct().collect())  # likewise
        touched = touched.select(packed("order_id").alias("order_id")).distinct()

        parts = [self._changes(held, added, read, touched), self.log.rows(TOTALS, TOTALS_SCHEMA, held)]
        # A date without paid orders is absent; one whose amounts are all NULL has NULL revenue.
        totals = reduce(DataFrame.union, parts).groupBy("order_date").agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"), F.sum("orders").alias("orders"),
            F.sum("valued").alias("valued")).where("orders > 0")
        entries[TOTALS] = self.log.write(TOTALS, totals)
        mart = self.log.rows(TOTALS, TOTALS_SCHEMA, entries).select(
            "order_date", F.when(F.col("valued") > 0, F.col("revenue")).cast("decimal(20,2)").alias("daily_revenue"))
        self.warehouse.init_tables([MART_DAILY_REVENUE], own=True)
        written = self.warehouse.write(mart.orderBy(F.col("order_date").asc_nulls_last()), MART_DAILY_REVENUE)

        for kind, schema in SCHEMAS.items():
            entries = self.log.merged(entries, kind, number, schema, net)
        lists = self.spark.createDataFrame([(batch_id, read)], APPLIED)
        entries = self.log.with_rows(entries, "applied", number, lists, lambda rows: rows.repartitionByRange("batch_id").sortWithinPartitions("batch_id"))
        entries.update(_applied=str(number), _buckets=str(buckets))
        self.warehouse.commit({MART_DAILY_REVENUE: written.path}, others={"batches": {**dict.fromkeys(held), **entries}})
