"""Dated versions of account addresses, merged from deliveries of changes in any order.

Both the changes and the versions made of them are stored in buckets by account. A delivery is
merged by rewriting the buckets of its accounts; within them only those accounts are
computed again. Changes are kept because a late one can split a version in two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import ordered_sequence
from .warehouse import Warehouse

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
_ADDRESS_FIELDS = [T.StructField(ADDRESS[0], T.IntegerType()), T.StructField(ADDRESS[1], T.StringType()),
                   T.StructField(ADDRESS[2], T.StringType())]
CHANGES = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
                        T.StructField("change_id", T.LongType()), T.StructField("closed", T.BooleanType()), *_ADDRESS_FIELDS])
VERSIONS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
                         T.StructField("valid_to", T.TimestampNTZType()), *_ADDRESS_FIELDS])
LAYER = "account_history"


def effective_changes(changes: DataFrame) -> DataFrame:
    """One change for each account and time: that with the highest change_id."""
    rest = F.struct("change_id", F.coalesce("closed", F.lit(False)).alias("closed"), *ADDRESS)
    return changes.groupBy("customer_id", "changed_at").agg(F.max_by(rest, "change_id").alias("c")).select("customer_id", "changed_at", "c.*")


def versions_of(changes: DataFrame) -> DataFrame:
    """The versions that ``effective_changes`` describe, one row each."""
    month = F.year("changed_at") * 12 + F.month("changed_at")
    # NULL while an account is closed, as before its first change.
    state = F.when(~F.col("closed"), F.struct(*ADDRESS))
    moved = ordered_sequence(changes.select("customer_id", "changed_at", state.alias("state")), "customer_id", [F.col("changed_at")],
                             [("_month", month)], seq=None, lags={"before": "state"}).where(~F.col("state").eqNullSafe(F.col("before")))
    ended = ordered_sequence(moved.drop("before"), "customer_id", [F.col("changed_at").desc()], [("_month", -month)], seq=None,
                             lags={"valid_to": "changed_at"})
    return ended.where("state IS NOT NULL").select("customer_id", F.col("changed_at").alias("valid_from"), "valid_to", "state.*")


class AccountHistory:
    """The stored history of one warehouse."""

    def __init__(self, warehouse: Warehouse, buckets: int = 64):
        """``buckets`` can't change once something is stored."""
        self.warehouse, self.buckets = warehouse, buckets

    def _read(self, kind: str, schema: T.StructType, entries: dict[str, str], buckets: list[int] | None = None) -> DataFrame:
        spark = self.warehouse.spark
        names = [f"{kind}.{b}" for b in (range(self.buckets) if buckets is None else buckets)]
        paths = [entries[name] for name in names if name in entries]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _write(self, kind: str, rows: DataFrame, buckets: list[int]) -> dict[str, str]:
        folder = self.warehouse.new_folder(LAYER, kind)
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        return {f"{kind}.{b}": f"{folder}/bucket={b}" for b in buckets}

    def _bucket(self):
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def load(self, changes: DataFrame) -> None:
        """Start the history anew from ``changes``."""
        self._merge(changes, {})

    def merge(self, changes: DataFrame) -> None:
        """Merge one or more deliveries. The order of deliveries makes no difference to the versions,
        and merging one again changes nothing."""
        self._merge(changes, self.warehouse.current(LAYER))

    def _merge(self, changes: DataFrame, entries: dict[str, str]) -> None:
        new = effective_changes(changes).persist()
        try:
            buckets = sorted(r["b"] for r in new.select(self._bucket().alias("b")).distinct().collect())  # self.buckets at most
            accounts = new.select("customer_id").distinct()
            stored = self._read("changes", CHANGES, entries, buckets)
            written = self._write("changes", effective_changes(stored.unionByName(new)), buckets)
            merged = self._read("changes", CHANGES, written, buckets).join(accounts, "customer_id", "left_semi")
            others = self._read("versions", VERSIONS, entries, buckets).join(accounts, "customer_id", "left_anti")
            written |= self._write("versions", others.unionByName(versions_of(merged)), buckets)
            self.warehouse.replace_entries({LAYER: {**entries, **written}})
        finally:
            new.unpersist()

    def versions(self) -> DataFrame:
        """All versions: customer_id, valid_from, valid_to (NULL: still valid) and the address."""
        return self._read("versions", VERSIONS, self.warehouse.current(LAYER))

    def at(self, time: dt.datetime) -> DataFrame:
        """The address of every changed account that was open at ``time``."""
        moment = F.lit(time.isoformat()).cast("timestamp_ntz")
        return self.versions().where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
