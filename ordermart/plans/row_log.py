"""Rows that are added in turn, for state that grows with every delivery or micro-batch.

Rows lie in folders that the commits of a warehouse name. Folders are merged in levels, so their number
grows with the logarithm of the additions. Rows with a column ``bucket`` (a hash of their key) lie in one
subfolder for each bucket, and a filter on it reads those subfolders alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .warehouse import COMPRESSION, Warehouse

#: So many folders of rows that were added in turn are merged into one, and so many of those again.
MERGED = 8


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


class RowLog:
    """Named entries (folders, or short texts) of one layer in the commits of a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name

    def write(self, name: str, df: DataFrame) -> str:
        """``df`` in a new folder, which readers see once an entry names it."""
        folder = self.warehouse.new_folder(self.name, name)
        if "bucket" in df.columns:  # a large bucket is still written by several tasks
            df.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder, compression=COMPRESSION)
        else:
            df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        return folder

    def with_rows(self, entries: Mapping[str, str], name: str, number: int, df: DataFrame,
                  compact: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, str]:
        """``entries`` with the rows of ``df``, the addition of that ``number``, added to those that
        ``rows`` reads under ``name``."""
        return self.merged({**entries, f"{name}.0.{number:012d}": self.write(name, df)}, name, number, df.schema, compact)

    def merged(self, entries: Mapping[str, str], name: str, number: int, schema: T.StructType,
               compact: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, str]:
        """``entries`` with full levels of folders merged. ``compact`` may replace the rows of merged
        folders by fewer ones that mean the same."""
        out, level = dict(entries), 0
        while len(full := sorted(key for key in out if key.startswith(f"{name}.{level}."))) >= MERGED:
            rows = compact(self.rows(name, schema, {key: out.pop(key) for key in full}))
            level += 1
            out[f"{name}.{level}.{number:012d}"] = self.write(name, rows)
        return out

    def rows(self, name: str, schema: T.StructType, entries: Mapping[str, str] | None = None) -> DataFrame:
        """All rows added under ``name``, or the one folder of that name."""
        entries = self.warehouse.current(self.name) if entries is None else entries
        paths = [path for key, path in sorted(entries.items()) if key == name or key.startswith(f"{name}.")]
        spark = self.warehouse.spark
        if not paths:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema)
        if "bucket" in schema.names:  # the folders above the buckets need a common root
            reader = reader.option("basePath", paths[0].rsplit("/", 1)[0])
        return reader.parquet(*paths).select(*schema.names)
