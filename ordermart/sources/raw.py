"""The three delivered source tables, read as the raw layer holds them.

"As loaded" means whole-cell missing-value tokens are NULL in string columns; types
are those of the source (the parquet sources already carry the raw schema).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.tokens import normalize_nulls
from ..schemas import SOURCE_NAMES


@dataclass
class RawTables:
    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def source_path(data_dir: str, table: str) -> str:
    """Path of the delivered file of a raw table (``customers``, ``orders``, ``payments``)."""
    return os.path.join(data_dir, f"{SOURCE_NAMES[table]}.parquet")


def read_source(spark: SparkSession, data_dir: str, table: str, normalized: bool = True) -> DataFrame:
    """One delivered source table; tokens become NULL unless ``normalized`` is false."""
    df = spark.read.parquet(source_path(data_dir, table))
    return normalize_nulls(df) if normalized else df


def read_raw_tables(spark: SparkSession, data_dir: str, normalized: bool = True) -> RawTables:
    return RawTables(
        customers=read_source(spark, data_dir, "customers", normalized),
        orders=read_source(spark, data_dir, "orders", normalized),
        payments=read_source(spark, data_dir, "payments", normalized),
    )
