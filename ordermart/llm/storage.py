"""Durable intermediate tables and the shared way of reading a document table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import shared_dir

BATCH_BYTES = 8 << 20


def new_folder(spark: SparkSession) -> str:
    """A fresh path in the folder that the driver and every executor share."""
    return f"{shared_dir(spark)}/{uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again: later steps start from the files,
    so a lost executor costs a read, not a recomputation."""
    path = new_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of 8 MB at most. With the default of 64 MB a batch lies
    in memory several times on either side, which adds up over the cores of an executor."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting)) > BATCH_BYTES:
        spark.conf.set(setting, f"{BATCH_BYTES}b")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until it clashes with no column of ``df``."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
