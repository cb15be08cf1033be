"""Streaming readers of delivered files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TableSpec


def read_stream(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` (a folder or a glob) as a stream with the raw schema of ``spec``,
    taken in arrival order. CSV files are read by header, as text, like the batch load."""
    reader = spark.readStream.schema(spec.schema if fmt == "parquet" else _text_schema(spec))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def _text_schema(spec: TableSpec):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c.name, T.StringType(), True) for c in spec.columns])
