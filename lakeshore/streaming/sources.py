"""Streaming sources over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, pattern: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """New Parquet files matching ``pattern`` as a stream, oldest first.

    With ``files_per_trigger`` each micro-batch takes that many new files, so a
    landing folder holding one file per load batch yields one micro-batch per
    load batch, in arrival order.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)
