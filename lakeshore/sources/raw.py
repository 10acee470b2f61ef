"""Read the landed raw tables.

A landing folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Tables are read with their declared schema so that a file whose columns cannot be
read as the declared types fails at scan time instead of producing wrong values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one landed table; with ``declared`` the declared schema is enforced."""
    reader = spark.read
    if declared and name in schemas.DECLARED:
        reader = reader.schema(schemas.DECLARED[name])
    return reader.parquet(table_path(folder, name))


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_orders")


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_customers")


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_sales")


def order_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_updates")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "data_files")
