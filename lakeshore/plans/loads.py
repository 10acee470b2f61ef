"""Loads and extracts: typed raw tables from landed files, and CSV export of the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.plans import build
from lakeshore.sources import raw, storage

# Type changes a landed file may carry that are read as the declared type without loss.
SAFE_CASTS = {
    (T.IntegerType(), T.LongType()),
    (T.IntegerType(), T.DoubleType()),
    (T.LongType(), T.DoubleType()),
    (T.FloatType(), T.DoubleType()),
    (T.TimestampNTZType(), T.TimestampType()),
}


class SchemaRejected(ValueError):
    """A landed file has a column that cannot be read as its declared type."""


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns in declared order, cast without loss; anything else is rejected."""
    found = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        g = found.get(f.name.lower())
        if g is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif g.dataType == f.dataType:
            cols.append(F.col(g.name).alias(f.name))
        elif (g.dataType, f.dataType) in SAFE_CASTS:
            cols.append(F.col(g.name).cast(f.dataType).alias(f.name))
        else:
            raise SchemaRejected(f"{g.name}: {g.dataType.simpleString()} cannot be read as {f.dataType.simpleString()}")
    return df.select(*cols)


def load_raw(spark: SparkSession, df: DataFrame, table: str, path: str, root: str) -> DataFrame:
    """Create ``table`` at ``path`` with ``df``'s schema if missing, append ``df``, return the table."""
    spark.createDataFrame([], df.schema).write.mode("ignore").parquet(path)
    df.write.mode("append").parquet(path)
    return storage.register(spark, table, path, root)


RAW_LOADS = {"raw_orders": schemas.RAW_ORDERS, "raw_customers": schemas.RAW_CUSTOMERS, "raw_sales": schemas.RAW_SALES}


def load_raw_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the landed order, customer and sales files to the typed raw tables under ``target``.

    Each file is read as found, checked against its declared schema, and appended
    unchanged. Without ``target`` a fresh raw area is created, so the tables start
    empty. Returns rows read and the table's rows after the append, per table.
    """
    root = storage.lakehouse_root(spark)
    target = target or f"{root}/raw_loads/{storage.new_version()}"
    rows = []
    for name, declared in RAW_LOADS.items():
        landed = conform(raw.read_table(spark, folder, name, declared=False), declared)
        # Counting the landed Parquet files reads their footers, not their rows.
        read = landed.count()
        table = load_raw(spark, landed, f"raw.{name}", f"{target}/{name}", root)
        rows.append((name, read, table.count()))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_after long")


# CSV options that keep values exact on a round trip: NULL is written as \N, so an
# empty string stays an empty string; quotes are doubled; spaces are kept; times
# keep microseconds and their offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV under ``path``; returns the data rows written.

    A text that starts with a backslash gets another one in front, so that none reads as NULL.
    Meant for stored tables, whose row count Spark takes from file metadata.
    """
    texts = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    rows = df.count()
    df.withColumns(texts).write.options(**CSV_OPTIONS).csv(path)
    return rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what ``write_csv`` wrote."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    texts = {f.name: F.regexp_replace(f.name, r"^\\", "") for f in schema if f.dataType == T.StringType()}
    return rows.withColumns(texts)


def export_csv(tables: dict[str, DataFrame], out_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Write each table to ``<out_dir>/<name>_<yyyyMMdd_HHmmss>.csv`` with one shared stamp."""
    at = at or dt.datetime.now(dt.timezone.utc)
    stamp = at.strftime("%Y%m%d_%H%M%S")
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        file_name = f"{name}_{stamp}.csv"
        rows.append((name, file_name, write_csv(df, f"{out_dir.rstrip('/')}/{file_name}"), stamp))
    return spark.createDataFrame(rows, "table_name string, file_name string, rows long, stamp string")


def marts_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build both order marts and export them as CSV files named with one run stamp."""
    root = storage.lakehouse_root(spark)
    at = build.run_stamp()
    run_id = storage.new_version()
    built = {name: build.build_model(spark, folder, name, root, at, run_id).table for name in build.BUILD_ORDER if name != "stg_sales"}
    orders, customer_orders = built["orders"], built["customer_orders"]
    out_dir = out_dir or f"{root}/exports/{storage.new_version()}"
    return export_csv({"orders": orders, "customer_orders": customer_orders}, out_dir, at)
