"""Data-quality reports over the raw tables: profiles, schema conformance, repeats, freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.functions.timestamps import instant
from lakeshore.sources import raw

RAW_TABLES = ["raw_orders", "raw_customers", "raw_sales", "order_updates"]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column, in one aggregate.

    Exact distinct counts make Spark expand each row once per column before the
    shuffle; with ``exact=False`` each column keeps a HyperLogLog++ sketch
    (relative error ``rsd``) instead, which stays one row per task.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        distinct = F.countDistinct(F.col(c)) if exact else F.approx_count_distinct(F.col(c), rsd)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), distinct.alias(f"_d{i}")]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    out = wide.select(F.inline(F.array(*cells)))
    share = F.when(F.col("rows") > 0, F.col("null_count") / F.col("rows"))
    return out.withColumn("null_share", share)


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw order, customer, sales and update tables."""
    return _union([column_profile(raw.read_table(spark, folder, t), t) for t in RAW_TABLES])


CONFORMANCE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["table_name", "column_name", "declared_type", "found_type", "status"]]
)


def conformance(declared: T.StructType, found: T.StructType, table_name: str) -> list[tuple]:
    """Rows comparing declared and found columns; names compare case-insensitively."""
    got = {f.name.lower(): f for f in found.fields}
    want = {f.name.lower(): f for f in declared.fields}
    rows = []
    for f in declared.fields:
        g = got.get(f.name.lower())
        if g is None:
            rows.append((table_name, f.name, f.dataType.simpleString(), None, "missing"))
        else:
            status = "ok" if g.dataType == f.dataType else "mismatch"
            rows.append((table_name, f.name, f.dataType.simpleString(), g.dataType.simpleString(), status))
    for g in found.fields:
        if g.name.lower() not in want:
            rows.append((table_name, g.name, None, g.dataType.simpleString(), "extra"))
    return rows


def schema_conformance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and mistyped columns of each raw table against its declared schema."""
    rows = []
    for t in RAW_TABLES:
        found = raw.read_table(spark, folder, t, declared=False).schema
        rows += conformance(schemas.DECLARED[t], found, t)
    return spark.createDataFrame(rows, CONFORMANCE_SCHEMA)


def repeats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL): how many and how often."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stats = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
        F.coalesce(F.max("_copies"), F.lit(0)).cast("long").alias("max_copies"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups",
        "max_copies",
    )


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct rows, repeated rows and groups, and the most copies of one row."""
    return _union([repeats(raw.read_table(spark, folder, t), t) for t in RAW_TABLES])


FRESHNESS_NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
STAMP_COLUMNS = {"raw_orders": "updated_at", "raw_customers": "updated_at", "raw_sales": "updated_at", "order_updates": "loaded_at"}


def freshness(df: DataFrame, table_name: str, stamp: str, now: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    s = F.col(stamp)
    now_c = instant(now)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(s).alias("newest"),
        F.min(s).alias("oldest"),
        F.count_if(s > now_c).alias("future_rows"),
    )
    age = (F.unix_micros(now_c) - F.unix_micros("newest")) / F.lit(3_600_000_000.0)
    stale = F.col("newest").isNull() | (F.col("newest") < instant(now - max_age))
    return stats.select(
        F.lit(table_name).alias("table_name"), "rows", "newest", "oldest", "future_rows",
        age.alias("age_hours"), stale.alias("stale"),
    )


def raw_table_freshness(
    spark: SparkSession, folder: str, now: dt.datetime = FRESHNESS_NOW, max_age: dt.timedelta = dt.timedelta(hours=48)
) -> DataFrame:
    """Per raw table: newest and oldest change stamp, future stamps, age at ``now`` and staleness."""
    return _union([freshness(raw.read_table(spark, folder, t), t, STAMP_COLUMNS[t], now, max_age) for t in RAW_TABLES])
