"""Questions over the appended order history: raw order rows plus every update row.

The history is hash-partitioned once on ``order_id``; the per-version reduction,
the per-order aggregates and the per-order window all reuse that partitioning, so
each job shuffles the history exactly once. ``order_id`` has a handful of rows per
value, so this partitioning cannot skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions import normalize
from lakeshore.functions.timestamps import instant
from lakeshore.operators.latest import ORDER_KEY, ORDER_ORDER, latest_by
from lakeshore.sources import raw, storage


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """All raw_orders rows and all order_updates rows, as the seven order columns."""
    cols = schemas.ORDER_COLUMNS
    return raw.raw_orders(spark, folder).select(*cols).unionByName(raw.order_updates(spark, folder).select(*cols))


def order_versions(history: DataFrame) -> DataFrame:
    """One version per (order_id, updated_at): the greatest by status, amount, customer_id, order_date, currency."""
    keyed = history.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()).repartition("order_id")
    return latest_by(keyed, ["order_id", "updated_at"], [c for c in ORDER_ORDER if c != "updated_at"])


def order_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with at least two versions: their first and last status and amount."""
    v = order_versions(order_history(spark, folder))
    g = v.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("updated_at", "status", "amount")).alias("_first"),
        F.max(F.struct("updated_at", "status", "amount")).alias("_last"),
    )
    return g.where(F.col("versions") >= 2).select(
        "order_id", "versions",
        F.col("_first.updated_at").alias("first_updated_at"), F.col("_last.updated_at").alias("last_updated_at"),
        F.col("_first.status").alias("first_status"), F.col("_last.status").alias("last_status"),
        F.col("_first.amount").alias("first_amount"), F.col("_last.amount").alias("last_amount"),
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive-version status pairs (normalized; NULL is a value), with distinct orders."""
    v = order_versions(order_history(spark, folder)).select(
        "order_id", "updated_at", normalize.status("status").alias("st")
    )
    w = Window.partitionBy("order_id").orderBy("updated_at")
    pairs = v.select(
        "order_id",
        F.lag("st").over(w).alias("from_status"),
        F.col("st").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )


ORDERS_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def as_of(history: DataFrame, keys: list[str], stamp_col: str, order: list[str], at: dt.datetime | str) -> DataFrame:
    """Per key, the newest history row stamped at or before ``at`` (the filter reaches the scan)."""
    past = history.where(F.col(stamp_col).isNotNull() & (F.col(stamp_col) <= instant(at)))
    return latest_by(past, keys, order)


def orders_as_of(spark: SparkSession, folder: str, at: dt.datetime | str = ORDERS_AS_OF) -> DataFrame:
    """Each order as it stood at ``at``, from the appended order history."""
    return as_of(order_history(spark, folder), ORDER_KEY, "updated_at", ORDER_ORDER, at)


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append ``batch`` to the Parquet table at ``path``; new columns are added to its schema.

    Files already in the table keep their narrower schema; readers that merge
    schemas read NULL for the added columns in those files.
    """
    batch.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df


EVOLVED_COLUMNS = schemas.ORDER_COLUMNS + ["batch_id", "loaded_at"]


def append_evolving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw orders as the history table, append the update batches with their two extra columns."""
    root = storage.lakehouse_root(spark)
    path = f"{root}/history/orders_history/{storage.new_version()}"
    append_evolving(spark, path, raw.raw_orders(spark, folder).select(*schemas.ORDER_COLUMNS))
    append_evolving(spark, path, raw.order_updates(spark, folder).select(*EVOLVED_COLUMNS))
    storage.register(spark, "history.orders_history", path, root)
    return read_evolving(spark, path, EVOLVED_COLUMNS)


def late_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows older than the order's newest version already in the raw orders."""
    current = (
        raw.raw_orders(spark, folder)
        .where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("order_id")
        .agg(F.max("updated_at").alias("current_updated_at"))
    )
    upd = raw.order_updates(spark, folder).where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    j = upd.join(current, "order_id", "inner").where(F.col("updated_at") < F.col("current_updated_at"))
    lag = F.floor((F.unix_micros("current_updated_at") - F.unix_micros("updated_at")) / F.lit(1_000_000)).cast("long")
    return j.select("batch_id", "loaded_at", "order_id", "updated_at", "current_updated_at", lag.alias("lag_seconds"))
