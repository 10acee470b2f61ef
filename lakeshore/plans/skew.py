"""Key skew and approximate summaries: shares per key, heavy hitters, sketches, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import normalize
from lakeshore.operators.heavy_hitters import heavy_hitters
from lakeshore.operators.latest import latest_orders
from lakeshore.operators.sequence import sequence_rows
from lakeshore.sources import raw


def key_skew(df: DataFrame, key: str, threshold: float = 0.05) -> DataFrame:
    """Rows and share of rows per key (NULL one key), hot flag, and rank by rows.

    The per-key counts are combined map-side; the table total is a one-row
    aggregate broadcast to every task; the rank is a distributed numbering, so
    neither step gathers all keys into one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    shared = counts.crossJoin(F.broadcast(total))
    share = F.col("rows") / F.col("_total")
    flagged = shared.select(key, "rows", share.alias("share"), (share > F.lit(threshold)).alias("is_hot"))
    return sequence_rows(flagged, [], [("rows", "desc"), key], out="rank")


def key_skew_profile(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Rows and share per customer key of the raw orders, keys above ``threshold`` flagged."""
    return key_skew(raw.raw_orders(spark, folder), "customer_id", threshold)


def approx_hot_customers(spark: SparkSession, folder: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Heavy-hitter customer keys of the raw orders with approximate row counts, in one pass."""
    return heavy_hitters(raw.raw_orders(spark, folder), "customer_id", support, error)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per sales month: HyperLogLog++ estimate of distinct customers, and the exact line count."""
    return (
        raw.raw_sales(spark, folder)
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("lines"))
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of current order amounts per normalized status."""
    orders = latest_orders(raw.raw_orders(spark, folder))
    g = orders.groupBy(normalize.status("status").alias("status")).agg(
        F.count("amount").alias("orders"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.where(F.col("orders") > 0).select(
        "status", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def hot_customer_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date (NULL one date): raw order rows, the customer key with most of them, and its share.

    Rows are counted per (date, customer), then reduced per date, both with a
    map-side combine, so no task holds all customers of a date. Ties go to the smallest customer key, NULL first.
    """
    counts = raw.raw_orders(spark, folder).groupBy("order_date", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("less"), "customer_id")).alias("_top")
    return counts.groupBy("order_date").agg(F.sum("n").alias("rows"), top).select(
        "order_date", "rows", F.col("_top.customer_id").alias("top_customer_id"), (-F.col("_top.less")).alias("top_rows"),
        (-F.col("_top.less") / F.col("rows")).alias("top_share"),
    )
