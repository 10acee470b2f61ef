"""Per-row order views: sequence numbers and business-zone wall-clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.timestamps import BUSINESS_ZONE, local_time
from lakeshore.operators.sequence import sequence_rows
from lakeshore.sources import raw


def order_sequence(spark: SparkSession, folder: str, method: str = "ranged") -> DataFrame:
    """Number each customer's order rows from 1 by order_date, amount, order_id (NULLs first)."""
    rows = raw.raw_orders(spark, folder).select("order_id", "customer_id", "order_date", "amount")
    return sequence_rows(rows, ["customer_id"], ["order_date", "amount", "order_id"], out="order_seq", method=method)


def order_local_times(spark: SparkSession, folder: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Each order's update instant with its wall-clock time and date in the business zone."""
    t = local_time("updated_at", zone)
    return raw.raw_orders(spark, folder).select(
        "order_id", "updated_at", t.alias("local_time"), F.to_date(t).alias("local_date")
    )


def order_totals_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """The orders mart's per-customer totals with max_order_seq taken from an actual numbering.

    Numbers each customer's raw order rows by order_date then amount with the
    ranged numbering, so the hot customer's rows are sorted by many tasks, and
    takes the greatest number. Equal to the counted form; kept to compare plans.
    """
    from lakeshore.plans.models import order_totals

    return order_totals(raw.raw_orders(spark, folder), with_window=True, stamps=False)
