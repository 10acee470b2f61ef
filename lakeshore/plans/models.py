"""The five models of the pipeline, as functions from DataFrames to a DataFrame.

stg_raw_orders, stg_raw_customers and stg_sales stage the raw tables; the orders
mart aggregates per customer and the customer_orders mart joins each order to its
customer. None of them filters or de-duplicates: the checks report what is dirty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions.timestamps import audit_stamp, to_millis
from lakeshore.operators.sequence import sequence_rows


def stage_raw_orders(raw_orders: DataFrame, at: str | dt.datetime | None = None) -> DataFrame:
    """Raw orders one to one, then ``etl_at``."""
    return raw_orders.select(*schemas.ORDER_COLUMNS, audit_stamp(at).alias("etl_at"))


def stage_customers(raw_customers: DataFrame, at: str | dt.datetime | None = None) -> DataFrame:
    """The six customer columns unchanged, then ``etl_at``."""
    return raw_customers.select(*schemas.CUSTOMER_COLUMNS, audit_stamp(at).alias("etl_at"))


def stage_sales(raw_sales: DataFrame, mode: str = "round") -> DataFrame:
    """The nine sales columns, ``updated_at`` reduced to milliseconds; no ``etl_at``."""
    cols = [to_millis("updated_at", mode).alias("updated_at") if c == "updated_at" else F.col(c) for c in schemas.SALES_COLUMNS]
    return raw_sales.select(*cols)


def order_totals(orders: DataFrame, at: str | dt.datetime | None = None, with_window: bool = False, stamps: bool = True) -> DataFrame:
    """Per customer_id as written (NULL is one group): count, sum, mean, highest sequence number.

    ``max_order_seq`` is the highest position when a customer's orders are numbered
    by order_date then amount, which is always the row count; by default it is
    computed as the count, so the hot customer is combined map-side. With
    ``with_window`` the numbering is computed (skew-proof ranged form).
    """
    if with_window:
        seqd = sequence_rows(orders.select("customer_id", "order_date", "amount"), ["customer_id"], ["order_date", "amount"], out="order_seq")
        grouped = seqd.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.max("order_seq").alias("max_order_seq"),
        )
    else:
        grouped = orders.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
        ).withColumn("max_order_seq", F.col("order_count").cast("int"))
    cols = ["customer_id", "order_count", "total_amount", "avg_amount", "max_order_seq"]
    if not stamps:
        return grouped.select(*cols)
    stamp = audit_stamp(at)
    return grouped.select(*cols, stamp.alias("dbt_updated_at"), stamp.alias("etl_at"))


def customer_orders(orders: DataFrame, customers: DataFrame, at: str | dt.datetime | None = None, stamp: bool = True) -> DataFrame:
    """Each order with its customer's name, email and region, by a left join on exact customer_id.

    A customer listed twice doubles its orders; an unmatched or NULL customer_id
    keeps the order with NULL customer columns. Spark picks the join strategy from
    the customer side's size; adaptive execution splits a hot customer's partition.
    """
    cust = customers.select(
        F.col("customer_id").alias("_cid"),
        F.col("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("region").alias("customer_region"),
    )
    joined = orders.join(cust, orders["customer_id"] == cust["_cid"], "left")
    cols = [
        "order_id", "customer_id", "customer_name", "customer_email", "customer_region",
        "order_date", "status", "amount", "currency", "updated_at",
    ]
    out = joined.select(*[orders[c] if c in orders.columns else F.col(c) for c in cols])
    return out.withColumn("etl_at", audit_stamp(at)) if stamp else out
