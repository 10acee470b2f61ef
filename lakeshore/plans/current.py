"""Reports over the current state: one row per order, customer and sale.

Every report here starts from the latest version of each key (see
``lakeshore.operators.latest``) and aggregates with keyed, map-side-combined
aggregates; joins to the customer master are many-to-one on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import normalize
from lakeshore.operators import latest
from lakeshore.plans import models
from lakeshore.sources import raw


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_orders(raw.raw_orders(spark, folder))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_customers(raw.raw_customers(spark, folder))


def current_sales(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_sales(raw.raw_sales(spark, folder))


latest_orders = current_orders
latest_customers = current_customers
latest_sales = current_sales


def customer_orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with its customer's current name, email and region."""
    return models.customer_orders(current_orders(spark, folder), current_customers(spark, folder), stamp=False)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose non-NULL customer_id matches no customer row exactly."""
    # Distinct ids, combined map-side, so a repeated id never crowds one task of the anti-join.
    known = raw.raw_customers(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    orders = current_orders(spark, folder).where(F.col("customer_id").isNotNull())
    return orders.join(known, "customer_id", "left_anti").select("order_id", "customer_id", "order_date", "amount")


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers whose customer_id equals no order's customer_id."""
    # Distinct ids, combined map-side: the hot customer's order rows shrink to one row
    # before the anti-join, whose right side adaptive execution could not split.
    ordered = raw.raw_orders(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        current_customers(spark, folder)
        .join(ordered, "customer_id", "left_anti")
        .select("customer_id", "customer_name", "region", "created_at")
    )


def region_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer region (trimmed, upper-cased; NULL for unknown): orders, customers, amounts."""
    # Totals per customer first, so the join meets each customer once, however many orders they have.
    per_customer = (
        current_orders(spark, folder)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount"), F.count("amount").alias("_amounts"))
    )
    regions = current_customers(spark, folder).select("customer_id", normalize.region("region").alias("region"))
    return (
        per_customer.join(regions, "customer_id", "left")
        .groupBy("region")
        .agg(
            F.sum("_orders").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("_amount").alias("total_amount"),
            F.try_divide(F.sum("_amount"), F.sum("_amounts")).alias("avg_amount"),
        )
    )


def daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date: current orders, their amount, cancelled orders and completed amount."""
    st = normalize.status("status")
    return current_orders(spark, folder).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(st == "cancelled").alias("cancelled_count"),
        F.sum(F.when(st == "completed", F.col("amount"))).alias("completed_amount"),
    )


def status_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and amounts per normalized status, with each status's share of orders."""
    grouped = (
        current_orders(spark, folder)
        .groupBy(normalize.status("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"))
    )
    # The window holds one row per status.
    total = F.sum("order_count").over(Window.partitionBy())
    return grouped.withColumn("share", F.col("order_count") / total)


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: current orders, first and last order date and the days between."""
    g = (
        current_orders(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return g.withColumn("active_days", F.datediff("last_order_date", "first_order_date").cast("int"))


def _ranked(df: DataFrame, n: int, order: list, out: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their position; ranking runs on the n rows only."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def top_customers_by_amount(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the greatest amount of current orders that are not cancelled."""
    orders = current_orders(spark, folder).where(
        F.col("customer_id").isNotNull() & ~normalize.status("status").eqNullSafe(F.lit("cancelled"))
    )
    totals = (
        orders.groupBy("customer_id")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("order_count"))
        .where(F.col("total_amount").isNotNull())
    )
    ranked = _ranked(totals, n, [F.col("total_amount").desc(), F.col("customer_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "customer_id", "total_amount", "order_count")


def customer_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: current orders by normalized status and the cancellation rate."""
    st = normalize.status("status")
    g = (
        current_orders(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(st == "completed").alias("completed"),
            F.count_if(st == "pending").alias("pending"),
            F.count_if(st == "cancelled").alias("cancelled"),
            F.count(F.lit(1)).alias("_all"),
        )
    )
    return g.select(
        "customer_id", "completed", "pending", "cancelled",
        (F.col("_all") - F.col("completed") - F.col("pending") - F.col("cancelled")).alias("other"),
        (F.col("cancelled") / F.col("_all")).alias("cancel_rate"),
    )


def monthly_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales month and normalized region: lines, units, revenue and distinct customers."""
    return (
        current_sales(spark, folder)
        .groupBy(F.trunc("sale_date", "month").alias("month"), normalize.region("region").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def top_products_by_revenue(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the greatest revenue over current sales, returns included."""
    g = (
        current_sales(spark, folder)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("revenue").isNotNull())
    )
    ranked = _ranked(g, n, [F.col("revenue").desc(), F.col("product_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "product_id", "revenue", "units", "lines")


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with a return (negative quantity): returned units, refund and return rate."""
    q = F.col("quantity")
    ret = q < 0
    g = (
        current_sales(spark, folder)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(ret).alias("return_lines"),
            F.coalesce(F.sum(F.when(ret, -q)), F.lit(0)).cast("long").alias("returned_units"),
            (-F.sum(F.when(ret, F.col("total_amount")))).alias("refunded"),
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_units"),
        )
        .where(F.col("return_lines") > 0)
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return g.withColumn("return_rate", rate)


def customer_sales_and_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer in either system: current orders and current sales side by side.

    Both sides are aggregated per customer before the full outer join, so the join
    shuffles one row per customer and side.
    """
    o = (
        current_orders(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("order_amount"))
    )
    s = (
        current_sales(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sales_lines"), F.sum("total_amount").alias("sales_amount"))
    )
    j = o.join(s, "customer_id", "full_outer")
    return j.select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        "order_amount",
        F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"),
        "sales_amount",
    )


def sales_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose total_amount is more than half a cent from quantity * unit_price."""
    s = raw.raw_sales(spark, folder)
    product = F.col("quantity") * F.col("unit_price")
    expected = F.round(product, 2)
    return (
        s.where(
            F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull()
            & (F.abs(F.col("total_amount") - product) > F.lit(0.005))
        )
        .select("sale_id", "quantity", "unit_price", "total_amount", expected.alias("expected_amount"))
        .withColumn("difference", F.col("total_amount") - F.col("expected_amount"))
    )


def sales_region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose normalized region differs from the customer's latest normalized region."""
    cust = current_customers(spark, folder).select(
        F.col("customer_id").alias("_cid"), normalize.region("region").alias("customer_region")
    ).where(F.col("customer_region").isNotNull())
    sales = raw.raw_sales(spark, folder).select(
        "sale_id", "customer_id", normalize.region("region").alias("sale_region")
    ).where(F.col("sale_region").isNotNull() & F.col("customer_id").isNotNull())
    j = sales.join(cust, sales["customer_id"] == cust["_cid"], "inner")
    return j.where(F.col("sale_region") != F.col("customer_region")).select(
        "sale_id", "customer_id", "sale_region", "customer_region"
    )
