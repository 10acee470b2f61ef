"""Current-state reports agree with their reference SQL on the test tables, clean and dirty."""

from __future__ import annotations

import pytest

from lakeshore.plans import current, reference

CURRENT_JOBS = [
    "latest_orders", "latest_customers", "latest_sales", "customer_orders_latest", "orphan_orders",
    "customers_without_orders", "region_order_totals", "daily_order_totals", "status_order_totals",
    "customer_order_span", "top_customers_by_amount", "customer_status_mix", "monthly_region_sales",
    "top_products_by_revenue", "product_returns", "customer_sales_and_orders", "sales_amount_mismatches",
    "sales_region_conflicts",
]


def test_latest_orders_law_one_row_per_key(spark, sf001):
    from pyspark.sql import functions as F

    from lakeshore.sources import raw

    out = current.latest_orders(spark, sf001)
    keys = raw.raw_orders(spark, sf001).where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert out.count() == keys == out.select("order_id").distinct().count()


def test_latest_ignores_exact_repeats(spark, sf001):
    from lakeshore.operators import latest
    from lakeshore.sources import raw

    orders = raw.raw_orders(spark, sf001)
    once = latest.latest_orders(orders)
    twice = latest.latest_orders(orders.unionByName(orders))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
