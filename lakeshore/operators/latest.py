"""Reduce a versioned table to one current row per key.

The current row of a key is the one with the greatest ordering tuple, where NULL
sorts lowest and strings compare by code point. It is computed as a keyed
``max(struct(ordering..., rest...))`` aggregate: Spark combines map-side before
the shuffle, so repeated versions of a key never travel twice, and because every
column takes part in the comparison the chosen row is fully determined (rows tied
on every column are identical copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_latest"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the remaining columns.

    Output columns keep the input's order. With ``drop_null_keys`` rows with a NULL
    key are removed first (a NULL key is not an identity).
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias(_PICK))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns])


# Ordering rules of the three raw tables: the change stamp first, then the other
# columns as tie-breakers, greatest wins.
ORDER_KEY = ["order_id"]
ORDER_ORDER = ["updated_at", "status", "amount", "customer_id", "order_date", "currency"]
CUSTOMER_KEY = ["customer_id"]
CUSTOMER_ORDER = ["updated_at", "customer_name", "email", "region", "created_at"]
SALE_KEY = ["sale_id"]
SALE_ORDER = ["updated_at", "quantity", "total_amount", "unit_price", "product_id", "customer_id", "sale_date", "region"]


def latest_orders(raw_orders: DataFrame) -> DataFrame:
    return latest_by(raw_orders, ORDER_KEY, ORDER_ORDER)


def latest_customers(raw_customers: DataFrame) -> DataFrame:
    return latest_by(raw_customers, CUSTOMER_KEY, CUSTOMER_ORDER)


def latest_sales(raw_sales: DataFrame) -> DataFrame:
    return latest_by(raw_sales, SALE_KEY, SALE_ORDER)
