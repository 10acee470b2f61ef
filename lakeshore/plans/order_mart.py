"""Keep the per-customer orders mart current as update batches are merged.

The mart is a table in key buckets of its own. A refresh asks the orders table which orders changed since the
last one, computes only the customers of these orders again, and rewrites only their buckets. All other
rows stay as stored, stamps included.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.operators import checks
from lakeshore.plans.incremental import IncrementalOrders, load_incremental
from lakeshore.plans.models import order_totals
from lakeshore.sources.buckets import BucketedTable

MART = schemas.with_columns(
    T.StructType(),
    customer_id=T.StringType(),
    order_count=T.LongType(),
    total_amount=T.DoubleType(),
    avg_amount=T.DoubleType(),
    max_order_seq=T.IntegerType(),
    last_batch_id=T.LongType(),
    dbt_updated_at=T.TimestampType(),
    etl_at=T.TimestampType(),
)

#: The mart's rows without their stamps, from the raw tables.
TOTALS_SQL = """
WITH sources AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, order_id, customer_id, order_date, status, amount, currency, updated_at FROM raw_orders
  UNION ALL SELECT batch_id, order_id, customer_id, order_date, status, amount, currency, updated_at FROM order_updates),
chain AS (
  SELECT * FROM sources WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, batch_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
    amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1),
steps AS (
  SELECT *, lag(customer_id) OVER w AS replaced, row_number() OVER w AS step, lead(order_id) OVER w IS NULL AS is_current
  FROM chain WINDOW w AS (PARTITION BY order_id ORDER BY batch_id NULLS FIRST)),
touched AS (
  SELECT customer_id, batch_id FROM steps WHERE batch_id IS NOT NULL
  UNION ALL SELECT replaced, batch_id FROM steps WHERE batch_id IS NOT NULL AND step > 1),
latest AS (SELECT customer_id, max(batch_id) AS last_batch_id FROM touched GROUP BY customer_id),
totals AS (
  SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount, CAST(count(*) AS INT) AS max_order_seq
  FROM steps WHERE is_current GROUP BY customer_id)
SELECT t.*, l.last_batch_id FROM totals t LEFT JOIN latest l ON t.customer_id IS NOT DISTINCT FROM l.customer_id
"""


def touched_customers(orders: IncrementalOrders, after: int) -> DataFrame:
    """(customer, batch): who had an order before or after a change merged later than commit `after`, and the last such batch."""
    changed = orders.changes_after(after).select("order_id", "batch_id").distinct().withColumn("fresh", F.lit(True))
    known = orders.history().join(changed.select("order_id").distinct(), "order_id", "left_semi")
    steps = Window.partitionBy("order_id").orderBy(F.col("batch_id").asc_nulls_first())
    customers = F.when(F.row_number().over(steps) > 1, F.array("customer_id", F.lag("customer_id").over(steps))).otherwise(F.array("customer_id"))
    both = known.select("order_id", "batch_id", customers.alias("customers")).join(changed, ["order_id", "batch_id"])
    return both.select(F.explode("customers").alias("customer"), "batch_id").groupBy("customer").agg(F.max("batch_id").alias("batch"))


class OrderMart:
    """The stored mart; its log names the commit of the orders table that it reflects."""

    def __init__(self, spark: SparkSession, base: str):
        self.store = BucketedTable(spark, base, "customer_id", MART)

    def table(self) -> DataFrame:
        return self.store.rows()

    def refresh(self, orders: IncrementalOrders) -> bool:
        """Bring the mart up to date; returns whether anything had to be done.

        It is computed whole when it is new, or when a batch was withdrawn since.
        """
        done = self.store.log().agg(F.max(F.array_max("ids"))).first()[0]
        if done == orders.store.seq:
            return False
        whole = done is None or not orders.store.log().where((F.col("kind") == "withdraw") & (F.col("seq") > done)).isEmpty()
        started = dt.datetime.now(dt.timezone.utc)
        touched = touched_customers(orders, -1 if whole else done).checkpoint()
        mine = F.col("customer_id").eqNullSafe(F.col("customer"))
        rows, buckets, kept = orders.table(), None, None
        if whole:
            self.store.size_for(rows.select("customer_id").distinct().count())
        else:
            rows = rows.join(touched, mine, "left_semi")
            buckets = self.store.touched(touched.select(F.col("customer").alias("customer_id")))
            kept = self.store.rows(buckets).join(touched, mine, "left_anti")
        fresh = order_totals(rows, at=started).join(touched, mine, "left").withColumnRenamed("batch", "last_batch_id").select(*MART.fieldNames())
        version = self.store.write(self.store.by_bucket(kept.unionByName(fresh) if kept else fresh), buckets)
        report = checks.run_checks(self.store.written(version), "orders", [checks.unique("customer_id")]).select("check_name", "failures").collect()
        self.store.commit(version, uuid.uuid4().hex, "refresh", [orders.store.seq], [tuple(r) for r in report])
        return True


def orders_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The orders mart after every update batch, kept up beside the incremental orders table."""
    orders = load_incremental(spark, folder)
    mart = OrderMart(spark, f"{orders.base}/orders_mart")
    mart.refresh(orders)
    return mart.table()
