"""Merge order update batches into the current-orders table as they arrive.

The stream's progress lives in its checkpoint; each micro-batch is merged by
``IncrementalOrders.merge_rows`` under a run id made of the checkpoint's own id and
the micro-batch's number, so a micro-batch replayed after a failure is recognized
as committed and skipped, while a stream with a new checkpoint is a new one.
Quarantined NULL-key rows go to the table's quarantine folder.

A merge rewrites every bucket that it touches, so a micro-batch should take all update batches that
have arrived: they are merged in one pass, in which a row of a later batch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans.incremental import IncrementalOrders


def _merge_epoch(store: IncrementalOrders, checkpoint: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Spark writes the stream's id to the checkpoint before the first micro-batch.
        stream = store.spark.read.json(f"{checkpoint}/metadata").first()["id"]
        ids = sorted(r["batch_id"] for r in batch.select("batch_id").distinct().collect())
        if ids:
            store.merge_rows(batch, f"{stream}-epoch-{epoch_id}", ids)

    return apply


def start_merge_stream(
    store: IncrementalOrders, updates: DataFrame, checkpoint: str, query_name: str = "orders_upsert", available_now: bool = True
) -> StreamingQuery:
    """Start merging the streaming ``updates`` into ``store``; the table must exist."""
    writer = updates.writeStream.foreachBatch(_merge_epoch(store, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(query_name).start()


def merge_update_stream(
    spark: SparkSession, raw_orders: DataFrame, updates: DataFrame, base: str, checkpoint: str
) -> DataFrame:
    """Create the table from ``raw_orders`` if needed, merge everything the stream holds, return the table."""
    store = IncrementalOrders(spark, base)
    if not store.store.exists:
        store.create(raw_orders)
    start_merge_stream(store, updates, checkpoint).awaitTermination()
    return store.table()


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    return IncrementalOrders(spark, base).quarantine().drop("run_id").where(F.col("order_id").isNull())
