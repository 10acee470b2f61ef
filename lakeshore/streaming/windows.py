"""Daily order-change counts over the update stream, with a one-day watermark.

Rows fall in UTC calendar-day windows of ``updated_at``. A row is late, and dropped, when its window
ends at or before the greatest event time of all earlier micro-batches minus 24 hours. Spark keeps the
open windows and the watermark in the stream's checkpoint. Each micro-batch writes the windows that it
changed; the report holds the newest state of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REPORT_SCHEMA = "window_start timestamp, window_end timestamp, changes long, amount double"
#: With chained stateful operators allowed, Spark judges lateness by the watermark of one micro-batch earlier.
CHAINED = "spark.sql.streaming.statefulOperator.allowMultiple"
#: Parts of the state. It has one row a day, and every micro-batch runs a task for each part, whatever it changes.
STATE_PARTS = 4


def daily_changes(updates: DataFrame) -> DataFrame:
    timed = updates.where(F.col("updated_at").isNotNull()).withWatermark("updated_at", "24 hours")
    counted = timed.groupBy(F.window("updated_at", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("changes"), F.sum("amount").alias("amount"))
    return counted.select(F.col("day.start").alias("window_start"), F.col("day.end").alias("window_end"), "changes", "amount")


def start_daily_changes(spark: SparkSession, updates: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting; changed windows go to ``base``, one folder per micro-batch."""

    def write(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{base}/epoch={epoch}")

    writer = daily_changes(updates).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = {CHAINED: "false", "spark.sql.shuffle.partitions": str(STATE_PARTS)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def report(spark: SparkSession, base: str) -> DataFrame:
    """Every window with a counted row."""
    changed = spark.read.schema(REPORT_SCHEMA + ", epoch long").parquet(base)
    newest = changed.groupBy("window_start").agg(F.max_by(F.struct("window_end", "changes", "amount"), "epoch").alias("w"))
    return newest.select("window_start", "w.window_end", "w.changes", "w.amount")


def daily_change_report(spark: SparkSession, updates: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything available, then return the report."""
    start_daily_changes(spark, updates, base, checkpoint).awaitTermination()
    return report(spark, base)
