"""Keep the per-stage-attempt skew report current while event-log lines stream in.

Lines are parsed and aggregated by a streaming aggregation whose state lives in
the checkpoint, so a restart neither loses nor double-counts lines. Each
micro-batch writes the complete report to a new folder and then appends its
epoch to a commit log; readers take the newest committed epoch (a replayed
epoch writes a folder of its own and commits the same report again).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans.eventlog import parse_events, stage_skew

COMMITS = "epoch long, path string"


def _publish(base: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{base}/report/epoch-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(path)
        spark.createDataFrame([(epoch_id, path)], COMMITS).write.mode("append").parquet(f"{base}/commits")

    return write


def start_stage_skew(log_lines: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    report = stage_skew(parse_events(log_lines))
    writer = report.writeStream.outputMode("complete").foreachBatch(_publish(base)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_report(spark: SparkSession, base: str) -> DataFrame:
    """The report of the newest committed epoch."""
    latest = spark.read.schema(COMMITS).parquet(f"{base}/commits").orderBy(F.col("epoch").desc(), F.col("path").desc()).first()
    return spark.read.parquet(latest["path"])
