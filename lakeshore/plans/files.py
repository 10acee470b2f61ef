"""Reports over the lakehouse file inventory, and the compaction job they motivate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources import raw, storage

MIB = 1024 * 1024
SMALL_FILE_BYTES = 32 * MIB
TARGET_FILE_BYTES = 128 * MIB


def table_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: files, records, bytes, empty files, partitions, mean file size, latest write, snapshots."""
    f = raw.data_files(spark, folder)
    return f.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("record_count").alias("records"),
        F.sum("file_size_bytes").alias("bytes"),
        F.count_if(F.col("record_count") == 0).alias("empty_files"),
        F.countDistinct("partition_date").alias("partitions"),
        (F.sum("file_size_bytes") / F.count(F.lit(1))).alias("avg_file_bytes"),
        F.max("written_at").alias("latest_write"),
        F.countDistinct("snapshot_id").alias("snapshots"),
    )


def _small_by_partition(files: DataFrame, small: int) -> DataFrame:
    is_small = F.col("file_size_bytes") < F.lit(small)
    return files.groupBy("table_name", "partition_date").agg(
        F.count_if(is_small).alias("small_files"),
        F.coalesce(F.sum(F.when(is_small, F.col("file_size_bytes"))), F.lit(0)).cast("long").alias("small_bytes"),
        F.coalesce(F.sum(F.when(is_small, F.col("record_count"))), F.lit(0)).cast("long").alias("small_records"),
        F.count(F.lit(1)).alias("all_files"),
        F.countDistinct(F.when(is_small, F.col("snapshot_id"))).alias("snapshot_ids"),
    )


def small_file_report(spark: SparkSession, folder: str, small: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per table and partition with a small file: small files, their bytes and records, and their share."""
    g = _small_by_partition(raw.data_files(spark, folder), small).where(F.col("small_files") > 0)
    return g.select(
        "table_name", "partition_date", "small_files", "small_bytes", "small_records", "all_files",
        (F.col("small_files") / F.col("all_files")).alias("small_share"),
    )


def compaction_plan(
    spark: SparkSession, folder: str, small: int = SMALL_FILE_BYTES, target: int = TARGET_FILE_BYTES, min_files: int = 5
) -> DataFrame:
    """Partitions with at least ``min_files`` small files, and how many files those would become."""
    g = _small_by_partition(raw.data_files(spark, folder), small).where(F.col("small_files") >= min_files)
    after = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("small_bytes") / F.lit(target)).cast("long"))
    return g.select(
        "table_name", "partition_date", "small_files", "small_bytes", after.alias("files_after"),
        (F.col("small_files") - after).alias("files_saved"), "snapshot_ids",
    )


def compact(spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES, partition_by: list[str] | None = None) -> DataFrame:
    """Rewrite a stored table into files near ``target_bytes`` and switch readers to it afterwards.

    The new files go to a new version folder; the catalog entry moves only after
    the write has completed. Returns one row: files and bytes before and after.
    """
    root = storage.lakehouse_root(spark)
    src = storage.table_location(spark, table)
    before = storage.file_listing(spark, src).agg(F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("b")).first()
    n_out = max(1, math.ceil((before["b"] or 0) / target_bytes))
    df = spark.read.parquet(src)
    layer, name = storage.split_name(table)
    dst = f"{root}/{layer}/{name}/{storage.new_version()}"
    if partition_by:
        df.repartitionByRange(n_out, *partition_by).write.partitionBy(*partition_by).parquet(dst)
    else:
        df.repartition(n_out).write.parquet(dst)
    storage.register(spark, table, dst, root)
    after = storage.file_listing(spark, dst).agg(F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("b")).first()
    report = spark.createDataFrame(
        [(table, src, dst, before["n"], before["b"] or 0, after["n"], after["b"] or 0)],
        "table_name string, source string, target string, files_before long, bytes_before long, files_after long, bytes_after long",
    )
    report.write.mode("append").parquet(f"{root}/audit/compactions")
    return report


def compact_table(spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Load raw sales as a stored table, compact it, and return the rows read back from the rewrite."""
    from lakeshore.plans.loads import load_raw

    root = storage.lakehouse_root(spark)
    path = f"{root}/compaction/raw_sales/{storage.new_version()}"
    load_raw(spark, raw.raw_sales(spark, folder), "raw.raw_sales_compacted", path, root)
    compact(spark, "raw.raw_sales_compacted", target_bytes)
    return spark.table("raw.raw_sales_compacted")
