"""Table storage on Parquet: versioned writes, catalog registration, file statistics.

No table format is assumed. A table is a catalog entry that points at one
immutable version folder. Writing a table writes a fresh folder and only then
repoints the catalog entry, so readers never see a half-written table and a
failed write leaves the previous version in place. Earlier versions are not
removed by this library; retention is an operator's decision.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKEHOUSE_CONF = "lakeshore.lakehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else one beside the warehouse's tables.

    Both are folders that every executor reaches.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return sc.getCheckpointDir()


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: ``lakeshore.lakehouse.dir``, else under the checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as configured, not the
    per-application subfolder Spark checkpoints into, so stored tables and load
    state outlive the application that wrote them.
    """
    root = spark.conf.get(LAKEHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    active = checkpoint_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or active
    return configured.rstrip("/") + "/lakeshore"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_through(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result under the lakehouse root and return what was stored.

    Later steps then read it instead of computing it again, also after executors are lost.
    """
    path = f"{lakehouse_root(df.sparkSession)}/intermediate/{name}/{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_name(table: str) -> tuple[str, str]:
    layer, _, name = table.rpartition(".")
    return (layer.strip() or "staging"), name.strip()


def ensure_database(spark: SparkSession, layer: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{root}/{layer}'")


def register(spark: SparkSession, table: str, path: str, root: str) -> DataFrame:
    """Point the catalog entry ``layer.name`` at the Parquet folder ``path``.

    A table that keeps its columns, or gains some at its end, is switched in one
    step and stays readable. Only one whose columns change otherwise, or that is
    partitioned, is dropped and created anew.
    """
    layer, name = split_name(table)
    ensure_database(spark, layer, root)
    quoted = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(quoted):
        held = [(f.name, f.dataType) for f in spark.table(quoted).schema]
        found = spark.read.parquet(path).schema
        partitioned = any(c.isPartition for c in spark.catalog.listColumns(quoted))
        if not partitioned and held == [(f.name, f.dataType) for f in found][: len(held)]:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found[len(held) :])
            if added:
                spark.sql(f"ALTER TABLE {quoted} ADD COLUMNS ({added})")
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
            spark.catalog.refreshTable(quoted)
            return spark.table(quoted)
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    return spark.table(quoted)


def materialize(df: DataFrame, table: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace ``table`` with the result of ``df`` and return the stored table.

    The database is the layer before the dot (``staging`` if none is given).
    """
    spark = df.sparkSession
    layer, name = split_name(table)
    path = f"{root}/{layer}/{name}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return register(spark, f"{layer}.{name}", path, root)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a stored table reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{table} has no location")
    return rows[0]["data_type"]


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Data files under ``path`` with their sizes (the files, not the query plan)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))
    )


def write_stats(spark: SparkSession, table: str) -> DataFrame:
    """Files, rows and bytes of a stored table, measured on its files."""
    path = table_location(spark, table)
    files = file_listing(spark, path).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("bytes")
    )
    rows = spark.read.parquet(path).agg(F.count("*").alias("rows"))
    return files.crossJoin(rows).select(
        F.lit(table).alias("table_name"), "files", "rows", "bytes"
    )
