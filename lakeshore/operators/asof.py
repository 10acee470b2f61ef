"""Join rows to the version of something that held at their time, without a range join.

Both sides are laid into one order by key and time and cut into slices by range partitioning, so that a
key with a large share of the rows is spread over many tasks. Within a slice each row takes the last
version before it. Where a slice has none yet, it takes the last one of the key's earlier slices; that
needs only one row for each key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.sources.storage import checkpoint_dir


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, columns: Sequence[str], slices: int | None = None) -> DataFrame:
    """`rows` with `columns` of the key's version whose `since` is the greatest at or before `at`.

    `versions` has at most one row for each key and `since`. Rows with a NULL key or time, or without
    an earlier version, get NULLs.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row, held = F.struct(*[F.col(c) for c in rows.columns]), F.struct(*[F.col(c) for c in columns])
    dated = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("key"), F.col(at).alias("time"), F.lit(1).alias("side"), row.alias("row"))
    past = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(F.col(key).alias("key"), F.col(since).alias("time"), F.lit(0).alias("side"), held.alias("held"))
    # The rows' own columns part rows of one key and instant. Slices are stored, so that a task run again sees the same ones.
    both = dated.unionByName(past, allowMissingColumns=True).repartitionByRange(slices, "key", "time", "side", F.xxhash64("row"))
    sliced = both.withColumn("slice", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("key", "slice").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    own = sliced.withColumn("found", F.last("held", ignorenulls=True).over(so_far)).where("side = 1")
    ends = sliced.groupBy("key", "slice").agg(F.max_by("held", F.when(F.col("side") == 0, F.col("time"))).alias("end"))
    carried = ends.withColumn("carried", F.last("end", ignorenulls=True).over(before)).where("carried IS NOT NULL").drop("end")
    joined = own.join(carried, ["key", "slice"], "left").select("row.*", F.coalesce("found", "carried").alias("held"))
    out = joined.select(*rows.columns, *[F.col(f"held.{c}").alias(c) for c in columns])
    return out.unionByName(rows.where(F.col(key).isNull() | F.col(at).isNull()), allowMissingColumns=True)
