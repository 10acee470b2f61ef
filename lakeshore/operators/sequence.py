"""Number rows within groups, robust to a group or a set of copies holding a large share of rows.

``row_number()`` over ``partitionBy(keys)`` sends every row of a key to one task,
so a key holding a third of the table is sorted by one task. The ranged form
spreads that work:

1. Every row gets a tie-breaker of its own and is written to the checkpoint
   folder, so identical rows differ and a task run again sees the same ties.
2. Range partitioning cuts the sort order (keys, order columns, remaining
   columns, tie-breaker) into slices. A second checkpoint keeps each row's slice.
3. Rows are numbered within each (key, slice), and the slices of a key are
   stitched with offsets from a small per-(key, slice) count.

Rows tied on every key and order column take consecutive numbers, ordered by the
remaining columns; identical rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.sources.storage import checkpoint_dir


def _sorted_by(order: Sequence[str | tuple[str, str]]) -> list[Column]:
    out = []
    for c in order:
        name, direction = (c, "asc") if isinstance(c, str) else c
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown direction {direction!r}")
        out.append(F.col(name).asc_nulls_first() if direction == "asc" else F.col(name).desc_nulls_last())
    return out


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | tuple[str, str]],
    out: str = "seq",
    method: str = "ranged",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group of ``keys`` by ``order``.

    ``order`` holds column names (ascending, NULLs first) or ``(name, "desc")``
    pairs (descending, NULLs last). NULL keys form one group; with no keys the
    whole table is one group.
    """
    keys, order = list(keys), list(order)
    cols = df.columns
    if method == "window":
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*_sorted_by(order))))
    if method != "ranged":
        raise ValueError(f"unknown method {method!r}")

    spark = df.sparkSession
    checkpoint_dir(spark)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = {c if isinstance(c, str) else c[0] for c in order}
    rest = [c for c in cols if c not in keys and c not in named]
    by = _sorted_by([*order, *rest, "_tie"])

    tied = df.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    sliced = tied.repartitionByRange(slices, *_sorted_by(keys), *by).withColumn("_slice", F.spark_partition_id()).checkpoint()

    numbered = sliced.withColumn("_n", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*by)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
            F.col("_slice").alias("_of"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col("_slice") == F.col("_of")]
    return numbered.join(offsets, same).select(*cols, (F.col("_before") + F.col("_n")).cast("int").alias(out))
