"""Keyed merges of a batch into a table, on plain DataFrames.

``upsert`` replaces matched rows whole and inserts new keys; every other target
row is kept. ``merge_batches`` applies any number of ordered batches in one pass:
a row from a later batch always wins, and within one batch the greatest row by the
ordering wins, which is the same as applying the batches one after another.

Neither depends on the size of the batch: ``upsert`` is an anti-join and
``merge_batches`` one keyed aggregate over target and source. Spark picks the join
strategy from the sizes it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.latest import latest_by


class MergeKeyError(ValueError):
    """The source of a merge has a NULL or repeated key."""


def source_stats(source: DataFrame, keys: Sequence[str]) -> dict:
    """Rows, NULL keys and repeated keys of a merge source (one aggregate job)."""
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_null"), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    ).first()
    return stats.asDict()


def assert_mergeable(source: DataFrame, keys: Sequence[str]) -> dict:
    """Fail if ``source`` holds a NULL key or a key more than once; returns its stats."""
    stats = source_stats(source, keys)
    if stats["null_keys"]:
        raise MergeKeyError(f"merge source has NULL keys in {list(keys)}")
    if stats["repeated_keys"]:
        raise MergeKeyError(f"merge source repeats {stats['repeated_keys']} keys of {list(keys)}")
    return stats


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Source rows replace target rows with the same key; new keys are inserted."""
    keys = list(keys)
    if check:
        assert_mergeable(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_batches(
    current: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch_col: str = "batch_id",
) -> DataFrame:
    """Apply ordered batches to ``current`` in one pass; rows keep the batch that wrote them.

    ``current`` may carry ``batch_col`` (NULL for rows loaded before any batch);
    rows with a NULL key in ``batches`` must be removed before. The result has the
    columns of ``current`` plus ``batch_col``.
    """
    keys = list(keys)
    cols = [c for c in current.columns if c != batch_col]
    cur = current.select(*cols, (F.col(batch_col) if batch_col in current.columns else F.lit(None)).cast("long").alias(batch_col))
    ordering = [batch_col] + [c for c in order if c != batch_col]
    src = latest_by(batches.select(*cols, F.col(batch_col).cast("long")), keys, ordering, drop_null_keys=False)
    return latest_by(cur.unionByName(src), keys, ordering, drop_null_keys=False)
