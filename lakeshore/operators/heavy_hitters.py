"""Heavy hitters: keys holding at least a given share of rows, in one pass with bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Keys of ``column`` (NULL a key of its own) with share at least ``support``.

    Every key with true share >= ``support`` is reported, none below
    ``support - 2 * error``; ``est_rows`` is within ``error * N`` of the true count.
    Tasks keep frequent-item sketches of a size that depends on ``error`` alone,
    and only these are shuffled.
    """
    if not 0 < 2 * error < support <= 1:
        raise ValueError("need 0 < 2 * error < support <= 1")
    # A sketch of m counters is off by at most 3.5 / m of all rows.
    tracked = math.ceil(3.5 / error)
    # No more keys than this can reach an estimated share of support - error.
    most = math.ceil(1 / (support - 2 * error))
    name = column.replace("`", "``")
    found = df.agg(F.expr(f"approx_top_k(`{name}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total"))
    share = F.col("_key.count") / F.col("_total")
    return found.select(F.explode("_top").alias("_key"), "_total").where(share >= F.lit(support - error)).select(
        F.col("_key.item").alias(column), F.col("_key.count").alias("est_rows"), share.alias("est_share")
    )
