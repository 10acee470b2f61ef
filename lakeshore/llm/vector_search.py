"""Exact nearest vectors by inner product, with a vector-approximation file per block.

Vectors lie in blocks. A block's approximation holds each component's cell, one byte instead of a
full number. A scan over the cells bounds every inner product from above and below. Exact vectors are
then read from the highest upper bound down, until no unread bound reaches the k-th score found.

Components count as floor(scale * x). Vectors that are null or hold a null or non-finite component
take no part; vectors of different lengths don't meet. A row repeated with the same id and vector
counts once. Of identical vectors only the k + 1 with the smallest ids can be results, so only those
are searched, however many copies there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_components(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def takes_part(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def bounds(cells: np.ndarray, low: float, width: float, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The middle of the range in which each query's inner products lie, and half the range's width per query."""
    middle = queries @ (low + width * cells.T.astype(np.float64) + (width - 1) / 2)
    reach = (width - 1) / 2 * np.abs(queries).sum(1)
    return middle, reach + np.abs(middle).max(initial=0) * 1e-12


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best vectors of one block for each query, its own id apart."""
    low = float(vectors.min(initial=0))
    width = max(1.0, math.ceil((float(vectors.max(initial=0)) - low + 1) / 256))
    cells = ((vectors - low) // width).astype(np.uint8)
    middle, reach = bounds(cells, low, width, queries.astype(np.float64))
    middle[query_ids[:, None] == ids] = -np.inf
    most = min(k, len(ids))
    certain = -np.partition(-middle, most - 1, 1)[:, most - 1] - 2 * reach  # upper bounds below it can't be among the k best
    out = []
    for q, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        near = np.flatnonzero((middle[q] >= certain[q]) & (middle[q] > -np.inf))
        near = near[np.argsort(-middle[q, near], kind="stable")]
        best: list[tuple[int, int]] = []
        for at in range(0, len(near), 4 * k):
            if len(best) == k and middle[q, near[at]] + reach[q] < -best[-1][0]:
                break
            part = near[at : at + 4 * k]
            best = sorted([*best, *zip((-(vectors[part] @ query)).tolist(), ids[part].tolist())])[:k]
        out += [(query_id, vec_id, -score) for score, vec_id in best]
    return out


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding", block_rows: int = 8192, query_rows: int = 2048
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of highest inner product for each row that is a query.

    Ties go to the smaller id; a query's own id is never a result. Every block of queries meets every
    block of vectors once, in a task of its own.
    """
    usable = (
        vectors.where(takes_part(F.col(vector)) & F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), whole_components(F.col(vector), scale).alias("parts"), is_query.alias("asks"))
        .dropDuplicates(["id", "parts"])
    )
    asking = usable.where("asks").drop("asks")
    first_copies = Window.partitionBy("parts").orderBy("id")
    searched = usable.drop("asks").withColumn("copy", F.row_number().over(first_copies)).where(F.col("copy") <= k + 1).drop("copy")
    n_vectors, n_queries = vectors.count(), asking.count()
    blocks, query_blocks = max(1, -(-n_vectors // block_rows)), max(1, -(-n_queries // query_rows))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select(
            "id", "parts", F.size("parts").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (ids, own), (query_ids, queries) = (
                (t["id"].to_numpy(), t["parts"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (left, right)
            )
            rows = search_block(ids, own, query_ids, queries, k)
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["dims", "block", "query_block"]
    found = (
        dealt(searched, "block", blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asking, "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
