"""Exact duplicates of texts, found as batches arrive at a stored snapshot.

A snapshot never changes. It holds each of its texts once, in buckets by digest, and a static filter
for each bucket. Texts of a new batch are first grouped among themselves. The filters then screen their
digests: most new texts end there. Only those that a filter may know meet the snapshot's texts, and
count as equal if all bytes agree.

Null texts count as empty ones. Of equal texts the row with the largest key stays (nulls lowest).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.fuse_filter import FuseFilter
from lakeshore.sources.storage import write_through

#: Digests in a bucket, about: what one filter holds.
BUCKET = 2048
FILTER = "bucket int, seed int, segment int, cells binary"


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def distinct_texts(documents: DataFrame, key: str, text: str, carried: list[str]) -> DataFrame:
    """(digest, text, kept, copies): each text once, with the row that stays.

    Copies are counted before they move, so a group of any size costs a row per task.
    """
    rows = documents.select(digest(F.col(text)).alias("digest"), F.coalesce(text, F.lit("")).alias("text"), F.struct(key, *carried).alias("row"))
    stays = F.max("row") if carried else F.struct(F.max(f"row.{key}").alias(key))
    return rows.groupBy("digest", "text").agg(stays.alias("kept"), F.count(F.lit(1)).alias("copies"))


def digest_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, 32)[:, :8].copy().view(np.uint64).ravel()


@dataclass(frozen=True)
class Snapshot:
    """Stored texts (digest, text, kept, copies) and a filter for each bucket of their digests."""

    texts: DataFrame
    filters: DataFrame
    buckets: int

    @staticmethod
    def take(documents: DataFrame, key: str, text: str, carried: list[str]) -> Snapshot:
        texts = write_through(distinct_texts(documents, key, text, carried), "snapshot_texts")
        buckets = max(1, texts.count() // BUCKET)

        def build(keys: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            made = FuseFilter.build(np.unique(digest_keys(rows["digest"])))
            columns = [pa.array([keys[0].as_py()], pa.int32()), pa.array([made.seed], pa.int32()), pa.array([made.segment], pa.int32()), pa.array([made.cells.tobytes()])]
            return pa.table(columns, ["bucket", "seed", "segment", "cells"])

        digests = texts.select("digest", bucket_of("digest", buckets))
        return Snapshot(texts, write_through(digests.groupBy("bucket").applyInArrow(build, FILTER), "snapshot_filters"), buckets)

    def may_hold(self, digests: DataFrame) -> DataFrame:
        """Those of the (distinct) digests that the filters may know."""

        def screen(filters: pa.Table, rows: pa.Table) -> pa.Table:
            if not filters.num_rows or not rows.num_rows:
                return rows.select(["digest"]).slice(0, 0)
            own = filters.to_pylist()[0]
            known = FuseFilter(own["seed"], own["segment"], np.frombuffer(own["cells"], np.uint8)).may_hold(digest_keys(rows["digest"]))
            return rows.select(["digest"]).filter(pa.array(known))

        asked = digests.select("digest", bucket_of("digest", self.buckets))
        return self.filters.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(screen, "digest binary")


def bucket_of(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int").alias("bucket")


def deduplicate(documents: DataFrame, arrives: Column, key: str = "doc_id", text: str = "text", carried: list[str] | None = None) -> DataFrame:
    """(digest, text, kept, copies): each text of all documents once.

    Rows for which `arrives` holds are the new batch, all others the snapshot that it meets. `kept` is
    the row that stays: its key and the carried columns.
    """
    carried = carried or []
    new = F.coalesce(arrives, F.lit(False))
    snapshot = Snapshot.take(documents.where(~new), key, text, carried)
    batch = write_through(distinct_texts(documents.where(new), key, text, carried), "batch_texts")
    possible = write_through(snapshot.may_hold(batch.select("digest").distinct()), "possible_copies")
    stored = snapshot.texts.join(possible, "digest").select("digest", F.col("text").alias("stored"))
    again = write_through(
        batch.join(possible, "digest").join(stored, "digest").where(F.col("text") == F.col("stored")).select("digest", F.col("kept").alias("later"), F.col("copies").alias("more")),
        "copies_of_stored",
    )
    grown = snapshot.texts.join(again, "digest", "left").select(
        "digest", "text", F.array_max(F.array("kept", F.coalesce("later", "kept"))).alias("kept"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )
    return grown.unionByName(batch.join(again, "digest", "left_anti"))

