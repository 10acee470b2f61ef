"""A keyed table in buckets, of which a change rewrites only those that it touches.

A row's bucket is the hash of its key. Each commit writes one new version folder that holds the touched
buckets alone, and then appends a row to the log, which names the version and its buckets. The
newest log row that names a bucket says where it lies. Until that row is written no reader sees the new
files, so a run that stops leaves the table as it was. Version folders are never changed or
removed; how long to keep them is the operator's decision.

A table has one writer at a time. Its bucket count is set when it is created.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.sources import storage

LOG = "seq long, run_id string, kind string, ids array<long>, checks array<struct<check_name:string,failures:long>>, version string, buckets array<int>, filled array<int>, bucket_count int, committed_at timestamp"
#: A bucket should hold about so many rows at first; a table has at least 8 buckets and at most 4,096.
BUCKET_ROWS, FEWEST, MOST = 1_000_000, 8, 4096


class Version(NamedTuple):
    """Written buckets that no reader sees yet; `filled` are those that hold rows."""

    name: str
    buckets: list[int]
    filled: list[int]


class BucketedTable:
    def __init__(self, spark: SparkSession, base: str, key: str, schema: StructType):
        self.spark, self.base, self.key, self.schema = spark, base.rstrip("/"), key, schema
        spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{self.base}/log")
        newest = F.max_by(F.struct("version", F.array_contains("filled", F.col("bucket")).alias("filled"), "bucket_count"), "seq").alias("at")
        entries = self.log().select("*", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(newest, F.max("seq").alias("seq")).collect()
        self.places = {e["bucket"]: e["at"]["version"] if e["at"]["filled"] else None for e in entries}
        self.bucket_count = entries[0]["at"]["bucket_count"] if entries else 0
        self.seq = max((e["seq"] for e in entries), default=-1)

    @property
    def exists(self) -> bool:
        return self.seq >= 0

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.base}/log")

    def committed(self, run_id: str) -> bool:
        return not self.log().where(F.col("run_id") == run_id).isEmpty()

    def size_for(self, rows: int) -> None:
        """Set the bucket count of a table that is about to be created with so many rows."""
        self.bucket_count = min(MOST, max(FEWEST, -(-rows // BUCKET_ROWS)))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.bucket_count)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets in which rows with these keys lie."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def read(self, places: dict[int, str | None]) -> DataFrame:
        paths = [f"{self.base}/versions/{version}/bucket={b}" for b, version in sorted(places.items()) if version]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        return self.read(self.places if buckets is None else {b: self.places.get(b) for b in buckets})

    def first_rows(self) -> DataFrame:
        """The rows with which the table was created."""
        first = self.log().where("seq = 0").select("version", "filled").first()
        return self.read({b: first["version"] for b in first["filled"]} if first else {})

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """Rows with their `bucket`, those of a bucket together."""
        return rows.withColumn("bucket", self.bucket()).repartition("bucket")

    def write(self, rows: DataFrame, buckets: list[int] | None = None, name: str | None = None) -> Version:
        """Store the whole new content of some buckets, or of all; rows come from `by_bucket`."""
        name = name or storage.new_version()
        path = f"{self.base}/versions/{name}"
        rows.write.partitionBy("bucket").parquet(path)
        files = self.spark.read.schema(self.schema).parquet(path).inputFiles()
        filled = sorted({int(found[1]) for f in files if (found := re.search(r"/bucket=(\d+)/", f))})
        return Version(name, list(range(self.bucket_count)) if buckets is None else buckets, filled)

    def written(self, version: Version) -> DataFrame:
        return self.read(dict.fromkeys(version.filled, version.name))

    def commit(self, version: Version, run_id: str, kind: str, ids: list[int], checks: list[tuple[str, int]]) -> None:
        """Make a written version current; the log keeps its checks and how many rows failed each."""
        row = (self.seq + 1, run_id, kind, ids, checks, version.name, version.buckets, version.filled, self.bucket_count, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.base}/log")
        self.seq += 1
        self.places |= {b: version.name if b in version.filled else None for b in version.buckets}
