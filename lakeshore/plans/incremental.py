"""Keep a current-orders table keyed by order_id: created once, then merged batch by batch.

State lives under ``<lakehouse>/incremental/<source>/``:

- ``log`` and ``versions``: the table in key buckets (see ``lakeshore.sources.buckets``). Rows carry
  the ``batch_id`` that wrote them (NULL for the initial load), so replaying an old batch can never
  overwrite a newer row.
- ``changes``: the row that each batch brought for each order. With the initial rows they are the
  history of every order, from which a batch can be taken back out.
- ``quarantine``: update rows with a NULL order_id, with their batch_id.
- ``withdrawals``: what the withdrawal of a batch did to each order.

All but the log have a folder for each version, and count once the log names it.

The first run creates the table from the latest raw order per order_id. Later runs never rebuild it:
they merge only batches not yet applied, all pending batches in one pass that rewrites the buckets it
touches, then check not_null and unique order_id there.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.operators import checks as C
from lakeshore.operators.latest import ORDER_KEY, ORDER_ORDER, latest_by, latest_orders
from lakeshore.operators.upsert import upsert
from lakeshore.sources import raw, storage
from lakeshore.sources.buckets import BucketedTable

ORDER_COLS = schemas.ORDER_COLUMNS


def batch_source(batch: DataFrame) -> DataFrame:
    """One row per order_id of a batch: its latest row; NULL order_ids removed."""
    return latest_by(batch.select(*ORDER_COLS), ORDER_KEY, ORDER_ORDER)


def upsert_order_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first update batch into the current orders."""
    target = latest_orders(raw.raw_orders(spark, folder))
    updates = raw.order_updates(spark, folder)
    first = updates.agg(F.min("batch_id")).first()[0]
    if first is None:
        return target
    source = batch_source(updates.where(F.col("batch_id") == F.lit(first)))
    return upsert(target, source, ORDER_KEY)


def source_tag(folder: str) -> str:
    """A short name for the state that belongs to a source folder."""
    tag = f"{STATE_FORMAT}:{folder.rstrip('/')}"
    return hashlib.sha1(tag.encode()).hexdigest()[:12]


# Layout version of the stored state; a new layout starts a new state folder.
STATE_FORMAT = 2

CHANGES = schemas.with_columns(schemas.RAW_ORDERS, batch_id=T.LongType())
REPORT = ["order_id", "action", "withdrawn_status", "withdrawn_amount", *ORDER_COLS[1:]]
CHECKS = [C.not_null("order_id"), C.unique("order_id")]


class IncrementalOrders:
    """The incremental orders table of one source folder.

    The log is the commit point: new buckets, changes, quarantined rows and check results
    count only once a log row names their run. A run that stops before that leaves files no
    reader looks at, and the next run redoes the same merge.
    """

    KEPT = {"changes": CHANGES, "quarantine": schemas.ORDER_UPDATES}

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.store = BucketedTable(spark, self.base, "order_id", CHANGES)
        for name, schema in self.KEPT.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.base}/{name}/version=none")
        self.withdrawn = [r["batch_id"] for r in self._logged("withdraw").select("batch_id").distinct().collect()]

    @classmethod
    def for_source(cls, spark: SparkSession, folder: str, root: str | None = None) -> IncrementalOrders:
        root = root or storage.lakehouse_root(spark)
        return cls(spark, f"{root}/incremental/{source_tag(folder)}")

    def _logged(self, *kinds: str) -> DataFrame:
        """(batch_id, run_id, seq) of every batch that commits of these kinds name."""
        return self.store.log().where(F.col("kind").isin(*kinds)).select(F.explode("ids").alias("batch_id"), "run_id", "seq")

    def applied_batches(self) -> set[int]:
        """Ids of all batches merged so far, withdrawn ones included."""
        return {r["batch_id"] for r in self._logged("merge").select("batch_id").distinct().collect()}

    def pending_batches(self, updates: DataFrame) -> list[int]:
        """Batch ids of ``updates`` that no commit names, ascending."""
        todo = updates.select("batch_id").distinct().join(self._logged("merge", "withdraw"), "batch_id", "left_anti")
        return sorted(r["batch_id"] for r in todo.collect())

    def table(self, with_batch: bool = False) -> DataFrame:
        if not self.store.exists:
            raise FileNotFoundError(f"no table at {self.base}")
        return self.store.rows() if with_batch else self.store.rows().select(*ORDER_COLS)

    def _committed(self, name: str) -> DataFrame:
        """All rows of `changes` or `quarantine` that count, with the run that brought them."""
        rows = self.spark.read.schema(schemas.with_columns(self.KEPT[name], version=T.StringType())).parquet(f"{self.base}/{name}")
        return rows.join(self.store.log().select("version", "run_id"), "version").drop("version")

    def history(self) -> DataFrame:
        """Every row that an order has had: the initial ones, and one per batch that holds the order.

        The row with the greatest batch_id (NULL lowest) is the current one. Withdrawn batches are left out.
        """
        changes = self._committed("changes").drop("run_id").distinct().where(~F.col("batch_id").isin(self.withdrawn))
        return self.store.first_rows().unionByName(changes)

    def changes_after(self, seq: int) -> DataFrame:
        """The rows that commits later than `seq` merged, one per batch and order; withdrawn batches are left out."""
        runs = self.store.log().where(F.col("seq") > seq).select("run_id")
        return self._committed("changes").join(runs, "run_id", "left_semi").where(~F.col("batch_id").isin(self.withdrawn))

    def quarantine(self) -> DataFrame:
        """Update rows with a NULL order_id, with their batch_id, from committed runs.

        A batch that several streams or loads have read counts as the first one read it.
        """

        def source(run_id):
            return F.regexp_replace(run_id, "-epoch-[0-9]+$", "")

        first = self._logged("merge").groupBy("batch_id").agg(F.min_by(source(F.col("run_id")), "seq").alias("source"))
        rows = self._committed("quarantine").withColumn("source", source(F.col("run_id")))
        return rows.join(first, ["batch_id", "source"], "left_semi").drop("source")

    def check_results(self) -> DataFrame:
        """(run_id, check_name, failures) of every committed run, on the buckets that it wrote."""
        return self.store.log().select("run_id", F.inline("checks"))

    def _publish(self, rows: DataFrame, buckets: list[int] | None, name: str, run_id: str, kind: str, ids: list[int]) -> None:
        """Write the new content of buckets, check it and make it current."""
        version = self.store.write(rows, buckets, name)
        report = C.run_checks(self.store.written(version), "orders_current", CHECKS).select("check_name", "failures").collect()
        self.store.commit(version, run_id, kind, ids, [tuple(r) for r in report])

    def create(self, raw_orders: DataFrame) -> None:
        """First run only: the latest raw order per order_id."""
        if self.store.exists:
            raise RuntimeError(f"{self.base} already exists; merge instead of rebuilding")
        self.store.size_for(raw_orders.count())
        rows = self.store.by_bucket(raw_orders.select(*ORDER_COLS, F.lit(None).cast("long").alias("batch_id")))
        self._publish(latest_by(rows, ["bucket", "order_id"], ORDER_ORDER), None, storage.new_version(), uuid.uuid4().hex, "create", [])

    def merge_rows(self, rows: DataFrame, run_id: str, batch_ids: list[int]) -> bool:
        """Merge update rows of any batches; a run id already committed is skipped.

        Rows keep their batch_id in the table, so merging rows of an older batch
        after a newer one, or merging the same rows again, changes nothing. Withdrawn
        batches stay out. Returns whether a new version was committed.
        """
        if not self.store.exists:
            raise FileNotFoundError(f"no table at {self.base}; create it first")
        if self.store.committed(run_id):
            return False
        name = storage.new_version()
        rows = rows.where(~F.col("batch_id").isin(self.withdrawn))
        changes = f"{self.base}/changes/version={name}"
        latest_by(rows.select(*ORDER_COLS, F.col("batch_id").cast("long")), ["batch_id", "order_id"], ORDER_ORDER).write.parquet(changes)
        rows.where(F.col("order_id").isNull()).write.parquet(f"{self.base}/quarantine/version={name}")
        brought = self.spark.read.schema(CHANGES).parquet(changes)
        buckets = self.store.touched(brought)
        both = self.store.by_bucket(self.store.rows(buckets).unionByName(brought))
        merged = latest_by(both, ["bucket", "order_id"], ["batch_id", *ORDER_ORDER])
        self._publish(merged, buckets, name, run_id, "merge", batch_ids)
        return True

    def merge(self, updates: DataFrame, max_batches: int | None = None) -> list[int]:
        """Apply the pending batches of ``updates`` in ascending batch_id; returns the applied ids."""
        ids = self.pending_batches(updates)
        if max_batches is not None:
            ids = ids[:max_batches]
        if not ids:
            return []
        self.merge_rows(updates.where(F.col("batch_id").isin(ids)), uuid.uuid4().hex, ids)
        return ids

    def withdraw(self, batch_id: int) -> DataFrame:
        """Take a merged batch back out of the table; returns what happened to each order that showed it.

        Every order whose row came from the batch gets the row it had before, or is removed if it had
        none. The batch is never merged again. Withdrawing it once more changes nothing and returns
        the same report; a batch that was never merged gives an empty one.
        """
        entry = self.store.log().where((F.col("kind") == "withdraw") & F.array_contains("ids", batch_id)).select("version").first()
        name = entry["version"] if entry else storage.new_version()
        path = f"{self.base}/withdrawals/{name}"
        if entry is None:
            taken = self.table(with_batch=True).where(F.col("batch_id") == batch_id)
            earlier = self.history().where(~F.col("batch_id").eqNullSafe(batch_id)).join(taken.select("order_id"), "order_id", "left_semi")
            before = latest_by(earlier, ORDER_KEY, ["batch_id", *ORDER_ORDER]).withColumn("action", F.lit("restored")).withColumnRenamed("batch_id", "restored_batch")
            withdrawn = taken.select("order_id", F.col("status").alias("withdrawn_status"), F.col("amount").alias("withdrawn_amount"))
            withdrawn.join(before, "order_id", "left").fillna("removed", ["action"]).write.parquet(path)
        report = self.spark.read.parquet(path)
        if entry is None and not self._logged("merge").where(F.col("batch_id") == batch_id).isEmpty():
            buckets = self.store.touched(report)
            kept = self.store.rows(buckets).where(~F.col("batch_id").eqNullSafe(batch_id))
            put_back = report.where("action = 'restored'").select(*ORDER_COLS, F.col("restored_batch").alias("batch_id"))
            self._publish(self.store.by_bucket(kept.unionByName(put_back)), buckets, name, uuid.uuid4().hex, "withdraw", [batch_id])
            self.withdrawn.append(batch_id)
        return report.select(*REPORT)


def load_incremental(spark: SparkSession, folder: str, root: str | None = None, max_batches: int | None = None) -> IncrementalOrders:
    """Create the table on the first run, then merge the pending update batches."""
    store = IncrementalOrders.for_source(spark, folder, root)
    if not store.store.exists:
        store.create(raw.raw_orders(spark, folder))
    store.merge(raw.order_updates(spark, folder), max_batches=max_batches)
    return store


def incremental_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """The current orders table after every update batch has been merged."""
    return load_incremental(spark, folder).table()


def order_updates_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """The update rows that committed loads set aside for lack of an order id, with their batch."""
    return load_incremental(spark, folder).quarantine().select("batch_id", "loaded_at", *ORDER_COLS)


def withdraw_update_batch(spark: SparkSession, folder: str, batch_id: int = 6) -> DataFrame:
    """Take one update batch back out of the merged orders, keeping later ones, and report each order this changes.

    The corrected table has a state of its own, beside the table that other jobs read.
    """
    return load_incremental(spark, folder, f"{storage.lakehouse_root(spark)}/corrected").withdraw(batch_id)


def batch_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per update batch: rows, NULL keys, keys, repeated, new, changed and late keys.

    Replays the load analytically: a key is new in the first batch that holds it
    unless the raw orders hold it; the row a batch row is compared with is the
    key's latest row in its previous batch, or its latest raw order.
    """
    updates = raw.order_updates(spark, folder)
    base = latest_orders(raw.raw_orders(spark, folder)).select(
        "order_id", F.col("updated_at").alias("_raw_updated_at"), F.lit(True).alias("_in_raw")
    )
    per_key = (
        updates.where(F.col("order_id").isNotNull())
        .groupBy("batch_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.struct(*ORDER_ORDER)).alias("_latest"),
        )
        .select("batch_id", "order_id", "_rows", F.col("_latest.updated_at").alias("_upd"))
    )
    w = Window.partitionBy("order_id").orderBy("batch_id")
    keyed = (
        per_key.join(base, "order_id", "left")
        .withColumn("_prev_batch_upd", F.lag("_upd").over(w))
        .withColumn("_seen_before", F.row_number().over(w) > 1)
    )
    present = F.col("_seen_before") | F.coalesce(F.col("_in_raw"), F.lit(False))
    prev = F.when(F.col("_seen_before"), F.col("_prev_batch_upd")).otherwise(F.col("_raw_updated_at"))
    # NULL counts as the earliest stamp: a NULL row is late against any non-NULL row.
    late = present & (
        (F.col("_upd").isNull() & prev.isNotNull()) | (F.col("_upd").isNotNull() & prev.isNotNull() & (F.col("_upd") < prev))
    )
    key_stats = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(~present).alias("new_keys"),
        F.count_if(present).alias("updated_keys"),
        F.count_if(late).alias("late_keys"),
    )
    row_stats = updates.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_keys"),
    )
    out = row_stats.join(key_stats, "batch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", "loaded_at", "rows", "null_keys",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["keys", "repeated_keys", "new_keys", "updated_keys", "late_keys"]],
    )
