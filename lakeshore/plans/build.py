"""Build the five models in dependency order, check the stored tables, report per model.

Each model is written to its table (``staging`` or ``marts``), read back, and its
column checks run on the stored table, not on the query. Check results are
appended to the ``audit/check_results`` folder of the lakehouse with the run id.
A model is built only if every upstream model was built and passed its checks.
Failing checks never roll a table back: the written table stays, as the report says.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import checks as C
from lakeshore.plans import models
from lakeshore.sources import raw, storage


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    upstream: tuple[str, ...]
    checks: tuple[C.Check, ...]
    build: Callable[[SparkSession, str, dt.datetime], DataFrame] = field(compare=False)

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.name}"


def _stg_raw_orders(spark: SparkSession, folder: str, at: dt.datetime) -> DataFrame:
    return models.stage_raw_orders(raw.raw_orders(spark, folder), at)


def _stg_raw_customers(spark: SparkSession, folder: str, at: dt.datetime) -> DataFrame:
    return models.stage_customers(raw.raw_customers(spark, folder), at)


def _stg_sales(spark: SparkSession, folder: str, at: dt.datetime) -> DataFrame:
    return models.stage_sales(raw.raw_sales(spark, folder))


def _orders(spark: SparkSession, folder: str, at: dt.datetime) -> DataFrame:
    staged = spark.table("staging.stg_raw_orders").select(*raw.schemas.ORDER_COLUMNS)
    return models.order_totals(staged, at)


def _customer_orders(spark: SparkSession, folder: str, at: dt.datetime) -> DataFrame:
    orders = spark.table("staging.stg_raw_orders").select(*raw.schemas.ORDER_COLUMNS)
    customers = spark.table("staging.stg_raw_customers").select(*raw.schemas.CUSTOMER_COLUMNS)
    return models.customer_orders(orders, customers, at)


MODELS: dict[str, Model] = {
    m.name: m
    for m in [
        Model("stg_raw_orders", "staging", (), (C.not_null("order_id"), C.not_null("customer_id"), C.unique("order_id")), _stg_raw_orders),
        Model("stg_raw_customers", "staging", (), (C.not_null("customer_id"), C.not_null("customer_name"), C.unique("customer_id")), _stg_raw_customers),
        Model("stg_sales", "staging", (), (C.not_null("sale_id"), C.not_null("product_id"), C.not_null("customer_id"), C.unique("sale_id")), _stg_sales),
        Model("orders", "marts", ("stg_raw_orders",), (C.not_null("customer_id"), C.unique("customer_id")), _orders),
        Model("customer_orders", "marts", ("stg_raw_orders", "stg_raw_customers"), (C.not_null("order_id"), C.not_null("customer_id"), C.unique("order_id")), _customer_orders),
    ]
}
BUILD_ORDER = ["stg_raw_orders", "stg_raw_customers", "stg_sales", "orders", "customer_orders"]


@dataclass
class ModelBuild:
    model: Model
    table: DataFrame
    report: list[Row]

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.report)

    @property
    def failures(self) -> list[str]:
        return sorted(r["check_name"] for r in self.report if not r["passed"])


def run_stamp() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def record_report(report: DataFrame, root: str, run_id: str, at: dt.datetime) -> list[Row]:
    """Append a check report to the audit folder and return its rows."""
    path = f"{root}/audit/check_results"
    stamped = report.select(F.lit(run_id).alias("run_id"), F.lit(at).cast("timestamp").alias("run_at"), *report.columns)
    stamped.write.mode("append").parquet(path)
    spark = report.sparkSession
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(*report.columns).collect()


def build_model(
    spark: SparkSession,
    folder: str,
    name: str,
    root: str | None = None,
    at: dt.datetime | None = None,
    run_id: str | None = None,
    raise_on_failure: bool = False,
) -> ModelBuild:
    """Write one model to its table, check the stored table and record the report.

    With ``raise_on_failure`` a failed check raises ``ChecksFailed`` after the
    report is recorded; the written table stays either way.
    """
    model = MODELS[name]
    root = root or storage.lakehouse_root(spark)
    at = at or run_stamp()
    run_id = run_id or uuid.uuid4().hex
    stored = storage.materialize(model.build(spark, folder, at), model.table, root)
    rows = record_report(C.run_checks(stored, name, model.checks), root, f"{run_id}:{name}", at)
    build = ModelBuild(model, stored, rows)
    if raise_on_failure and not build.passed:
        raise C.ChecksFailed(f"{model.table}: " + "; ".join(build.failures))
    return build


BUILD_REPORT = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("test_count", T.IntegerType()),
        T.StructField("tests_passed", T.IntegerType()),
        T.StructField("failures", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class BuildRun:
    report: DataFrame
    failed: bool


def build_models(
    spark: SparkSession, folder: str, root: str | None = None, at: dt.datetime | None = None, names: Sequence[str] = BUILD_ORDER
) -> BuildRun:
    """Build the named models in dependency order; one report row each.

    Upstream tables that aren't named are used as stored. A model downstream of one
    that failed in this run is skipped. One that raises an error counts as failed,
    with the error's message, and the others still run.
    """
    unknown = sorted(set(names) - set(MODELS))
    if unknown:
        raise ValueError(f"unknown models: {', '.join(unknown)}")
    root = root or storage.lakehouse_root(spark)
    at = at or run_stamp()
    run_id = uuid.uuid4().hex
    status: dict[str, str] = {}
    rows = []
    for name in [n for n in BUILD_ORDER if n in names]:
        if any(status.get(u, "passed") != "passed" for u in MODELS[name].upstream):
            status[name] = "skipped"
            rows.append((name, "skipped", None, None, None, None, None))
            continue
        try:
            b = build_model(spark, folder, name, root, at, run_id)
            count = b.table.count()
        except Exception as error:
            status[name] = "failed"
            rows.append((name, "failed", None, None, None, None, str(error)))
            continue
        status[name] = "passed" if b.passed else "failed"
        passed = sum(1 for r in b.report if r["passed"])
        rows.append((name, status[name], count, len(b.report), passed, "; ".join(b.failures) or None, None))
    return BuildRun(spark.createDataFrame(rows, BUILD_REPORT), any(s != "passed" for s in status.values()))


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check the five models; one report row per model."""
    return build_models(spark, folder).report.drop("error")


def build_named_models(spark: SparkSession, folder: str, names: Sequence[str] = ("orders", "customer_orders")) -> DataFrame:
    """Stage orders and customers, then build only the named models from the stored tables; errors are reported."""
    stage_raw_orders(spark, folder)
    stage_customers(spark, folder)
    return build_models(spark, folder, names=names).report


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_model(spark, folder, name).table


def stage_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """staging.stg_raw_orders: raw orders one to one with etl_at, stored and checked."""
    return _stored(spark, folder, "stg_raw_orders")


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """staging.stg_raw_customers: the six customer columns with etl_at, stored and checked."""
    return _stored(spark, folder, "stg_raw_customers")


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    """staging.stg_sales: sales with updated_at in milliseconds, stored and checked."""
    return _stored(spark, folder, "stg_sales")


def order_totals_mart(spark: SparkSession, folder: str) -> DataFrame:
    """marts.orders over the freshly staged orders."""
    build_model(spark, folder, "stg_raw_orders")
    return _stored(spark, folder, "orders")


def customer_orders_mart(spark: SparkSession, folder: str) -> DataFrame:
    """marts.customer_orders over the freshly staged orders and customers."""
    build_model(spark, folder, "stg_raw_orders")
    build_model(spark, folder, "stg_raw_customers")
    return _stored(spark, folder, "customer_orders")


def _built_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    root = storage.lakehouse_root(spark)
    at = run_stamp()
    tables = {}
    for name in BUILD_ORDER:
        model = MODELS[name]
        tables[name] = storage.materialize(model.build(spark, folder, at), model.table, root)
    return tables


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen column checks of the five stored models, one row per check."""
    tables = _built_tables(spark, folder)
    report = None
    for name in BUILD_ORDER:
        part = C.run_checks(tables[name], name, MODELS[name].checks)
        report = part if report is None else report.unionByName(part)
    return report


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: checks run, checks passed and the failed check names."""
    return C.summarize(check_report(spark, folder))


def duplicate_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL value that breaks one of the five unique checks, with its row count."""
    tables = _built_tables(spark, folder)
    out = None
    for name in BUILD_ORDER:
        for check in MODELS[name].checks:
            if check.kind != "unique":
                continue
            dup = C.duplicate_values(tables[name], check.column).select(
                F.lit(name).alias("model"),
                F.lit(check.column).alias("column_name"),
                F.col(check.column).cast("string").alias("value"),
                "occurrences",
            )
            out = dup if out is None else out.unionByName(dup)
    return out


SALES_KEYS = ["sale_id", "product_id", "customer_id"]


def null_key_rows(df: DataFrame, keys: Sequence[str] = SALES_KEYS) -> DataFrame:
    """Rows with a NULL among ``keys``, with the names of those columns joined by ','."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    names = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])
    return df.where(any_null).withColumn("null_columns", names)


def sales_null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the sales rows that break a not_null check, stored with the run stamp."""
    rows = null_key_rows(raw.raw_sales(spark, folder))
    stamped = rows.withColumn("quarantined_at", F.lit(run_stamp()).cast("timestamp"))
    stored = storage.materialize(stamped, "quarantine.stg_sales_null_keys", storage.lakehouse_root(spark))
    return stored.drop("quarantined_at")


def validate_table(
    spark: SparkSession, table: str, ts_col: str, now: dt.datetime, max_age: dt.timedelta
) -> DataFrame:
    """Exists, registered, row count, freshness, and whether all four validations hold."""
    layer, name = storage.split_name(table)
    db = spark.catalog.databaseExists(layer)
    registered = db and spark.catalog.tableExists(f"{layer}.{name}")
    if registered:
        stats = spark.table(table).agg(F.count(F.lit(1)).alias("row_count"), F.max(ts_col).alias("latest_update"))
    else:
        stats = spark.range(1).select(F.lit(0).cast("long").alias("row_count"), F.lit(None).cast("timestamp").alias("latest_update"))
    limit = F.lit(now - max_age).cast("timestamp")
    fresh = F.coalesce(F.col("latest_update") >= limit, F.lit(False))
    return stats.select(
        F.lit(db).alias("database_exists"),
        F.lit(registered).alias("table_registered"),
        "row_count",
        "latest_update",
        fresh.alias("fresh"),
        F.lit(4).alias("validation_checks"),
        (F.lit(db) & F.lit(registered) & fresh & (F.col("row_count") > 0)).alias("all_passed"),
    )


SALES_VALIDATION_NOW = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def sales_validation(
    spark: SparkSession, folder: str, now: dt.datetime = SALES_VALIDATION_NOW, max_age: dt.timedelta = dt.timedelta(hours=48)
) -> DataFrame:
    """Build staging.stg_sales, then validate it and record the result with the run."""
    build_model(spark, folder, "stg_sales")
    result = validate_table(spark, "staging.stg_sales", "updated_at", now, max_age)
    root = storage.lakehouse_root(spark)
    result.withColumn("validated_at", F.lit(run_stamp()).cast("timestamp")).write.mode("append").parquet(f"{root}/audit/validations")
    return result


def write_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging.stg_sales and report files, rows and bytes of the stored table."""
    build_model(spark, folder, "stg_sales")
    return storage.write_stats(spark, "staging.stg_sales")


def order_totals_current(spark: SparkSession, folder: str) -> DataFrame:
    """The orders mart over current orders only (one version per order), stored and checked.

    Written as marts.order_totals_current, replacing it; not_null and unique
    customer_id run on the stored table and are recorded with the run.
    """
    from lakeshore.operators.latest import latest_orders

    root = storage.lakehouse_root(spark)
    at = run_stamp()
    totals = models.order_totals(latest_orders(raw.raw_orders(spark, folder)), stamps=False)
    stored = storage.materialize(totals, "marts.order_totals_current", root)
    checks = [C.not_null("customer_id"), C.unique("customer_id")]
    record_report(C.run_checks(stored, "order_totals_current", checks), root, f"{uuid.uuid4().hex}:order_totals_current", at)
    return stored
