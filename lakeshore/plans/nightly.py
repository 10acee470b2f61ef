"""The nightly run: quarantine, merge, build, check, export, and only then show readers the new tables.

All five models of a run are written beside the old ones. One row in the release log then makes them
current together, so whoever reads through ``released`` never sees marts of different runs. If a check
fails, nothing is exported or released, and the report says which model failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import checks as C
from lakeshore.operators.latest import latest_customers, latest_sales
from lakeshore.plans import build, loads, models
from lakeshore.plans.incremental import IncrementalOrders, source_tag
from lakeshore.sources import raw, storage

#: Columns of the raw tables that must not be NULL, and the staging model that each table feeds.
REQUIRED = {
    "raw_orders": ("stg_raw_orders", ["order_id", "customer_id"]),
    "order_updates": ("stg_raw_orders", ["order_id", "customer_id"]),
    "raw_customers": ("stg_raw_customers", ["customer_id", "customer_name"]),
    "raw_sales": ("stg_sales", ["sale_id", "product_id", "customer_id"]),
}
MARTS = ["orders", "customer_orders"]
RELEASE = "version string, tables map<string,string>"
REPORT = "model string, received long, quarantined long, row_count long, test_count int, tests_passed int, exported long"


def released(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five models of the last released run, by name; empty before the first one."""
    spark.createDataFrame([], RELEASE).write.mode("ignore").parquet(f"{base}/releases")
    last = spark.read.schema(RELEASE).parquet(f"{base}/releases").orderBy(F.desc("version")).first()
    return {name: spark.read.parquet(path) for name, path in last["tables"].items()} if last else {}


def refresh(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """One run over the landed tables of `folder`; `base` keeps the merged orders, tables, exports and releases."""
    at, version = build.run_stamp(), storage.new_version()
    received, quarantined, clean = dict.fromkeys(build.BUILD_ORDER, 0), dict.fromkeys(build.BUILD_ORDER, 0), {}
    for table, (model, keys) in REQUIRED.items():
        rows = raw.read_table(spark, folder, table)
        path = f"{base}/quarantine/{version}/{table}"
        build.null_key_rows(rows, keys).withColumn("source_table", F.lit(table)).write.parquet(path)
        received[model] += rows.count()
        quarantined[model] += spark.read.parquet(path).count()
        clean[table] = rows.dropna(subset=keys)

    orders = IncrementalOrders(spark, f"{base}/orders")
    if not orders.store.exists:
        orders.create(clean["raw_orders"])
    orders.merge(clean["order_updates"])

    tables: dict[str, str] = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        tables[name] = f"{base}/tables/{version}/{name}"
        rows.write.parquet(tables[name])
        return spark.read.parquet(tables[name])

    stored = {
        "stg_raw_orders": store("stg_raw_orders", models.stage_raw_orders(orders.table(), at)),
        "stg_raw_customers": store("stg_raw_customers", models.stage_customers(latest_customers(clean["raw_customers"]), at)),
        "stg_sales": store("stg_sales", models.stage_sales(latest_sales(clean["raw_sales"]))),
    }
    stored["orders"] = store("orders", models.order_totals(stored["stg_raw_orders"], at))
    stored["customer_orders"] = store("customer_orders", models.customer_orders(stored["stg_raw_orders"], stored["stg_raw_customers"], at))
    counts = {name: table.count() for name, table in stored.items()}
    reports = {name: C.run_checks(table, name, build.MODELS[name].checks).select("passed").collect() for name, table in stored.items()}

    exported = {}
    if all(r["passed"] for report in reports.values() for r in report):
        files = loads.export_csv({name: stored[name] for name in MARTS}, f"{base}/exports/{version}", at)
        exported = {r["table_name"]: r["rows"] for r in files.collect()}
        released(spark, base)  # creates the log
        spark.createDataFrame([(version, tables)], RELEASE).write.mode("append").parquet(f"{base}/releases")
    received |= dict.fromkeys(MARTS, counts["stg_raw_orders"])
    return spark.createDataFrame(
        [(n, received[n], quarantined[n], counts[n], len(reports[n]), sum(r["passed"] for r in reports[n]), exported.get(n)) for n in build.BUILD_ORDER], REPORT
    )


def nightly_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly refresh for the landed tables; one report row per model."""
    return refresh(spark, folder, f"{storage.lakehouse_root(spark)}/nightly/{source_tag(folder)}")
