"""Loads, exports, compaction and the incremental table: round trips and laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.plans import build, files, incremental, loads
from lakeshore.sources import raw, storage
from tests.conftest import assert_rows_equal, rows_of

UTC = dt.timezone.utc


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up values chosen to break naive CSV handling.
    rows = [
        ("NA", 1.5, dt.datetime(2024, 1, 1, 1, 2, 3, 123456, tzinfo=UTC), dt.date(2024, 2, 29)),
        ("", None, None, None),
        (None, 2.0, None, None),
        ('comma, "quote" and\nnewline', 3.0, None, None),
        ("  leading and trailing  ", -0.25, None, None),
        ("Ünïcödé ✓", 1e-9, None, None),
        ("back\\slash", 7.0, None, None),
        ("\\N", 8.0, None, None),
        ("\\\\N", 9.0, None, None),
    ]
    schema = "s string, d double, t timestamp, day date"
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="csv-")
    report = loads.export_csv({"t": df}, out, at=dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)).collect()
    assert [(r["table_name"], r["file_name"], r["rows"], r["stamp"]) for r in report] == [
        ("t", "t_20260102_030405.csv", 9, "20260102_030405")
    ]
    back = loads.read_csv(spark, os.path.join(out, "t_20260102_030405.csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_marts_export_shares_one_stamp_and_counts_rows(spark, sf001):
    rows = loads.marts_csv_export(spark, sf001).collect()
    assert {r["table_name"] for r in rows} == {"orders", "customer_orders"}
    assert len({r["stamp"] for r in rows}) == 1
    by = {r["table_name"]: r for r in rows}
    assert by["orders"]["file_name"] == f"orders_{by['orders']['stamp']}.csv"
    assert by["orders"]["rows"] == spark.table("marts.orders").count()
    assert by["customer_orders"]["rows"] == spark.table("marts.customer_orders").count()


def test_load_raw_twice_doubles_and_rejects_bad_types(spark, sf001):
    root = storage.lakehouse_root(spark)
    target = f"{root}/raw_loads/test-{storage.new_version()}"
    first = {r["table_name"]: r for r in loads.load_raw_tables(spark, sf001, target).collect()}
    second = {r["table_name"]: r for r in loads.load_raw_tables(spark, sf001, target).collect()}
    for t, r in first.items():
        assert r["rows_after"] == r["rows_read"]
        assert second[t]["rows_after"] == 2 * r["rows_read"]
    bad = spark.createDataFrame([("O1", "not a date")], "order_id string, order_date string")
    with pytest.raises(loads.SchemaRejected):
        loads.conform(bad, schemas.RAW_ORDERS)
    widened = spark.createDataFrame([("S1", 3)], "sale_id string, quantity int").withColumn("quantity", F.col("quantity").cast("long"))
    with pytest.raises(loads.SchemaRejected):
        loads.conform(widened, schemas.RAW_SALES)


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    root = storage.lakehouse_root(spark)
    path = f"{root}/raw/many_files/{storage.new_version()}"
    sales = raw.raw_sales(spark, sf001)
    sales.repartition(40).write.parquet(path)
    storage.register(spark, "raw.many_files", path, root)
    report = files.compact(spark, "raw.many_files", target_bytes=files.TARGET_FILE_BYTES).first()
    assert report["files_before"] >= 40 and report["files_after"] == 1
    after = spark.table("raw.many_files")
    assert after.exceptAll(sales).count() == 0 and sales.exceptAll(after).count() == 0
    def nulls(d):
        return tuple(d.select([F.count_if(F.col(c).isNull()) for c in d.columns]).first())

    assert nulls(after) == nulls(sales)


def test_incremental_load_resumes_and_ignores_reruns(spark, sf001):
    root = tempfile.mkdtemp(prefix="incr-")
    store = incremental.load_incremental(spark, sf001, root, max_batches=3)
    assert store.applied_batches() == {1, 2, 3}
    incremental.load_incremental(spark, sf001, root, max_batches=4)
    final = incremental.load_incremental(spark, sf001, root).table()
    again = incremental.load_incremental(spark, sf001, root).table()
    one_go = incremental.load_incremental(spark, sf001, tempfile.mkdtemp(prefix="incr-")).table()
    assert_rows_equal(rows_of(final), rows_of(one_go), "spread over runs")
    assert_rows_equal(rows_of(again), rows_of(one_go), "rerun")
    fresh = incremental.IncrementalOrders.for_source(spark, sf001, root)
    assert fresh.applied_batches() == set(range(1, 13))
    q = fresh.quarantine()
    nulls = raw.order_updates(spark, sf001).where(F.col("order_id").isNull()).count()
    assert q.count() == nulls
    with pytest.raises(RuntimeError):
        fresh.create(raw.raw_orders(spark, sf001))


def test_upsert_batch_laws(spark, sf001):
    from lakeshore.operators.latest import latest_orders

    merged = incremental.upsert_order_batch(spark, sf001)
    target = latest_orders(raw.raw_orders(spark, sf001))
    updates = raw.order_updates(spark, sf001)
    first = updates.where(F.col("batch_id") == updates.agg(F.min("batch_id")).first()[0])
    src_keys = first.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    untouched = target.join(src_keys, "order_id", "left_anti")
    assert untouched.exceptAll(merged).count() == 0
    new = src_keys.join(target.select("order_id"), "order_id", "left_anti").count()
    assert merged.count() == target.count() + new


def test_validation_flags(spark, sf001):
    now = dt.datetime(2026, 1, 2, tzinfo=UTC)
    r = build.sales_validation(spark, sf001, now=now).first()
    assert r["database_exists"] and r["table_registered"] and r["validation_checks"] == 4
    assert r["row_count"] == raw.raw_sales(spark, sf001).count()
    assert r["fresh"] == (r["latest_update"] >= dt.datetime(2025, 12, 31))
    missing = build.validate_table(spark, "staging.no_such_table", "updated_at", now, dt.timedelta(hours=48)).first()
    assert not missing["table_registered"] and not missing["all_passed"]


def test_write_metrics_measure_files(spark, sf001):
    r = build.write_metrics(spark, sf001).first()
    assert r["table_name"] == "staging.stg_sales" and r["files"] >= 1 and r["bytes"] > 0
    assert r["rows"] == raw.raw_sales(spark, sf001).count()


def test_schema_conformance_statuses(spark):
    from pyspark.sql import types as T

    from lakeshore.plans.quality import conformance

    found = T.StructType([T.StructField("ORDER_ID", T.StringType()), T.StructField("amount", T.StringType()), T.StructField("extra", T.IntegerType())])
    rows = {r[1].lower(): r for r in conformance(schemas.RAW_ORDERS, found, "raw_orders")}
    assert rows["order_id"][4] == "ok"
    assert rows["amount"][4] == "mismatch" and rows["amount"][3] == "string"
    assert rows["customer_id"][4] == "missing" and rows["customer_id"][3] is None
    assert rows["extra"][4] == "extra" and rows["extra"][2] is None


def test_build_command_fails_when_a_model_fails(spark, odd):
    from lakeshore.__main__ import main

    assert main(["build", "--source", odd, "--lakehouse", storage.lakehouse_root(spark)]) == 1


def test_build_on_empty_tables_passes_every_check(spark):
    folder = tempfile.mkdtemp(prefix="empty-raw-")
    for name, schema in [
        ("raw_orders", schemas.RAW_ORDERS),
        ("raw_customers", schemas.RAW_CUSTOMERS),
        ("raw_sales", schemas.RAW_SALES),
    ]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    run = build.build_models(spark, folder)
    rows = {r["model"]: r for r in run.report.collect()}
    assert not run.failed
    assert all(r["status"] == "passed" and r["row_count"] == 0 and r["failures"] is None for r in rows.values())
    assert set(rows) == set(build.BUILD_ORDER)


def test_one_named_model_uses_stored_tables_and_errors_hide_nothing(spark, sf001, odd, monkeypatch):
    from lakeshore.__main__ import main

    build.stage_raw_orders(spark, sf001)
    build.stage_customers(spark, sf001)
    staged = storage.table_location(spark, "staging.stg_raw_orders")
    customers = spark.table("staging.stg_raw_orders").select("customer_id").distinct().count()
    # Another source folder: the named model must not read it.
    run = build.build_models(spark, odd, names=["orders"]).report.collect()
    assert [(r["model"], r["row_count"]) for r in run] == [("orders", customers)]
    assert storage.table_location(spark, "staging.stg_raw_orders") == staged
    with pytest.raises(ValueError):
        build.build_models(spark, sf001, names=["no_such_model"])

    def broken(*_):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(build.models, "order_totals", broken)
    report = {r["model"]: r for r in build.build_models(spark, sf001, names=["customer_orders", "orders"]).report.collect()}
    assert (report["orders"]["status"], report["orders"]["error"]) == ("failed", "made up for this test")
    assert report["customer_orders"]["row_count"] >= spark.table("staging.stg_raw_orders").count()
    assert main(["build", "--source", sf001, "--lakehouse", storage.lakehouse_root(spark), "--model", "orders"]) == 1


def test_a_table_stays_readable_while_it_is_rewritten(spark):
    import threading

    root = storage.lakehouse_root(spark)
    storage.materialize(spark.range(10), "staging.rewritten", root)
    done, faults = threading.Event(), []

    def read():
        while not done.is_set():
            try:
                spark.table("staging.rewritten").count()
            except Exception as error:
                faults.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(5):
        storage.materialize(spark.range(10 + n), "staging.rewritten", root)
    done.set()
    reader.join()
    assert not faults and spark.table("staging.rewritten").count() == 14
    wider = storage.materialize(spark.range(3).withColumn("more", F.lit("x")), "staging.rewritten", root)
    assert {tuple(r) for r in wider.collect()} == {(0, "x"), (1, "x"), (2, "x")}
    other = storage.materialize(spark.sql("select 'a' id"), "staging.rewritten", root)
    assert other.collect()[0]["id"] == "a"


def test_only_whole_json_lines_are_valid(spark):
    from lakeshore.plans import eventlog

    # Made-up log lines, some of them damaged on purpose.
    good = ['{"Event":"SparkListenerTaskEnd","Stage ID":1}', "[]", "5", '"text"', "null", '{"Event":"SparkListenerTaskEnd","Stage ID":"one"}']
    bad = ['{"Event":"x"} stray', '{"Event":"x"', "", "{} {}", "1,2", "1] x", "[1", None]
    log = spark.createDataFrame([("run", i, line) for i, line in enumerate(good + bad)], "app_id string, line_no long, line string")
    rows = eventlog.parse_events(log).orderBy("line_no").collect()
    assert [r["valid"] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert (rows[5]["event"], rows[5]["stage_id"]) == ("SparkListenerTaskEnd", None)
    assert tuple(eventlog.invalid_lines(log).first()) == ("run", len(good + bad), len(bad))
