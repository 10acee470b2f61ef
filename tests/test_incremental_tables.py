"""The bucketed orders table, its mart, withdrawn batches and as-of joins: laws on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators.asof import join_as_of
from lakeshore.plans import incremental, order_mart
from lakeshore.sources import buckets, raw
from tests.conftest import assert_matches_sql, assert_rows_equal, duck_for, plan_text, rows_of

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
TOTALS = ["customer_id", "order_count", "total_amount", "avg_amount", "max_order_seq", "last_batch_id"]


def order(i: int, customer: str | None, amount: float = 1.0, day: int = 0) -> tuple:
    return (f"O{i}", customer, DAY.date(), "pending", amount, "USD", DAY + dt.timedelta(days=day))


def updates(spark, *rows: tuple) -> object:
    return spark.createDataFrame([(batch, DAY, *row) for batch, row in rows], schemas.ORDER_UPDATES)


@pytest.fixture
def orders(spark, tmp_path):
    store = incremental.IncrementalOrders(spark, str(tmp_path / "orders"))
    store.create(spark.createDataFrame([order(i, f"C{i % 7}") for i in range(300)], schemas.RAW_ORDERS))
    return store


def test_a_batch_rewrites_only_its_buckets(spark, orders):
    before = dict(orders.store.places)
    orders.merge(updates(spark, (1, order(3, "C3", 9.0))))
    changed = [b for b, place in orders.store.places.items() if place != before[b]]
    assert len(before) == buckets.FEWEST and len(changed) == 1
    assert orders.table().count() == 300 and orders.table().where("order_id = 'O3'").first()["amount"] == 9.0
    again = incremental.IncrementalOrders(spark, orders.base)
    assert again.store.places == orders.store.places and again.store.seq == 1
    assert {r.failures for r in again.check_results().collect()} == {0}


def test_an_uncommitted_merge_leaves_nothing_behind(spark, orders, monkeypatch):
    batch = updates(spark, (1, order(3, "C3", 9.0)), (1, (None, *order(0, "C0")[1:])))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(orders.store, "commit", stop)
        with pytest.raises(InterruptedError):
            orders.merge_rows(batch, "run", [1])
    orders = incremental.IncrementalOrders(spark, orders.base)
    assert orders.table().where("amount = 9").count() == orders.quarantine().count() == 0
    assert orders.merge_rows(batch, "run", [1]) and not orders.merge_rows(batch, "run", [1])
    assert orders.table().where("amount = 9").count() == orders.quarantine().count() == 1


def test_a_withdrawn_batch_stays_out(spark, orders):
    rows = [(1, order(3, "C3", 9.0)), (2, order(3, "C4", 8.0)), (2, order(900, "C9")), (2, order(5, "C5", 7.0)), (3, order(5, "C5", 6.0))]
    orders.merge(updates(spark, *rows))
    report = {r.order_id: r for r in orders.withdraw(2).collect()}
    assert {k: (r.action, r.withdrawn_amount, r.amount) for k, r in report.items()} == {"O3": ("restored", 8.0, 9.0), "O900": ("removed", 1.0, None)}
    for _ in range(2):
        orders = incremental.IncrementalOrders(spark, orders.base)
        assert orders.merge(updates(spark, *rows)) == []
        orders.merge_rows(updates(spark, rows[1]), "another stream", [2])
        assert {r.order_id for r in orders.withdraw(2).collect()} == set(report)
        amounts = {r.order_id: r.amount for r in orders.table().collect()}
        assert len(amounts) == 300 and (amounts["O3"], amounts["O5"]) == (9.0, 6.0)
    assert orders.withdraw(77).count() == 0
    orders.withdraw(1)
    assert orders.table().where("order_id = 'O3'").first()["amount"] == 1.0


def test_corrected_table_never_had_the_batch(spark, odd, tmp_path):
    raw_orders, all_updates = raw.raw_orders(spark, odd), raw.order_updates(spark, odd)
    tables = [incremental.IncrementalOrders(spark, f"{tmp_path}/{name}") for name in ("corrected", "never")]
    for store in tables:
        store.create(raw_orders)
    tables[0].merge(all_updates)
    tables[0].withdraw(6)
    tables[1].merge(all_updates.where("batch_id != 6"))
    assert_rows_equal(*[rows_of(t.table()) for t in tables], "without the batch")


def test_mart_computes_only_touched_customers(spark, orders, tmp_path):
    mart = order_mart.OrderMart(spark, str(tmp_path / "mart"))
    assert mart.refresh(orders) and not mart.refresh(orders)
    first = {r.customer_id: r for r in mart.table().collect()}
    orders.merge(updates(spark, (1, order(3, "new", 5.0)), (1, order(900, None))))
    assert mart.refresh(orders)
    second = {r.customer_id: r for r in mart.table().collect()}
    assert {c for c in second if second[c] != first.get(c)} == {"C3", "new", None}
    assert second["C3"].order_count == first["C3"].order_count - 1 and second["C3"].last_batch_id == second["new"].last_batch_id == 1
    assert second["C3"].etl_at > first["C3"].etl_at == second["C4"].etl_at
    orders.merge(updates(spark, (2, order(3, "C3"))))
    mart.refresh(orders)
    assert "new" not in {r.customer_id for r in mart.table().collect()}
    orders.withdraw(2)
    mart.refresh(orders)
    assert mart.table().where("customer_id = 'new'").first()["last_batch_id"] == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_equals_fresh_totals(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    for batches in (0, 2, 5, None):  # spread over runs, the mart falling behind now and then
        orders = incremental.load_incremental(spark, folder, str(tmp_path), max_batches=batches)
        if batches != 2:
            order_mart.OrderMart(spark, f"{tmp_path}/mart").refresh(orders)
    mart = order_mart.OrderMart(spark, f"{tmp_path}/mart")
    assert_matches_sql(mart.table().select(*TOTALS), duck_for(folder), order_mart.TOTALS_SQL, which)
    assert_matches_sql(order_mart.orders_mart_incremental(spark, folder).select(*TOTALS), duck_for(folder), order_mart.TOTALS_SQL, which)


@pytest.mark.parametrize("slices", [1, 3, 50])
def test_as_of_join_carries_versions_across_slices(spark, slices):
    versions = [("busy", t, f"v{t}") for t in (100, 101, 700)] + [("late", 500, "v"), (None, 1, "v"), ("busy", None, "v")]
    rows = [("busy", t) for t in range(0, 1000, 2)] * 3 + [("late", 499), ("late", 500), ("unknown", 5), (None, 5), ("busy", None)]
    want = sorted(repr((k, t, max(((s, v) for c, s, v in versions if None not in (k, t, s) and c == k and s <= t), default=(None, None)))) for k, t in rows)
    left = spark.createDataFrame(rows, "key string, time long").select("key", F.col("time").alias("at"))
    right = spark.createDataFrame(versions, "key string, since long, name string")
    got = join_as_of(left, right, "key", "at", "since", ["since", "name"], slices).collect()
    assert sorted(repr((r.key, r.at, (r.since, r.name))) for r in got) == want


def test_a_new_table_moves_its_rows_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(incremental.IncrementalOrders, "_publish", lambda self, rows, *_: written.append(rows))
    incremental.IncrementalOrders(spark, str(tmp_path)).create(spark.createDataFrame([order(1, "C1"), order(1, "C2", day=1)], schemas.RAW_ORDERS))
    assert plan_text(written[0]).count("Exchange hashpartitioning") == 1
