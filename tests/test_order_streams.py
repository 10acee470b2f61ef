"""Order streams on small made-up batches: restarts, new checkpoints and late rows."""

from __future__ import annotations

import datetime as dt

from lakeshore import schemas
from lakeshore.streaming import upserts, windows
from lakeshore.streaming.sources import file_stream


def land(spark, folder, batch, rows):
    """One file per batch; a row is (order_id, hours after the first of March 2026, amount)."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    full = [(batch, start, key, "c", start.date(), "pending", amount, "EUR", start + dt.timedelta(hours=h)) for key, h, amount in rows]
    spark.createDataFrame(full, schemas.ORDER_UPDATES).coalesce(1).write.parquet(f"{folder}/batch-{batch:03d}")


def test_a_new_checkpoint_applies_new_batches(spark, tmp_path):
    landing, orders = str(tmp_path / "landing"), spark.createDataFrame([], schemas.RAW_ORDERS)

    def merged(checkpoint):
        stream = file_stream(spark, f"{landing}/batch-*", schemas.ORDER_UPDATES)
        table = upserts.merge_update_stream(spark, orders, stream, str(tmp_path / "table"), str(tmp_path / checkpoint))
        return {r.order_id: r.amount for r in table.collect()}

    land(spark, landing, 1, [("a", 0, 1.0), (None, 0, 5.0)])
    assert merged("first") == {"a": 1.0}
    land(spark, landing, 2, [("a", 1, 2.0), ("b", 1, 3.0), (None, 1, 6.0)])
    assert merged("second") == {"a": 2.0, "b": 3.0}
    assert merged("first") == {"a": 2.0, "b": 3.0}
    assert sorted(r.amount for r in upserts.quarantined(spark, str(tmp_path / "table")).collect()) == [5.0, 6.0]


def test_daily_counts_drop_late_rows_also_after_a_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def counted():
        stream = file_stream(spark, f"{landing}/batch-*", schemas.ORDER_UPDATES)
        report = windows.daily_change_report(spark, stream, str(tmp_path / "report"), str(tmp_path / "checkpoint"))
        return {(r.window_start.day, r.changes, r.amount) for r in report.collect()}

    land(spark, landing, 1, [("a", 1, 1.0), ("b", 50, 2.0)])
    assert counted() == {(1, 1, 1.0), (3, 1, 2.0)}
    land(spark, landing, 2, [("late", 2, 9.0), ("open", 30, 4.0), ("b", 51, None)])
    assert counted() == {(1, 1, 1.0), (2, 1, 4.0), (3, 2, 2.0)}
