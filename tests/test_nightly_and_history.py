"""The nightly run publishes whole runs only; medians of earlier runs respect ties. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from lakeshore import schemas
from lakeshore.operators import checks
from lakeshore.plans import eventlog, nightly

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def landed(spark, tmp_path):
    rows = {
        "raw_orders": [("O1", "C1", AT.date(), "pending", 1.0, "USD", AT), ("O2", None, AT.date(), "pending", 2.0, "USD", AT)],
        "order_updates": [(1, AT, "O1", "C1", AT.date(), "completed", 3.0, "USD", AT), (1, AT, None, "C1", AT.date(), "", 3.0, "USD", AT)],
        "raw_customers": [("C1", "\\N", None, "NA", AT, AT)],
        "raw_sales": [],
    }
    for table, own in rows.items():
        spark.createDataFrame(own, schemas.DECLARED[table]).write.parquet(f"{tmp_path}/in/{table}.parquet")
    return tmp_path


def test_readers_see_whole_runs_only(spark, landed, monkeypatch):
    base = f"{landed}/state"
    assert nightly.released(spark, base) == {}
    report = {r.model: r for r in nightly.refresh(spark, f"{landed}/in", base).collect()}
    assert tuple(report["stg_raw_orders"])[1:] == (4, 2, 1, 3, 3, None) and report["customer_orders"].exported == 1
    first = nightly.released(spark, base)
    assert set(first) == set(report) and first["orders"].first()["total_amount"] == 3.0
    assert nightly.refresh(spark, f"{landed}/in", base).count() == 5
    again = nightly.released(spark, base)
    assert again["orders"].drop("etl_at", "dbt_updated_at").collect() == first["orders"].drop("etl_at", "dbt_updated_at").collect()

    failing = [checks.not_null("email")]
    model = nightly.build.MODELS["stg_raw_customers"]
    monkeypatch.setitem(nightly.build.MODELS, "stg_raw_customers", nightly.build.Model(model.name, model.layer, (), tuple(failing), model.build))
    report = {r.model: r for r in nightly.refresh(spark, f"{landed}/in", base).collect()}
    assert report["stg_raw_customers"].tests_passed == 0 and report["orders"].exported is None
    assert nightly.released(spark, base)["orders"].inputFiles() == again["orders"].inputFiles()


def test_runs_that_start_together_are_not_earlier():
    runs = pd.DataFrame({"started_ms": [5, 1, 5, 9, 2], "duration_ms": [10, 4, 30, 7, 8], "records": [0, 1, 2, 3, 4]})
    got = eventlog.with_usual(runs).sort_index()
    assert got["earlier_runs"].tolist() == [2, 0, 2, 4, 1]
    assert got["usual_ms"].fillna(-1).tolist() == [6, -1, 6, 9, 4]
    assert got["usual_records"].fillna(-1).tolist() == [2.5, -1, 2.5, 1.5, 1]
