"""Shared fixtures: one local Spark session, DuckDB views over the test tables, a result comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["raw_orders", "raw_customers", "raw_sales", "order_updates", "event_log", "data_files"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakeshore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lakeshore-test-ckpt-"))
    session.conf.set("lakeshore.lakehouse.dir", tempfile.mkdtemp(prefix="lakeshore-test-lake-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(spark_df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def assert_rows_equal(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{context}: row width {len(ra)} vs {len(re_)}"
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{context}: row {i} differs:\n  spark  {ra}\n  duckdb {re_}")


def assert_matches_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str, context: str = "") -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (
        f"{context}: columns {spark_df.columns} vs {rel.columns}"
    )
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert_rows_equal(rows_of(spark_df), expected, context)


def skewed_orders(spark, n):
    """Made-up staged orders: two of three rows belong to one customer, the others to every 37th id."""
    from pyspark.sql import functions as F

    return spark.range(n).select(
        F.format_string("T%07d", "id").alias("order_id"),
        F.when(F.col("id") % 3 > 0, "busy").otherwise(F.format_string("quiet-%d", F.col("id") % 37)).alias("customer_id"),
        F.to_date(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 50 * 86_400)).alias("order_date"),
        F.element_at(F.array(F.lit("pending"), F.lit("completed")), (F.col("id") % 2 + 1).cast("int")).alias("status"),
        ((F.col("id") * 31 % 977) / 4).alias("amount"),
        F.lit("EUR").alias("currency"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")).alias("updated_at"),
    )
