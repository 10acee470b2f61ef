"""Operators on small hand-built rows, including NULLs, repeats and boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions import timestamps
from lakeshore.operators import checks as C
from lakeshore.operators.latest import latest_by
from lakeshore.operators.sequence import sequence_rows
from lakeshore.operators.upsert import MergeKeyError, merge_batches, upsert
from lakeshore.plans import models
from tests.conftest import assert_rows_equal, plan_text, rows_of, skewed_orders

UTC = dt.timezone.utc


def test_to_millis_rounds_half_up(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 1, 10, 0, 0, 123499, tzinfo=UTC),),
            (dt.datetime(2025, 1, 1, 10, 0, 0, 123500, tzinfo=UTC),),
            (dt.datetime(2025, 1, 1, 23, 59, 59, 999500, tzinfo=UTC),),
            (None,),
        ],
        "t timestamp",
    )
    got = [r[0] for r in df.select(timestamps.to_millis("t")).collect()]
    assert got == [
        dt.datetime(2025, 1, 1, 10, 0, 0, 123000),
        dt.datetime(2025, 1, 1, 10, 0, 0, 124000),
        dt.datetime(2025, 1, 2, 0, 0, 0),
        None,
    ]
    trunc = [r[0] for r in df.select(timestamps.to_millis("t", "truncate")).collect()]
    assert trunc[1] == dt.datetime(2025, 1, 1, 10, 0, 0, 123000)


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 7, 30, 0, 5, tzinfo=UTC),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.add(df.select(timestamps.local_time("t")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seen == {dt.datetime(2024, 3, 10, 14, 30, 0, 5)}


def test_latest_by_nulls_lowest_and_ties(spark):
    rows = [
        ("k", None, "z"),
        ("k", dt.datetime(2024, 1, 1), "a"),
        ("k", dt.datetime(2024, 1, 1), "b"),
        ("j", None, None),
        ("j", None, "x"),
        (None, dt.datetime(2030, 1, 1), "n"),
    ]
    df = spark.createDataFrame(rows, "id string, ts timestamp, v string")
    got = {r["id"]: r["v"] for r in latest_by(df, ["id"], ["ts", "v"]).collect()}
    assert got == {"k": "b", "j": "x"}


def test_checks_count_null_rows_and_duplicated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    rep = {r["check_type"]: r for r in C.run_checks(df, "m", [C.not_null("k"), C.unique("k")]).collect()}
    assert rep["not_null"]["failures"] == 2 and rep["unique"]["failures"] == 1
    assert not rep["not_null"]["passed"] and rep["unique"]["check_name"] == "unique_m_k"
    empty = spark.createDataFrame([], "k string")
    assert all(r["passed"] for r in C.run_checks(empty, "m", [C.not_null("k"), C.unique("k")]).collect())


def test_summary_lists_failed_checks_sorted(spark):
    df = spark.createDataFrame([("a", None), ("a", "x")], "k string, n string")
    rep = C.run_checks(df, "m", [C.unique("k"), C.not_null("n"), C.not_null("k")])
    s = C.summarize(rep).first()
    assert (s["test_count"], s["tests_passed"], s["failed_checks"]) == (3, 1, "not_null_m_n; unique_m_k")


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("d", 4)], "k string, v int")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    expect = {("a", 1), ("b", 20), ("c", 3), ("d", 4)}
    assert set(map(tuple, once.collect())) == expect == set(map(tuple, twice.collect()))


@pytest.mark.parametrize("bad", [[("b", 1), ("b", 2)], [(None, 1)]])
def test_upsert_rejects_null_or_repeated_keys(spark, bad):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(MergeKeyError):
        upsert(target, spark.createDataFrame(bad, "k string, v int"), ["k"])


def test_merge_batches_equals_one_batch_at_a_time(spark):
    cur = spark.createDataFrame([("a", 1, None), ("b", 5, None)], "k string, v int, batch_id long")
    b1 = spark.createDataFrame([("a", 9, 1), ("c", 1, 1), ("c", 2, 1)], "k string, v int, batch_id long")
    b2 = spark.createDataFrame([("a", 0, 2)], "k string, v int, batch_id long")
    def m(c, b):
        return merge_batches(c, b, ["k"], ["v"])

    all_at_once = m(cur, b1.unionByName(b2))
    step = m(m(cur, b1), b2)
    replay = m(step, b1)
    def rows(d):
        return sorted(map(tuple, d.select("k", "v").collect()))

    assert rows(all_at_once) == rows(step) == rows(replay) == [("a", 0), ("b", 5), ("c", 2)]


def test_merge_reads_the_target_once_and_keeps_one_row_per_key(spark):
    cur = spark.createDataFrame([("a", 1, None), ("a", 3, None), ("b", 2, None)], "k string, v int, batch_id long")
    merged = merge_batches(cur, spark.createDataFrame([("b", 9, 1)], "k string, v int, batch_id long"), ["k"], ["v"])
    assert sorted(map(tuple, merged.select("k", "v").collect())) == [("a", 3), ("b", 9)]
    large = spark.range(0, 1000).selectExpr("cast(id as string) as k", "cast(id as int) as v", "cast(null as long) as batch_id")
    assert plan_text(merge_batches(large, cur, ["k"], ["v"])).count("Range (0, 1000") == 1


def test_to_millis_is_exact_for_far_dates(spark):
    got = spark.sql("select timestamp_micros(9100000000000499) t, timestamp_micros(9100000000000500) u, timestamp_micros(-1501) v")
    rounded = got.select(*[F.unix_micros(timestamps.to_millis(c)) for c in "tuv"]).first()
    assert tuple(rounded) == (9100000000000000, 9100000000001000, -2000)


def test_ranged_sequence_matches_window_on_a_hot_key(spark):
    gen = skewed_orders(spark, 20_000)
    rows = gen.select("order_id", "customer_id", "order_date", "amount")
    a = sequence_rows(rows, ["customer_id"], ["order_date", "amount", "order_id"], method="ranged", slices=16)
    b = sequence_rows(rows, ["customer_id"], ["order_date", "amount", "order_id"], method="window")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ranged_sequence_splits_copies_and_handles_nulls(spark):
    # Made-up rows: a key holding a third of all rows as identical copies, NULL keys and NULL order values.
    df = spark.range(0, 12_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string")))
        .alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 13).alias("a"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 7).cast("double").alias("b"),
    )
    a = sequence_rows(df, ["k"], ["a", "b"], method="ranged", slices=12)
    b = sequence_rows(df, ["k"], ["a", "b"], method="window")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ranged_sequence_of_more_slices_than_rows_and_of_no_rows(spark):
    few = spark.createDataFrame([("b", 2), ("a", None), ("a", 1)], "k string, v int")
    got = sequence_rows(few, ["k"], [("v", "desc")], slices=50)
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 1, 1), ("a", None, 2), ("b", 2, 1)]
    assert sequence_rows(few.where("false"), [], ["v"]).collect() == []


def test_ranged_global_rank_with_descending_order(spark):
    g = spark.range(0, 3000).select(
        (F.col("id") % 7).alias("rows"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id").cast("string")).alias("c")
    )
    a = sequence_rows(g, [], [("rows", "desc"), "c"], method="ranged", slices=8)
    b = sequence_rows(g, [], [("rows", "desc"), "c"], method="window")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_both_forms_of_the_orders_mart_agree(spark):
    gen = skewed_orders(spark, 30_000)
    plain = models.order_totals(gen, stamps=False)
    windowed = models.order_totals(gen, with_window=True, stamps=False)
    assert_rows_equal(rows_of(windowed), rows_of(plain), "orders mart forms")
    assert "Window" not in plan_text(plain)


def test_hand_checked_sample_orders(spark):
    # Made-up orders whose totals are worked out by hand.
    orders = spark.createDataFrame(
        [
            ("T1", "east", dt.date(2025, 6, 2), "pending", 12.5, "EUR", None),
            ("T2", "east", dt.date(2025, 6, 2), "pending", 7.25, "EUR", None),
            ("T3", "west", None, None, None, None, None),
            ("T4", "east", dt.date(2025, 5, 9), "completed", -1.75, "USD", None),
        ],
        schemas.RAW_ORDERS,
    )
    got = {r["customer_id"]: r for r in models.order_totals(orders, stamps=False).collect()}
    assert got["east"]["order_count"] == 3 and got["east"]["max_order_seq"] == 3
    assert got["east"]["total_amount"] == pytest.approx(18.0) and got["east"]["avg_amount"] == pytest.approx(6.0)
    assert got["west"]["order_count"] == 1 and got["west"]["total_amount"] is None
    amounts = spark.createDataFrame([("x", 10.0), ("x", None)], "customer_id string, amount double").withColumn(
        "order_date", F.lit(None).cast("date")
    )
    r = models.order_totals(amounts, stamps=False).first()
    assert (r["order_count"], r["total_amount"], r["avg_amount"]) == (2, 10.0, 10.0)


def test_left_join_keeps_unmatched_and_doubles_repeated_customers(spark):
    # Made-up orders and customers: one customer listed twice, one order without a customer.
    orders = spark.createDataFrame(
        [("O1", "C1", None, None, 1.0, None, None), ("O2", None, None, None, 2.0, None, None), ("O3", "C9", None, None, 3.0, None, None)],
        schemas.RAW_ORDERS,
    )
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x.example", "NA", None, None), ("C1", "Ann", "b@x.example", "NA", None, None)], schemas.RAW_CUSTOMERS
    )
    out = models.customer_orders(orders, customers, stamp=False)
    assert out.count() == 4
    assert out.where(F.col("customer_name").isNull()).count() == 2
