"""Jobs other than the current-state reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from lakeshore.plans import build, customer_history, files, history, loads, orders, reference
from tests.conftest import assert_matches_sql, duck_for


@pytest.mark.parametrize(
    "name,sql",
    [
        ("stage_raw_orders", "SELECT * FROM raw_orders"),
        ("stage_customers", "SELECT * FROM raw_customers"),
    ],
)
def test_staged_rows_are_the_raw_rows(spark, sf001, name, sql):
    stored = getattr(build, name)(spark, sf001)
    assert stored.columns[-1] == "etl_at"
    assert stored.select("etl_at").distinct().count() == 1
    assert_matches_sql(stored.drop("etl_at"), duck_for(sf001), sql, name)


def test_order_totals_mart_over_staged_orders(spark, sf001):
    mart = build.order_totals_mart(spark, sf001)
    assert mart.columns == [
        "customer_id", "order_count", "total_amount", "avg_amount", "max_order_seq", "dbt_updated_at", "etl_at",
    ]
    sql = """SELECT customer_id, count(*)::BIGINT, sum(amount), avg(amount), count(*)::INTEGER FROM raw_orders GROUP BY 1"""
    con = duck_for(sf001)
    from tests.conftest import assert_rows_equal, rows_of

    assert_rows_equal(rows_of(mart.drop("dbt_updated_at", "etl_at")), con.sql(sql).fetchall(), "orders mart")
    stamps = mart.select("dbt_updated_at", "etl_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == stamps[0][1]


def test_customer_orders_mart_is_a_left_join(spark, sf001):
    mart = build.customer_orders_mart(spark, sf001)
    sql = """SELECT o.order_id, o.customer_id, c.customer_name, c.email, c.region, o.order_date, o.status, o.amount,
                    o.currency, o.updated_at
             FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id"""
    assert_matches_sql(mart.drop("etl_at").toDF(*[c for c in mart.columns if c != "etl_at"]), duck_for(sf001), sql.replace("c.email,", "c.email AS customer_email,").replace("c.region,", "c.region AS customer_region,"), "customer_orders")


def test_current_versions_are_the_latest_customers(spark, sf001):
    from lakeshore.plans import current

    hist = customer_history.customer_history(spark, sf001)
    cur = hist.where("is_current").select(
        "customer_id", "customer_name", "email", "region", "created_at", hist["valid_from"].alias("updated_at")
    )
    latest = current.latest_customers(spark, sf001)
    assert cur.exceptAll(latest).count() == 0 and latest.exceptAll(cur).count() == 0
