"""Physical-plan properties: no needless shuffles, no Python in report jobs, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from lakeshore.plans import current, eventlog, files, history, models, quality, skew
from lakeshore.sources import raw
from tests.conftest import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: models.stage_raw_orders(raw.raw_orders(s, f)),
        lambda s, f: models.stage_customers(raw.raw_customers(s, f)),
        lambda s, f: models.stage_sales(raw.raw_sales(s, f)),
    ],
)
def test_staging_does_not_shuffle(spark, sf001, build):
    assert "Exchange" not in plan_text(build(spark, sf001))


def test_default_orders_mart_has_no_window(spark, sf001):
    plan = plan_text(models.order_totals(raw.raw_orders(spark, sf001)))
    assert "Window" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        current.region_order_totals, current.customer_sales_and_orders, current.top_products_by_revenue,
        history.status_transitions, quality.raw_table_profile, eventlog.stage_skew_report, files.compaction_plan,
        skew.approx_amount_quantiles,
    ],
)
def test_report_jobs_stay_on_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_as_of_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(history.orders_as_of(spark, sf001))
    assert plan.count("LessThanOrEqual(updated_at") == 2


def test_mismatch_report_reads_only_its_columns(spark, sf001):
    plan = plan_text(current.sales_amount_mismatches(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"sale_id", "quantity", "unit_price", "total_amount"}
    assert "IsNotNull(quantity)" in plan


def test_history_is_shuffled_once(spark, sf001):
    for job in (history.order_version_changes, history.status_transitions):
        plan = plan_text(job(spark, sf001))
        assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1
