"""Every job of the package by name, each a function of (spark, folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshore.plans import (
    build,
    current,
    customer_history,
    eventlog,
    files,
    history,
    identity,
    incremental,
    loads,
    nightly,
    order_mart,
    orders,
    quality,
    risk,
    segments,
    skew,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "latest_customers": current.latest_customers,
    "latest_orders": current.latest_orders,
    "latest_sales": current.latest_sales,
    "customer_history": customer_history.customer_history,
    "customer_orders_latest": current.customer_orders_latest,
    "orphan_orders": current.orphan_orders,
    "customers_without_orders": current.customers_without_orders,
    "region_order_totals": current.region_order_totals,
    "daily_order_totals": current.daily_order_totals,
    "status_order_totals": current.status_order_totals,
    "customer_order_span": current.customer_order_span,
    "top_customers_by_amount": current.top_customers_by_amount,
    "customer_status_mix": current.customer_status_mix,
    "monthly_region_sales": current.monthly_region_sales,
    "top_products_by_revenue": current.top_products_by_revenue,
    "product_returns": current.product_returns,
    "customer_sales_and_orders": current.customer_sales_and_orders,
    "sales_amount_mismatches": current.sales_amount_mismatches,
    "sales_region_conflicts": current.sales_region_conflicts,
    "order_version_changes": history.order_version_changes,
    "status_transitions": history.status_transitions,
    "orders_as_of": history.orders_as_of,
    "append_evolving_orders": history.append_evolving_orders,
    "late_update_rows": history.late_update_rows,
    "orders_with_customer_at_the_time": customer_history.orders_with_customer_at_the_time,
    "orders_mart_incremental": order_mart.orders_mart_incremental,
    "withdraw_update_batch": incremental.withdraw_update_batch,
    "golden_customers": identity.golden_customers,
    "customer_retention_cohorts": segments.customer_retention_cohorts,
    "model_run_regressions": eventlog.model_run_regressions,
    "nightly_marts_refresh": nightly.nightly_marts_refresh,
    "upsert_order_batch": incremental.upsert_order_batch,
    "incremental_orders_load": incremental.incremental_orders_load,
    "batch_load_audit": incremental.batch_load_audit,
    "order_updates_quarantine_report": incremental.order_updates_quarantine_report,
    "stage_raw_orders": build.stage_raw_orders,
    "stage_customers": build.stage_customers,
    "stage_sales": build.stage_sales,
    "order_totals_mart": build.order_totals_mart,
    "order_totals_current": build.order_totals_current,
    "customer_orders_mart": build.customer_orders_mart,
    "build_all_models": build.build_all_models,
    "build_named_models": build.build_named_models,
    "check_report": build.check_report,
    "check_summary": build.check_summary,
    "duplicate_key_values": build.duplicate_key_values,
    "sales_null_key_rows": build.sales_null_key_rows,
    "sales_validation": build.sales_validation,
    "write_metrics": build.write_metrics,
    "order_sequence": orders.order_sequence,
    "order_local_times": orders.order_local_times,
    "order_totals_numbered": orders.order_totals_numbered,
    "raw_table_profile": quality.raw_table_profile,
    "schema_conformance_report": quality.schema_conformance_report,
    "repeated_raw_rows": quality.repeated_raw_rows,
    "raw_table_freshness": quality.raw_table_freshness,
    "stage_skew_report": eventlog.stage_skew_report,
    "stage_attempt_retries": eventlog.stage_attempt_retries,
    "app_run_summary": eventlog.app_run_summary,
    "slowest_tasks": eventlog.slowest_tasks,
    "executor_busy_time": eventlog.executor_busy_time,
    "table_file_stats": files.table_file_stats,
    "small_file_report": files.small_file_report,
    "compaction_plan": files.compaction_plan,
    "compact_table": files.compact_table,
    "load_raw_tables": loads.load_raw_tables,
    "marts_csv_export": loads.marts_csv_export,
    "key_skew_profile": skew.key_skew_profile,
    "hot_customer_daily_share": skew.hot_customer_daily_share,
    "approx_hot_customers": skew.approx_hot_customers,
    "approx_distinct_customers_by_month": skew.approx_distinct_customers_by_month,
    "approx_amount_quantiles": skew.approx_amount_quantiles,
    "customer_identity_clusters": identity.customer_identity_clusters,
    "customer_spend_segments": segments.customer_spend_segments,
    "cancellation_risk_model": risk.cancellation_risk_model,
}
