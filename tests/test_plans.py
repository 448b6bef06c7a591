"""Physical plans stay inside the JVM and never pair rows blindly.

Every read-only job is planned at the smallest scale and its physical plan is
checked for Python evaluation nodes, Cartesian products and nested-loop
joins, which would not survive large inputs.
"""

import inspect
import re
import tempfile

import pytest

from marginflow import jobs
from marginflow.plans import dashboard
from marginflow.plans.dashboard import dashboard_document
from marginflow.plans.publish import METRIC_VIEWS
from marginflow.plans.validation import check_plans
from marginflow.sources.snapshot import write_snapshot
from marginflow.sources.tables import Tables

WRITING_JOBS = {
    "ingest_raw_tables", "publish_metric_layer", "export_dashboard_snapshot", "run_data_validation",
    "quarantine_raw_rows", "merge_ad_restatements", "upsert_order_lines", "stream_daily_sales",
    "stream_refund_ledger", "reconcile_subscription_billing", "forecast_customer_ltv",
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _read_only_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in WRITING_JOBS:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            yield name


@pytest.mark.parametrize("name", sorted(_read_only_jobs()))
def test_plan_has_no_python_or_pairing_nodes(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark, sf_small):
    df = jobs.daily_business_metrics(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "refund_reason" not in plan and "fee_type" not in plan
    filtered = jobs.top_product_in_period(spark, sf_small)
    assert "PushedFilters" in filtered._jdf.queryExecution().executedPlan().toString()


def _below(plan, node):
    """The plan parts under every operator whose text holds ``node``."""
    lines = [line for line in plan.splitlines() if line.strip()]
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    for at, line in enumerate(lines):
        if node in line:
            end = next((i for i in range(at + 1, len(lines)) if depth(lines[i]) <= depth(line)), len(lines))
            yield "\n".join(lines[at + 1 : end])


def test_one_month_moves_only_its_own_rows(spark, sf_small):
    """Lines, refunds, fees and costs meet the month's orders before any exchange."""
    plan = jobs.top_product_in_period(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for amount in ("net_revenue_before_refunds", "refund_amount", "fee_amount", "cogs_amount"):
        moved = [part for part in _below(plan, "Exchange hashpartitioning(order_item_id") if f"{amount}#" in part]
        assert moved and all("LeftSemi, BuildRight" in part for part in moved)


def test_priced_lines_never_move_by_customer(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.price_order_lines(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_customer = list(_below(plan, "Exchange hashpartitioning(customer_id"))
    assert by_customer and not any("order_item_id" in part for part in by_customer)


GROWING = (
    "score_churn_risk", "publish_metric_layer", "customer_value", "cohort_monthly_retention", "subscription_summary", "check_order_customers",
)


@pytest.mark.parametrize("name", GROWING)
def test_customers_orders_and_lines_are_never_sent_whole(spark, sf_small, name):
    _joins_by_key(getattr(jobs, name)(spark, sf_small))


def _joins_by_key(df):
    """Only ids of growing tables are bigint, so no broadcast may have such a key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"BroadcastMode\(List\(input\[\d+, bigint", plan)


def test_dashboard_never_sends_customers_orders_and_lines_whole(spark, sf_small):
    _joins_by_key(dashboard_document(spark, Tables(spark, sf_small), "C0000001"))


def test_exported_document_only_joins_stored_marts(spark, sf_small, monkeypatch):
    documents = []
    monkeypatch.setattr(dashboard, "write_snapshot", lambda df, path: documents.append(df) or write_snapshot(df, path))
    out = tempfile.mkdtemp(prefix="snap-") + "/dashboard.json"
    dashboard.export_dashboard_snapshot(spark, sf_small, out, "C0000001")
    plan = documents[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "hashpartitioning" not in plan


def test_published_views_are_counted_alone(spark, sf_small):
    plan = jobs.publish_metric_layer(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("AdaptiveSparkPlan") > len(METRIC_VIEWS)


def test_validation_never_sends_customers_orders_and_lines_whole(spark, sf_small):
    tables = Tables(spark, sf_small)
    for name, build in check_plans(tables, jobs.default_validation_subjects(tables)).items():
        plan = build()._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"BroadcastMode\(List\(input\[\d+, bigint", plan), name


@pytest.mark.parametrize("name", ["daily_business_metrics", "product_daily_metrics"])
def test_daily_totals_keep_no_sums_per_order(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "order_date" in plan and not re.search(r"HashAggregate\(keys=\[order_id#\d+L, order_date", plan)
