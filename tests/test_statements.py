"""Every query that has a DuckDB statement returns the statement's rows."""

import pytest

from marginflow import jobs
from marginflow.statements import METRIC_VIEWS, statements
from tests.compare import assert_same_rows

ORDERED = {"cohort_window", "monthly_performance", "product_scorecard", "customer_segments", "channel_ranking", "campaign_ranking", "spend_curve", "event_timeline", "top_product_in_period", "annual_kpis", "revenue_leaders", "cohort_matrix", "top_campaigns", "product_risk", "margin_diagnosis"}


def _metric_views(spark, tables_dir, folder):
    """The metric views as tables, for statements that build on them; their own test is in test_economics."""
    for view in METRIC_VIEWS:
        getattr(jobs, view)(spark, tables_dir).write.mode("ignore").parquet(f"{folder}/{view}.parquet")
    return folder


@pytest.fixture(scope="module")
def views(spark, sf_mid, scratch_dir):
    return _metric_views(spark, sf_mid, f"{scratch_dir}/views")


@pytest.fixture(scope="module")
def odd_views(spark, odd_dir, scratch_dir):
    return _metric_views(spark, odd_dir, f"{scratch_dir}/odd-views")


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_statement(spark, sf_mid, views, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(df, sf_mid, statements()[name], ordered=name in ORDERED, views_dir=views)


@pytest.mark.parametrize(
    "name", ["subscription_summary", "cohort_monthly_retention", "attribute_ad_orders", "basket_affinity",
     "restate_closed_months", "reconcile_subscription_billing", "campaign_daily_pacing"]
)
def test_query_matches_statement_on_odd_rows(spark, odd_dir, odd_views, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, statements()[name], views_dir=odd_views)
