"""Jobs: each function reads the raw tables of a folder and returns one result.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the
whole tables; nothing is collected except, where a job needs a subject
campaign and none is given, the lowest campaign ids of the campaign
dimension.  Parameters take their documented default values; call the
operator functions directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions.columns import date_lit
from marginflow.functions.dedupe import of_orders
from marginflow.operators import acquisition as acq
from marginflow.operators import checks
from marginflow.operators import cohorts
from marginflow.operators import derive
from marginflow.operators import economics as econ
from marginflow.operators import subscriptions as subs
from marginflow.plans import insights, metrics, reports
from marginflow.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def v1_of(t: Tables) -> DataFrame:
    return econ.order_item_economics(
        t.fact_order_items, t.fact_orders, t.fact_refunds, t.fact_amazon_fees, t.fact_cogs
    )


def v2_of(t: Tables, v1: DataFrame | None = None) -> DataFrame:
    return econ.daily_business_metrics(v1 if v1 is not None else v1_of(t), t.fact_ad_performance)


def v3_of(t: Tables, v1: DataFrame | None = None) -> DataFrame:
    return econ.product_daily_metrics(v1 if v1 is not None else v1_of(t), t.fact_ad_performance)


def v4_of(t: Tables, v1: DataFrame | None = None) -> DataFrame:
    return econ.customer_value(
        v1 if v1 is not None else v1_of(t), t.dim_customers, t.fact_customer_acquisition
    )


def v5_of(t: Tables, v4: DataFrame | None = None) -> DataFrame:
    return acq.acquisition_channel_metrics(v4 if v4 is not None else v4_of(t))


def v6_of(t: Tables, v4: DataFrame | None = None) -> DataFrame:
    return acq.acquisition_campaign_metrics(v4 if v4 is not None else v4_of(t))


def v7_of(t: Tables) -> DataFrame:
    return cohorts.cohort_monthly_retention(t.dim_customers, t.fact_orders)


def v8_of(t: Tables) -> DataFrame:
    return acq.campaign_weekly_metrics(t.fact_ad_performance, t.dim_campaigns)


def v9_of(t: Tables, v1: DataFrame | None = None) -> DataFrame:
    return subs.subscription_summary(
        v1 if v1 is not None else v1_of(t), t.dim_customers, t.fact_subscriptions
    )


def r2_of(t: Tables, v3: DataFrame | None = None) -> DataFrame:
    return reports.product_scorecard(v3 if v3 is not None else v3_of(t), t.dim_products)


def r3_of(t: Tables, v4: DataFrame | None = None) -> DataFrame:
    return reports.customer_segments(v4 if v4 is not None else v4_of(t))


def r5_of(t: Tables, v4: DataFrame | None = None) -> DataFrame:
    return reports.campaign_ranking(v6_of(t, v4), t.dim_campaigns)


def signals_of(t: Tables) -> DataFrame:
    v1 = v1_of(t)
    v4 = v4_of(t, v1)
    return insights.analyst_signals(r2_of(t, v3_of(t, v1)), r3_of(t, v4), r5_of(t, v4))


def campaign_subjects(t: Tables, n: int = 2) -> list[str | None]:
    """The ``n`` lowest campaign ids, padded with the last one (or None).

    Used as default subjects of campaign comparisons; a bounded read of the
    campaign dimension, never of fact rows.
    """
    ids = [r[0] for r in t.dim_campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull())
           .distinct().orderBy("campaign_id").limit(n).collect()]
    while len(ids) < n:
        ids.append(ids[-1] if ids else None)
    return ids


def electrolyte_products(t: Tables) -> DataFrame:
    return t.dim_products.where(F.col("category") == "Electrolytes").select("product_id")


# Metric views


def order_item_economics(spark, tables_dir):
    return v1_of(_t(spark, tables_dir))


def daily_business_metrics(spark, tables_dir):
    return v2_of(_t(spark, tables_dir))


def product_daily_metrics(spark, tables_dir):
    return v3_of(_t(spark, tables_dir))


def customer_value(spark, tables_dir):
    return v4_of(_t(spark, tables_dir))


def acquisition_channel_metrics(spark, tables_dir):
    return v5_of(_t(spark, tables_dir))


def acquisition_campaign_metrics(spark, tables_dir):
    return v6_of(_t(spark, tables_dir))


def cohort_monthly_retention(spark, tables_dir):
    return v7_of(_t(spark, tables_dir))


def campaign_weekly_metrics(spark, tables_dir):
    return v8_of(_t(spark, tables_dir))


def subscription_summary(spark, tables_dir):
    return v9_of(_t(spark, tables_dir))


# Report marts


def monthly_performance(spark, tables_dir):
    return reports.monthly_performance(v2_of(_t(spark, tables_dir)))


def product_scorecard(spark, tables_dir):
    return r2_of(_t(spark, tables_dir))


def customer_segments(spark, tables_dir):
    return r3_of(_t(spark, tables_dir))


def channel_ranking(spark, tables_dir):
    return reports.channel_ranking(v5_of(_t(spark, tables_dir)))


def campaign_ranking(spark, tables_dir):
    return r5_of(_t(spark, tables_dir))


def spend_curve(spark, tables_dir):
    t = _t(spark, tables_dir)
    (campaign,) = campaign_subjects(t, 1)
    return reports.spend_curve(v8_of(t), campaign)


def cohort_window(spark, tables_dir):
    return cohorts.cohort_window(v7_of(_t(spark, tables_dir)))


def event_timeline(spark, tables_dir):
    return reports.event_timeline(_t(spark, tables_dir).dim_events)


def kpi_snapshot(spark, tables_dir):
    return reports.kpi_snapshot(v2_of(_t(spark, tables_dir)))


def top_product_in_period(spark, tables_dir, start="2025-12-01", end="2026-01-01", k=1):
    """Only lines, refunds, fees and costs of the period's orders are read beyond their scans."""
    t = _t(spark, tables_dir)
    orders = t.fact_orders.where((F.col("order_date") >= date_lit(start)) & (F.col("order_date") < date_lit(end)))
    items, refunds, fees, cogs = of_orders(orders, t.fact_order_items, t.fact_refunds, t.fact_amazon_fees, t.fact_cogs)
    v1 = econ.order_item_economics(items, orders, refunds, fees, cogs)
    return reports.top_product_in_period(v3_of(t, v1), t.dim_products, start, end, k)


# Dashboard and analyst figures


def annual_kpis(spark, tables_dir):
    return insights.annual_kpis(reports.monthly_performance(v2_of(_t(spark, tables_dir))))


def revenue_leaders(spark, tables_dir):
    return insights.revenue_leaders(r2_of(_t(spark, tables_dir)))


def cohort_matrix(spark, tables_dir):
    return cohorts.cohort_matrix(cohorts.cohort_window(v7_of(_t(spark, tables_dir))))


def spend_threshold(spark, tables_dir):
    return insights.spend_threshold(v8_of(_t(spark, tables_dir)))


def top_campaigns(spark, tables_dir):
    return insights.top_campaigns(r5_of(_t(spark, tables_dir)))


def product_risk(spark, tables_dir):
    return insights.product_risk(v3_of(_t(spark, tables_dir)))


def margin_diagnosis(spark, tables_dir):
    return insights.margin_diagnosis(v3_of(_t(spark, tables_dir)))


def best_profit_product(spark, tables_dir):
    t = _t(spark, tables_dir)
    return insights.best_profit_product(v3_of(t), t.dim_products)


def product_yearly_trend(spark, tables_dir):
    return insights.product_yearly_trend(v3_of(_t(spark, tables_dir)))


def analyst_signals(spark, tables_dir):
    return signals_of(_t(spark, tables_dir))


def route_questions(spark, tables_dir):
    return insights.route_questions(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))


def answer_analyst_questions(spark, tables_dir):
    t = _t(spark, tables_dir)
    questions = spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet")
    return insights.answer_analyst_questions(questions, signals_of(t))


# Documented metrics


def commerce_metrics(spark, tables_dir):
    return metrics.commerce_metrics(v1_of(_t(spark, tables_dir)))


def refunds_by_basis(spark, tables_dir):
    t = _t(spark, tables_dir)
    return metrics.refunds_by_basis(t.fact_refunds, t.fact_orders)


def fees_by_type(spark, tables_dir):
    return metrics.fees_by_type(_t(spark, tables_dir).fact_amazon_fees)


def ad_efficiency(spark, tables_dir):
    t = _t(spark, tables_dir)
    return metrics.ad_efficiency(t.fact_ad_performance, t.dim_campaigns)


def active_subscriptions(spark, tables_dir):
    return subs.active_subscriptions(spark, _t(spark, tables_dir).fact_subscriptions)


def subscription_churn(spark, tables_dir):
    return subs.subscription_churn(spark, _t(spark, tables_dir).fact_subscriptions)


def subscription_rate(spark, tables_dir):
    t = _t(spark, tables_dir)
    return subs.subscription_rate(t.dim_customers, t.fact_subscriptions)


def subscription_revenue(spark, tables_dir):
    return subs.subscription_revenue(v1_of(_t(spark, tables_dir)))


def cohort_economics(spark, tables_dir):
    return cohorts.cohort_economics(v4_of(_t(spark, tables_dir)))


def period_over_period(spark, tables_dir):
    return metrics.period_over_period(v2_of(_t(spark, tables_dir)))


def approx_daily_customers(spark, tables_dir):
    from marginflow.plans.sketches import approx_daily_customers as run

    return run(_t(spark, tables_dir).fact_orders)


def approx_order_value_quantiles(spark, tables_dir):
    from marginflow.plans.sketches import approx_order_value_quantiles as run

    return run(_t(spark, tables_dir).fact_orders)


# Table derivations


def build_calendar(spark, tables_dir):
    return derive.build_calendar(spark, _t(spark, tables_dir).dim_events)


def tag_events(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.tag_events(t.fact_orders, t.dim_events)


def active_campaign_days(spark, tables_dir):
    return derive.active_campaign_days(_t(spark, tables_dir).dim_campaigns)


def allocate_acquisition_cost(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.allocate_acquisition_cost(t.dim_customers, t.fact_ad_performance)


def price_order_lines(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.price_order_lines(
        t.fact_order_items, t.fact_orders, t.dim_products, t.dim_events, t.dim_customers, t.dim_campaigns
    )


def cost_order_lines(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.cost_order_lines(t.fact_order_items, t.fact_orders, t.dim_products)


def assess_marketplace_fees(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.assess_marketplace_fees(t.fact_order_items, t.fact_orders, t.dim_products)


def value_refunds(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.value_refunds(t.fact_refunds, t.fact_order_items, t.fact_orders)


def rollup_order_headers(spark, tables_dir):
    return derive.rollup_order_headers(_t(spark, tables_dir).fact_order_items)


def classify_first_orders(spark, tables_dir):
    return derive.classify_first_orders(_t(spark, tables_dir).fact_orders)


def customer_subscription_status(spark, tables_dir):
    t = _t(spark, tables_dir)
    return subs.customer_subscription_status(t.dim_customers, t.fact_subscriptions)


def renewal_schedule(spark, tables_dir):
    return subs.renewal_schedule(_t(spark, tables_dir).fact_subscriptions)


def flag_acquisition_cohorts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return derive.flag_acquisition_cohorts(t.dim_customers, t.dim_events, t.dim_campaigns)


# Data checks


def check_date_coverage(spark, tables_dir):
    return checks.check_date_coverage(_t(spark, tables_dir).fact_orders, "order_date")


def check_unique_orders(spark, tables_dir):
    return checks.check_unique_orders(_t(spark, tables_dir).fact_orders)


def check_unique_items(spark, tables_dir):
    return checks.check_unique_items(_t(spark, tables_dir).fact_order_items)


def check_item_orders(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.check_item_orders(t.fact_order_items, t.fact_orders)


def check_order_customers(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.check_order_customers(t.fact_orders, t.dim_customers)


def check_order_reconciliation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.check_order_reconciliation(t.fact_orders, t.fact_order_items)


def segment_ltv_lift(spark, tables_dir):
    return checks.segment_ltv_lift(v4_of(_t(spark, tables_dir)))


def segment_repeat_lift(spark, tables_dir):
    return checks.segment_repeat_lift(v4_of(_t(spark, tables_dir)))


def event_cohort_quality(spark, tables_dir):
    return checks.event_cohort_quality(v4_of(_t(spark, tables_dir)))


def refund_outliers(spark, tables_dir):
    return checks.refund_outliers(v1_of(_t(spark, tables_dir)))


def high_revenue_low_margin(spark, tables_dir):
    return checks.high_revenue_low_margin(v3_of(_t(spark, tables_dir)))


def diminishing_returns(spark, tables_dir):
    return checks.diminishing_returns(v8_of(_t(spark, tables_dir)))


def cheap_cac_poor_quality(spark, tables_dir):
    t = _t(spark, tables_dir)
    a, b = campaign_subjects(t, 2)
    return checks.cheap_cac_poor_quality(v6_of(t), a, b)


def premium_ltp(spark, tables_dir):
    t = _t(spark, tables_dir)
    a, b = campaign_subjects(t, 2)
    return checks.premium_ltp(v6_of(t), a, b)


def seasonality_lift(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.seasonality_lift(v3_of(t), electrolyte_products(t))


def event_margin_compression(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.event_margin_compression(v2_of(t), checks.event_dates(t.dim_events))


def growth_with_margin_decline(spark, tables_dir):
    return checks.growth_with_margin_decline(v3_of(_t(spark, tables_dir)))


def coupon_economics(spark, tables_dir):
    t = _t(spark, tables_dir)
    (benchmark,) = campaign_subjects(t, 1)
    return checks.coupon_economics(v4_of(t), benchmark)


def cac_spike(spark, tables_dir):
    return checks.cac_spike(v8_of(_t(spark, tables_dir)))


def check_acquisition_allocation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return checks.check_acquisition_allocation(t.fact_customer_acquisition, t.fact_ad_performance)



# Jobs that write: their outputs and streaming checkpoints live below the
# shared folder named by spark.checkpoint.dir, one folder per job and input.


def work_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    import hashlib

    from marginflow.session import checkpoint_root

    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/marginflow/{job}/{key}"


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ingest_raw_tables(spark, tables_dir):
    from marginflow.sources.ingest import ingest_raw_tables as run

    return run(spark, tables_dir, work_dir(spark, "ingest_raw_tables", tables_dir))


def publish_metric_layer(spark, tables_dir):
    from marginflow.plans.publish import publish_metric_layer as run

    return run(spark, tables_dir)


def export_dashboard_snapshot(spark, tables_dir):
    from marginflow.plans.dashboard import export_dashboard_snapshot as run

    t = _t(spark, tables_dir)
    (campaign,) = campaign_subjects(t, 1)
    out = work_dir(spark, "export_dashboard_snapshot", tables_dir) + "/dashboard.json"
    return run(spark, tables_dir, out, campaign)


def default_validation_subjects(t: Tables):
    from marginflow.plans.validation import ValidationSubjects

    a, b = campaign_subjects(t, 2)
    return ValidationSubjects(
        spend_campaign=a,
        cheap_campaign=a,
        premium_campaign=b,
        coupon_campaign=a,
        benchmark_campaign=b,
        spike_campaign=a,
    )


def run_data_validation(spark, tables_dir):
    from marginflow.plans.validation import run_data_validation as run

    t = _t(spark, tables_dir)
    return run(spark, t, default_validation_subjects(t))


def quarantine_raw_rows(spark, tables_dir):
    from marginflow.plans.quarantine import quarantine_raw_rows as run

    return run(spark, tables_dir, work_dir(spark, "quarantine_raw_rows", tables_dir))


def merge_ad_restatements(spark, tables_dir):
    from marginflow.streaming.upserts import merge_ad_restatements as run

    w = work_dir(spark, "merge_ad_restatements", tables_dir)
    return run(spark, _table(tables_dir, "fact_ad_performance"), f"{w}/current", f"{w}/checkpoint")


def upsert_order_lines(spark, tables_dir):
    from marginflow.streaming.upserts import upsert_order_lines as run

    w = work_dir(spark, "upsert_order_lines", tables_dir)
    return run(spark, _table(tables_dir, "fact_order_items"), f"{w}/current", f"{w}/checkpoint")


def stream_daily_sales(spark, tables_dir):
    from marginflow.streaming.sales import stream_daily_sales as run

    w = work_dir(spark, "stream_daily_sales", tables_dir)
    return run(
        spark,
        _table(tables_dir, "fact_order_items"),
        _table(tables_dir, "fact_orders"),
        f"{w}/state",
        f"{w}/checkpoint",
    )


def stream_refund_ledger(spark, tables_dir):
    from marginflow.streaming.sales import stream_refund_ledger as run

    w = work_dir(spark, "stream_refund_ledger", tables_dir)
    return run(spark, _table(tables_dir, "fact_refunds"), f"{w}/ledger", f"{w}/checkpoint")


# Reason analysis


def refund_reason_mix(spark, tables_dir):
    from marginflow.plans.reasons import refund_reason_mix as run

    return run(_t(spark, tables_dir).fact_refunds)


def cancellation_reasons(spark, tables_dir):
    from marginflow.plans.reasons import cancellation_reasons as run

    return run(_t(spark, tables_dir).fact_subscriptions)


def late_load_report(spark, tables_dir):
    from marginflow.plans.loads import late_load_report as run

    t = _t(spark, tables_dir)
    return run(t.fact_orders, t.fact_order_items, t.fact_refunds, t.fact_ad_performance)


def channel_cohort_economics(spark, tables_dir):
    """Cohort economics per first-order month and acquisition channel."""
    return cohorts.cohort_economics(v4_of(_t(spark, tables_dir)), by=("cohort_month", "acquisition_channel"))


def margin_bridge(spark, tables_dir):
    from marginflow.plans.bridge import margin_bridge as run

    return run(v3_of(_t(spark, tables_dir)))


def subscriber_order_cadence(spark, tables_dir):
    t = _t(spark, tables_dir)
    return subs.subscriber_order_cadence(t.fact_subscriptions, t.fact_orders, t.fact_order_items)


# Attribution, forecasts and plans


def attribute_ad_orders(spark, tables_dir):
    from marginflow.plans.attribution import attribute_ad_orders as run

    t = _t(spark, tables_dir)
    return run(t.fact_orders, t.fact_touchpoints)


def basket_affinity(spark, tables_dir):
    from marginflow.plans.baskets import basket_affinity as run

    t = _t(spark, tables_dir)
    return run(t.fact_order_items, t.fact_orders)


def restate_closed_months(spark, tables_dir):
    from marginflow.plans.restatements import restate_closed_months as run

    t = _t(spark, tables_dir)
    return run(t.fact_order_items, t.fact_orders, t.fact_refunds, t.fact_ad_performance)


def reconcile_subscription_billing(spark, tables_dir):
    """Also writes every case that does not match, below the job's work folder."""
    from marginflow.plans.billing import reconcile_subscription_billing as run

    t = _t(spark, tables_dir)
    out = work_dir(spark, "reconcile_subscription_billing", tables_dir) + "/mismatches"
    return run(t.fact_orders, t.fact_subscription_charges, out)


def cac_payback_curve(spark, tables_dir):
    from marginflow.plans.payback import cac_payback_curve as run

    t = _t(spark, tables_dir)
    return run(v1_of(t), t.fact_customer_acquisition)


def event_lift(spark, tables_dir):
    from marginflow.plans.lift import event_lift as run

    t = _t(spark, tables_dir)
    return run(v2_of(t), t.dim_events)


def campaign_daily_pacing(spark, tables_dir):
    from marginflow.plans.pacing import campaign_daily_pacing as run

    t = _t(spark, tables_dir)
    return run(t.dim_campaigns, t.fact_ad_performance)


def forecast_customer_ltv(spark, tables_dir):
    """Also writes the error on customers held out from learning, below the job's work folder."""
    from marginflow.plans.forecast import forecast_customer_ltv as run

    t = _t(spark, tables_dir)
    out = work_dir(spark, "forecast_customer_ltv", tables_dir) + "/errors"
    return run(t.dim_customers, t.fact_orders, t.fact_order_items, t.fact_refunds, t.fact_subscriptions, out)


def credit_campaigns(spark, tables_dir):
    from marginflow.plans.credit import credit_campaigns as run

    return run(_t(spark, tables_dir).fact_touchpoints)


def date_refund_problems(spark, tables_dir):
    from marginflow.plans.refund_onset import date_refund_problems as run

    t = _t(spark, tables_dir)
    return run(t.fact_order_items, t.fact_orders, t.fact_refunds)


def reallocate_ad_spend(spark, tables_dir):
    from marginflow.plans.budgets import reallocate_ad_spend as run

    return run(v8_of(_t(spark, tables_dir)))


def score_churn_risk(spark, tables_dir):
    """Also writes the error on subscriptions held out from learning, below the job's work folder."""
    from marginflow.plans.churn import score_churn_risk as run

    t = _t(spark, tables_dir)
    return run(t.fact_subscriptions, t.dim_customers, work_dir(spark, "score_churn_risk", tables_dir) + "/errors")


def contact_frequency(spark, tables_dir):
    from marginflow.plans.credit import contact_frequency as run

    return run(_t(spark, tables_dir).fact_touchpoints)
