"""DuckDB statements of query results, by query name.

Each statement computes the same rows as the Spark query of that name, over
the raw tables registered as views under their own names.  Statements of
results on top of the metric layer also read the METRIC_VIEWS, which hold
what the Spark queries of these names return.  They are an independent second
statement of each definition, used to test the Spark plans; the statements
themselves live beside the code of their query.
"""

from __future__ import annotations

METRIC_VIEWS = ("order_item_economics", "daily_business_metrics", "product_daily_metrics", "customer_value")


def table_statements() -> dict[str, str]:
    """The statements that need nothing but the raw tables."""
    return {name: sql for name, sql in statements().items() if not any(view in sql for view in METRIC_VIEWS)}


def statements() -> dict[str, str]:
    from marginflow.operators import acquisition, checks, cohorts, derive, subscriptions
    from marginflow.plans import attribution, baskets, billing, credit, insights, loads, metrics, pacing, reasons, refund_onset, reports, restatements

    return {
        "acquisition_channel_metrics": acquisition.ACQUISITION_CHANNEL_METRICS_SQL,
        "acquisition_campaign_metrics": acquisition.ACQUISITION_CAMPAIGN_METRICS_SQL,
        "campaign_weekly_metrics": acquisition.CAMPAIGN_WEEKLY_METRICS_SQL,
        "cohort_monthly_retention": cohorts.COHORT_MONTHLY_RETENTION_SQL,
        "cohort_window": cohorts.COHORT_WINDOW_SQL,
        "subscription_summary": subscriptions.SUBSCRIPTION_SUMMARY_SQL,
        "active_subscriptions": subscriptions.ACTIVE_SUBSCRIPTIONS_SQL,
        "subscription_churn": subscriptions.SUBSCRIPTION_CHURN_SQL,
        "subscription_rate": subscriptions.SUBSCRIPTION_RATE_SQL,
        "customer_subscription_status": subscriptions.CUSTOMER_SUBSCRIPTION_STATUS_SQL,
        "renewal_schedule": subscriptions.RENEWAL_SCHEDULE_SQL,
        "cohort_economics": cohorts.COHORT_ECONOMICS_SQL,
        "monthly_performance": reports.MONTHLY_PERFORMANCE_SQL,
        "product_scorecard": reports.PRODUCT_SCORECARD_SQL,
        "customer_segments": reports.CUSTOMER_SEGMENTS_SQL,
        "channel_ranking": reports.CHANNEL_RANKING_SQL,
        "campaign_ranking": reports.CAMPAIGN_RANKING_SQL,
        "spend_curve": reports.SPEND_CURVE_SQL,
        "event_timeline": reports.EVENT_TIMELINE_SQL,
        "kpi_snapshot": reports.KPI_SNAPSHOT_SQL,
        "top_product_in_period": reports.TOP_PRODUCT_IN_PERIOD_SQL,
        "annual_kpis": insights.ANNUAL_KPIS_SQL,
        "revenue_leaders": insights.REVENUE_LEADERS_SQL,
        "cohort_matrix": insights.COHORT_MATRIX_SQL,
        "spend_threshold": insights.SPEND_THRESHOLD_SQL,
        "top_campaigns": insights.TOP_CAMPAIGNS_SQL,
        "product_risk": insights.PRODUCT_RISK_SQL,
        "margin_diagnosis": insights.MARGIN_DIAGNOSIS_SQL,
        "best_profit_product": insights.BEST_PROFIT_PRODUCT_SQL,
        "product_yearly_trend": insights.PRODUCT_YEARLY_TREND_SQL,
        "route_questions": insights.ROUTE_QUESTIONS_SQL,
        "commerce_metrics": metrics.COMMERCE_METRICS_SQL,
        "refunds_by_basis": metrics.REFUNDS_BY_BASIS_SQL,
        "fees_by_type": metrics.FEES_BY_TYPE_SQL,
        "ad_efficiency": metrics.AD_EFFICIENCY_SQL,
        "subscription_revenue": metrics.SUBSCRIPTION_REVENUE_SQL,
        "period_over_period": metrics.PERIOD_OVER_PERIOD_SQL,
        "check_date_coverage": checks.CHECK_DATE_COVERAGE_SQL,
        "check_unique_orders": checks.CHECK_UNIQUE_ORDERS_SQL,
        "check_unique_items": checks.CHECK_UNIQUE_ITEMS_SQL,
        "check_item_orders": checks.CHECK_ITEM_ORDERS_SQL,
        "check_order_customers": checks.CHECK_ORDER_CUSTOMERS_SQL,
        "check_order_reconciliation": checks.CHECK_ORDER_RECONCILIATION_SQL,
        "segment_ltv_lift": checks.SEGMENT_LTV_LIFT_SQL,
        "segment_repeat_lift": checks.SEGMENT_REPEAT_LIFT_SQL,
        "event_cohort_quality": checks.EVENT_COHORT_QUALITY_SQL,
        "refund_outliers": checks.REFUND_OUTLIERS_SQL,
        "high_revenue_low_margin": checks.HIGH_REVENUE_LOW_MARGIN_SQL,
        "diminishing_returns": checks.DIMINISHING_RETURNS_SQL,
        "cheap_cac_poor_quality": checks.CHEAP_CAC_POOR_QUALITY_SQL,
        "premium_ltp": checks.PREMIUM_LTP_SQL,
        "seasonality_lift": checks.SEASONALITY_LIFT_SQL,
        "event_margin_compression": checks.EVENT_MARGIN_COMPRESSION_SQL,
        "growth_with_margin_decline": checks.GROWTH_WITH_MARGIN_DECLINE_SQL,
        "coupon_economics": checks.COUPON_ECONOMICS_SQL,
        "cac_spike": checks.CAC_SPIKE_SQL,
        "check_acquisition_allocation": checks.CHECK_ACQUISITION_ALLOCATION_SQL,
        "build_calendar": derive.BUILD_CALENDAR_SQL,
        "tag_events": derive.TAG_EVENTS_SQL,
        "active_campaign_days": derive.ACTIVE_CAMPAIGN_DAYS_SQL,
        "allocate_acquisition_cost": derive.ALLOCATE_ACQUISITION_COST_SQL,
        "price_order_lines": derive.PRICE_ORDER_LINES_SQL,
        "cost_order_lines": derive.COST_ORDER_LINES_SQL,
        "assess_marketplace_fees": derive.ASSESS_MARKETPLACE_FEES_SQL,
        "value_refunds": derive.VALUE_REFUNDS_SQL,
        "rollup_order_headers": derive.ROLLUP_ORDER_HEADERS_SQL,
        "classify_first_orders": derive.CLASSIFY_FIRST_ORDERS_SQL,
        "flag_acquisition_cohorts": derive.FLAG_ACQUISITION_COHORTS_SQL,
        "refund_reason_mix": reasons.REFUND_REASON_MIX_SQL,
        "cancellation_reasons": reasons.CANCELLATION_REASONS_SQL,
        "late_load_report": loads.LATE_LOAD_REPORT_SQL,
        "attribute_ad_orders": attribution.LAST_AD_BEFORE_CHECKOUT_SQL,
        "basket_affinity": baskets.PRODUCT_PAIR_LIFT_SQL,
        "restate_closed_months": restatements.MONTHS_AT_CLOSE_AND_NOW_SQL,
        "reconcile_subscription_billing": billing.BILLED_AGAINST_ORDERED_SQL,
        "campaign_daily_pacing": pacing.SPEND_AGAINST_PLAN_SQL,
        "date_refund_problems": refund_onset.REFUND_RATE_CHANGE_SQL,
        "contact_frequency": credit.ORDERS_BY_CONTACT_SQL,
        "channel_cohort_economics": cohorts.CHANNEL_COHORT_ECONOMICS_SQL,
    }
