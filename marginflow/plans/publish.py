"""Publishing the metric layer for ad hoc SQL.

Raw tables appear as ``raw_<table>`` and the nine metric views under their
own names, as temporary views of the session.  Views stay lazy: a SQL query
over ``daily_business_metrics`` expands down to the Parquet scans, so its
filters and column choices reach the files.  Re-publishing replaces the
definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import acquisition as acq
from marginflow.operators import cohorts, economics as econ, subscriptions as subs
from marginflow.sources.schemas import RAW_TABLES
from marginflow.sources.tables import Tables

METRIC_VIEWS = (
    "order_item_economics",
    "daily_business_metrics",
    "product_daily_metrics",
    "customer_value",
    "acquisition_channel_metrics",
    "acquisition_campaign_metrics",
    "cohort_monthly_retention",
    "campaign_weekly_metrics",
    "subscription_summary",
)


def metric_views(tables: Tables) -> dict[str, DataFrame]:
    t = tables
    v1 = econ.order_item_economics(t.fact_order_items, t.fact_orders, t.fact_refunds, t.fact_amazon_fees, t.fact_cogs)
    v4 = econ.customer_value(v1, t.dim_customers, t.fact_customer_acquisition)
    return {
        "order_item_economics": v1,
        "daily_business_metrics": econ.daily_business_metrics(v1, t.fact_ad_performance),
        "product_daily_metrics": econ.product_daily_metrics(v1, t.fact_ad_performance),
        "customer_value": v4,
        "acquisition_channel_metrics": acq.acquisition_channel_metrics(v4),
        "acquisition_campaign_metrics": acq.acquisition_campaign_metrics(v4),
        "cohort_monthly_retention": cohorts.cohort_monthly_retention(t.dim_customers, t.fact_orders),
        "campaign_weekly_metrics": acq.campaign_weekly_metrics(t.fact_ad_performance, t.dim_campaigns),
        "subscription_summary": subs.subscription_summary(v1, t.dim_customers, t.fact_subscriptions),
    }


def publish_metric_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register raw and metric views; return ``(view_name, row_count)`` per metric view."""
    tables = Tables(spark, tables_dir)
    for name in RAW_TABLES:
        tables[name].createOrReplaceTempView(f"raw_{name}")
    views = metric_views(tables)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    # Spark plans each scalar subquery by itself; in a union, every finished stage would replan all nine views.
    counts = [
        F.struct(
            F.lit(name).alias("view_name"), spark.table(name).agg(F.count(F.lit(1))).scalar().alias("row_count")
        )
        for name in METRIC_VIEWS
    ]
    return spark.range(1).select(F.inline(F.array(*counts)))
