"""The dashboard export: report marts as one JSON document.

Most marts build on the priced order lines and their daily, product and customer
totals.  The export stores these and each mart beside the document as it goes, so
lines are priced once, and the Spark driver never holds the plans of all marts
down to the raw tables at the same time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import acquisition as acq
from marginflow.operators import cohorts, economics as econ
from marginflow.plans import reports
from marginflow.sources.sinks import replace_output
from marginflow.sources.snapshot import build_snapshot, json_array, json_object, write_snapshot
from marginflow.sources.tables import Tables


def dashboard_document(
    spark: SparkSession,
    tables: Tables,
    spend_campaign_id: str | None,
    since="2025-01-01",
    base_year: int = 2024,
    year: int = 2025,
    cohort_first="2024-01-01",
    cohort_last="2025-06-01",
    max_month: int = 5,
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> DataFrame:
    """The one-row ``document`` DataFrame of the dashboard snapshot.

    ``keep`` may store a mart or a result that several marts read, and returns its rows.
    """
    t = tables
    v1 = econ.order_item_economics(t.fact_order_items, t.fact_orders, t.fact_refunds, t.fact_amazon_fees, t.fact_cogs)
    v1 = keep("lines", v1)
    v2 = keep("daily", econ.daily_business_metrics(v1, t.fact_ad_performance))
    v3 = keep("products", econ.product_daily_metrics(v1, t.fact_ad_performance))
    v4 = keep("customers", econ.customer_value(v1, t.dim_customers, t.fact_customer_acquisition))
    v8 = acq.campaign_weekly_metrics(t.fact_ad_performance, t.dim_campaigns)
    parts = {
        "snapshot": json_object(reports.kpi_snapshot(v2, since)),
        "monthly": json_array(reports.monthly_performance(v2), ["month"]),
        "products": json_array(reports.product_scorecard(v3, t.dim_products, base_year, year), ["rank"]),
        "customerSegments": json_array(reports.customer_segments(v4), ["customer_type"]),
        "channels": json_array(reports.channel_ranking(acq.acquisition_channel_metrics(v4)), ["rank"]),
        "campaigns": json_array(
            reports.campaign_ranking(acq.acquisition_campaign_metrics(v4), t.dim_campaigns), ["rank"]
        ),
        "spendCurve": json_array(reports.spend_curve(v8, spend_campaign_id), ["week_start"]),
        "cohorts": json_array(
            cohorts.cohort_window(
                cohorts.cohort_monthly_retention(t.dim_customers, t.fact_orders), cohort_first, cohort_last, max_month
            ),
            ["cohort_month", "month_number"],
        ),
        "events": json_array(reports.event_timeline(t.dim_events), ["position"]),
    }
    meta = spark.range(1).select(
        F.lit(_dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generated_at"),
        F.lit(tables.tables_dir).alias("source"),
        F.lit(since).alias("snapshot_since"),
        F.lit(base_year).alias("base_year"),
        F.lit(year).alias("year"),
        F.lit(spend_campaign_id).cast("string").alias("spend_campaign_id"),
    )
    return build_snapshot({key: keep(f"mart-{key}", part) for key, part in parts.items()}, meta)


def export_dashboard_snapshot(
    spark: SparkSession, tables_dir: str, out_path: str, spend_campaign_id: str | None, **params
) -> DataFrame:
    """Write the snapshot as one JSON file at ``out_path`` and return the document row."""
    parent, _, file = out_path.rstrip("/").rpartition("/")

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = f"{parent}/_{file}.{name}"
        replace_output(spark, path, lambda: df.write.mode("overwrite").parquet(path))
        return spark.read.schema(df.schema).parquet(path)

    document = dashboard_document(spark, Tables(spark, tables_dir), spend_campaign_id, keep=stored, **params)
    write_snapshot(document, out_path)
    return spark.read.text(out_path).select(F.col("value").alias("document"))
