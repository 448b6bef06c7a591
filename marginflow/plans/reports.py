"""Report marts: the tables a dashboard reads.

Each mart starts from an already aggregated metric view (days, products,
customer types, channels, campaigns, weeks, cohorts), so the windows used for
ranking run over a handful of rows and never over fact rows.  Dimension tables
are joined after the roll-up, at one row per key; no broadcast is forced, so
adaptive execution broadcasts them only once their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import date_lit, mean, money_sum, ratio, share
from marginflow.operators.acquisition import (
    ACQUISITION_CAMPAIGN_METRICS_SQL as _V6_SQL,
    ACQUISITION_CHANNEL_METRICS_SQL as _V5_SQL,
    CAMPAIGN_WEEKLY_METRICS_SQL as _V8_SQL,
)


def monthly_performance(v2: DataFrame) -> DataFrame:
    """Monthly sums of the daily P&L with ratios recomputed from the sums."""
    monthly = v2.groupBy(
        F.trunc("date_day", "month").alias("month"), F.year("date_day").cast("int").alias("year")
    ).agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("net_revenue").alias("net_revenue"),
        money_sum("contribution_profit").alias("contribution_profit"),
        money_sum("ad_spend").alias("ad_spend"),
        money_sum("refunds").alias("refunds"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return monthly.select(
        "month",
        "year",
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        ratio(F.col("contribution_profit"), F.col("net_revenue")).alias("contribution_margin"),
        "ad_spend",
        "refunds",
        "orders",
        ratio(F.col("net_revenue"), F.col("orders")).alias("aov"),
        ratio(F.col("ad_spend"), F.col("gross_revenue")).alias("tacos"),
    ).orderBy("month")


def product_scorecard(v3: DataFrame, products: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Lifetime P&L per SKU with year-over-year growth and margin change.

    Both years come from one conditional aggregate instead of two joins; the
    product catalogue is joined after the roll-up, at one row per product.
    """
    y = F.year("date_day")

    def in_year(col: str, yr: int):
        return F.sum(F.when(y == yr, F.col(col)))

    per_product = v3.groupBy("product_id").agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("net_revenue").alias("net_revenue"),
        money_sum("contribution_profit").alias("contribution_profit"),
        money_sum("refunds").alias("refunds"),
        money_sum("ad_spend").alias("ad_spend"),
        in_year("gross_revenue", base_year).alias("_rev_base"),
        in_year("gross_revenue", year).alias("_rev_year"),
        ratio(in_year("contribution_profit", base_year), in_year("net_revenue", base_year)).alias(
            "_margin_base"
        ),
        ratio(in_year("contribution_profit", year), in_year("net_revenue", year)).alias("_margin_year"),
    )
    catalogue = products.select("product_id", "sku", "product_name", "category")
    joined = per_product.join(catalogue, "product_id", "inner")
    order = Window.orderBy(F.col("gross_revenue").desc(), F.col("product_id").asc())
    return joined.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product_id",
        "sku",
        "product_name",
        "category",
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        ratio(F.col("contribution_profit"), F.col("net_revenue")).alias("contribution_margin"),
        "refunds",
        ratio(F.col("refunds"), F.col("gross_revenue")).alias("refund_rate"),
        "ad_spend",
        (ratio(F.col("_rev_year"), F.col("_rev_base")) - F.lit(1.0)).alias("yoy_revenue_growth"),
        (F.col("_margin_year") - F.col("_margin_base")).alias("margin_change"),
    ).orderBy("rank")


def customer_segments(v4: DataFrame) -> DataFrame:
    """Customers, mean LTV90, mean LTP, mean orders and repeat rate per type."""
    return (
        v4.groupBy("customer_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            mean("ltv_90d").alias("ltv_90d"),
            mean("lifetime_profit").alias("ltp"),
            mean("lifetime_orders").alias("average_orders"),
            share(F.col("is_repeat_customer")).alias("repeat_rate"),
        )
        .orderBy("customer_type")
    )


def _ranked(df: DataFrame, key: str):
    return F.row_number().over(
        Window.orderBy(F.col("ltp_to_cac").desc_nulls_last(), F.col(key).asc())
    ).cast("int")


def channel_ranking(v5: DataFrame) -> DataFrame:
    """Paid channels ranked by LTP:CAC, best first."""
    return v5.select(
        _ranked(v5, "acquisition_channel").alias("rank"),
        F.col("acquisition_channel").alias("channel"),
        "customers",
        "cac",
        "ltv_90d",
        "ltp",
        "repeat_purchase_rate",
        "ltv_to_cac",
        "ltp_to_cac",
    ).orderBy("rank")


def campaign_ranking(v6: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Acquisition campaigns with name and channel, ranked by LTP:CAC."""
    named = v6.join(campaigns.select("campaign_id", "campaign_name", "channel"), "campaign_id", "inner")
    return named.select(
        _ranked(named, "campaign_id").alias("rank"),
        "campaign_id",
        "campaign_name",
        "channel",
        "customers",
        "cac",
        "ltv_90d",
        "ltp",
        "repeat_purchase_rate",
        "ltv_to_cac",
        "ltp_to_cac",
    ).orderBy("rank")


def spend_curve(v8: DataFrame, campaign_id: str | F.Column) -> DataFrame:
    """One campaign's weekly spend, new customers, CAC and ROAS, in week order."""
    subject = campaign_id if isinstance(campaign_id, F.Column) else F.lit(campaign_id)
    return (
        v8.where(F.col("campaign_id") == subject)
        .select("week_start", "ad_spend", "new_customers", "new_customer_cac", "roas")
        .orderBy("week_start")
    )


def event_timeline(events: DataFrame) -> DataFrame:
    """All business events in start-date order, text unchanged."""
    order = Window.orderBy(F.col("start_date").asc(), F.col("event_id").asc())
    return events.select(
        F.row_number().over(order).cast("int").alias("position"),
        "event_id",
        "start_date",
        "end_date",
        "event_type",
        "event_name",
        "description",
    ).orderBy("position")


def kpi_snapshot(v2: DataFrame, since="2025-01-01") -> DataFrame:
    """One headline row over the days from ``since`` onward."""
    totals = v2.where(F.col("date_day") >= date_lit(since)).agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("net_revenue").alias("net_revenue"),
        money_sum("contribution_profit").alias("contribution_profit"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("ad_spend").alias("_ad_spend"),
    )
    return totals.select(
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        ratio(F.col("contribution_profit"), F.col("net_revenue")).alias("contribution_margin"),
        "orders",
        "units",
        ratio(F.col("net_revenue"), F.col("orders")).alias("aov"),
        ratio(F.col("_ad_spend"), F.col("gross_revenue")).alias("tacos"),
    )


def top_product_in_period(
    v3: DataFrame, products: DataFrame, start="2025-12-01", end="2026-01-01", k: int = 1
) -> DataFrame:
    """The ``k`` SKUs with the highest contribution profit in ``[start, end)``."""
    in_period = v3.where((F.col("date_day") >= date_lit(start)) & (F.col("date_day") < date_lit(end)))
    per_product = in_period.groupBy("product_id").agg(
        money_sum("contribution_profit").alias("contribution_profit")
    )
    named = per_product.join(
        products.select("product_id", "sku", "product_name"), "product_id", "inner"
    )
    top = named.orderBy(F.col("contribution_profit").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("contribution_profit").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product_id",
        "sku",
        "product_name",
        "contribution_profit",
    ).orderBy("rank")


# DuckDB statements of the same results, over the raw tables registered as
# views under their own names.


MONTHLY_PERFORMANCE_SQL = f"""
WITH v2 AS (SELECT * FROM daily_business_metrics)
SELECT date_trunc('month', date_day)::DATE AS month, year(date_day)::INT AS year,
    sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue, sum(net_revenue)::DECIMAL(22,2) AS net_revenue,
    sum(contribution_profit)::DECIMAL(22,2) AS contribution_profit,
    sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS contribution_margin,
    sum(ad_spend)::DECIMAL(22,2) AS ad_spend, sum(refunds)::DECIMAL(22,2) AS refunds,
    sum(orders)::BIGINT AS orders,
    sum(net_revenue)::DOUBLE / nullif(sum(orders)::DOUBLE, 0) AS aov,
    sum(ad_spend)::DOUBLE / nullif(sum(gross_revenue)::DOUBLE, 0) AS tacos
FROM v2 GROUP BY ALL ORDER BY month
"""


def product_scorecard_sql(base_year: int = 2024, year: int = 2025) -> str:
    return f"""
WITH v3 AS (SELECT * FROM product_daily_metrics),
p AS (
    SELECT product_id, sum(gross_revenue) AS g, sum(net_revenue) AS n,
        sum(contribution_profit) AS cp, sum(refunds) AS r, sum(ad_spend) AS a,
        sum(gross_revenue) FILTER (WHERE year(date_day) = {base_year}) AS g0,
        sum(gross_revenue) FILTER (WHERE year(date_day) = {year}) AS g1,
        sum(contribution_profit) FILTER (WHERE year(date_day) = {base_year}) AS cp0,
        sum(net_revenue) FILTER (WHERE year(date_day) = {base_year}) AS n0,
        sum(contribution_profit) FILTER (WHERE year(date_day) = {year}) AS cp1,
        sum(net_revenue) FILTER (WHERE year(date_day) = {year}) AS n1
    FROM v3 GROUP BY product_id)
SELECT row_number() OVER (ORDER BY p.g DESC, p.product_id)::INT AS rank,
    p.product_id, d.sku, d.product_name, d.category,
    p.g::DECIMAL(22,2) AS gross_revenue, p.n::DECIMAL(22,2) AS net_revenue,
    p.cp::DECIMAL(22,2) AS contribution_profit,
    p.cp::DOUBLE / nullif(p.n::DOUBLE, 0) AS contribution_margin,
    p.r::DECIMAL(22,2) AS refunds, p.r::DOUBLE / nullif(p.g::DOUBLE, 0) AS refund_rate,
    p.a::DECIMAL(22,2) AS ad_spend,
    p.g1::DOUBLE / nullif(p.g0::DOUBLE, 0) - 1 AS yoy_revenue_growth,
    p.cp1::DOUBLE / nullif(p.n1::DOUBLE, 0) - p.cp0::DOUBLE / nullif(p.n0::DOUBLE, 0) AS margin_change
FROM p JOIN dim_products d ON d.product_id = p.product_id
ORDER BY rank
"""


PRODUCT_SCORECARD_SQL = product_scorecard_sql()

CUSTOMER_SEGMENTS_SQL = f"""
WITH v4 AS (SELECT * FROM customer_value)
SELECT customer_type, count(*)::BIGINT AS customers, avg(ltv_90d::DOUBLE) AS ltv_90d,
    avg(lifetime_profit::DOUBLE) AS ltp, avg(lifetime_orders::DOUBLE) AS average_orders,
    avg(is_repeat_customer::INT::DOUBLE) AS repeat_rate
FROM v4 GROUP BY customer_type ORDER BY customer_type
"""

CHANNEL_RANKING_SQL = f"""
WITH v5 AS ({_V5_SQL})
SELECT row_number() OVER (ORDER BY ltp_to_cac DESC NULLS LAST, acquisition_channel)::INT AS rank,
    acquisition_channel AS channel, customers, cac, ltv_90d, ltp, repeat_purchase_rate,
    ltv_to_cac, ltp_to_cac
FROM v5 ORDER BY rank
"""

CAMPAIGN_RANKING_SQL = f"""
WITH v6 AS ({_V6_SQL})
SELECT row_number() OVER (ORDER BY v6.ltp_to_cac DESC NULLS LAST, v6.campaign_id)::INT AS rank,
    v6.campaign_id, c.campaign_name, c.channel, v6.customers, v6.cac, v6.ltv_90d, v6.ltp,
    v6.repeat_purchase_rate, v6.ltv_to_cac, v6.ltp_to_cac
FROM v6 JOIN dim_campaigns c ON c.campaign_id = v6.campaign_id ORDER BY rank
"""

SPEND_CURVE_SQL = f"""
WITH v8 AS ({_V8_SQL})
SELECT week_start, ad_spend, new_customers, new_customer_cac, roas FROM v8
WHERE campaign_id = (SELECT min(campaign_id) FROM dim_campaigns) ORDER BY week_start
"""

EVENT_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY start_date, event_id)::INT AS position,
    event_id, start_date, end_date, event_type, event_name, description
FROM dim_events ORDER BY position
"""

KPI_SNAPSHOT_SQL = f"""
WITH v2 AS (SELECT * FROM daily_business_metrics)
SELECT sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue, sum(net_revenue)::DECIMAL(22,2) AS net_revenue,
    sum(contribution_profit)::DECIMAL(22,2) AS contribution_profit,
    sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS contribution_margin,
    sum(orders)::BIGINT AS orders, sum(units)::BIGINT AS units,
    sum(net_revenue)::DOUBLE / nullif(sum(orders)::DOUBLE, 0) AS aov,
    sum(ad_spend)::DOUBLE / nullif(sum(gross_revenue)::DOUBLE, 0) AS tacos
FROM v2 WHERE date_day >= DATE '2025-01-01'
"""

TOP_PRODUCT_IN_PERIOD_SQL = f"""
WITH v3 AS (SELECT * FROM product_daily_metrics),
p AS (
    SELECT v3.product_id, d.sku, d.product_name, sum(v3.contribution_profit) AS cp
    FROM v3 JOIN dim_products d ON d.product_id = v3.product_id
    WHERE v3.date_day >= DATE '2025-12-01' AND v3.date_day < DATE '2026-01-01'
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY cp DESC, product_id)::INT AS rank, product_id, sku, product_name,
    cp::DECIMAL(22,2) AS contribution_profit
FROM p ORDER BY rank LIMIT 1
"""
