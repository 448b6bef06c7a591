"""Documented metrics at grains the metric views do not fix: commerce totals by
any grain, refunds by accounting basis, fees by type, ad efficiency with all
spend included, and period-over-period growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import (
    date_lit,
    money_sum,
    period_end,
    period_start,
    previous_period_start,
    ratio,
)
from marginflow.functions.dedupe import current_ads
from marginflow.operators.economics import order_grain

COMMERCE_GRAINS = ("order_date", "product_id", "customer_id", "event_name")
AD_GRAINS = ("channel", "campaign_id", "product_id", "date_day")


def commerce_metrics(v1: DataFrame, by: Sequence[str] = ("event_name",)) -> DataFrame:
    """Gross, discounts, refunds, net, orders, units and AOV at any grain.

    Orders are distinct at the chosen grain: lines are reduced to one row per
    (order, grain) first, inside the ``order_id`` partitioning of the lines.
    """
    by = list(by)
    unknown = set(by) - set(COMMERCE_GRAINS)
    if unknown:
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {COMMERCE_GRAINS}")
    per_order = order_grain(v1, by)
    totals = per_order.groupBy(*by).agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("discounts").alias("discounts"),
        money_sum("refunds").alias("refunds"),
        money_sum("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )
    return totals.select(
        *by,
        "gross_revenue",
        "discounts",
        "refunds",
        "net_revenue",
        "orders",
        "units",
        ratio(F.col("net_revenue"), F.col("orders")).alias("average_order_value"),
    )


def refunds_by_basis(refunds: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """Refund counts and amounts per period on the order and the cash basis."""
    distinct_refunds = refunds.select("refund_id", "order_id", "refund_date", "refund_amount").dropDuplicates(
        ["refund_id"]
    )
    order_dates = orders.select("order_id", "order_date").dropDuplicates(["order_id"])
    order_basis = distinct_refunds.join(order_dates, "order_id", "inner").select(
        F.lit("order").alias("basis"),
        period_start(F.col("order_date"), grain).alias("period_start"),
        "refund_amount",
    )
    cash_basis = distinct_refunds.select(
        F.lit("cash").alias("basis"),
        period_start(F.col("refund_date"), grain).alias("period_start"),
        "refund_amount",
    )
    return (
        order_basis.unionByName(cash_basis)
        .groupBy("basis", "period_start")
        .agg(F.count(F.lit(1)).alias("refunds"), money_sum("refund_amount").alias("refund_amount"))
    )


def fees_by_type(fees: DataFrame, grain: str = "month") -> DataFrame:
    """Marketplace fee rows and amounts per period, product and fee type."""
    distinct_fees = fees.select("fee_id", "fee_date", "product_id", "fee_type", "fee_amount").dropDuplicates(
        ["fee_id"]
    )
    return distinct_fees.groupBy(
        period_start(F.col("fee_date"), grain).alias("period_start"), "product_id", "fee_type"
    ).agg(F.count(F.lit(1)).alias("fee_rows"), money_sum("fee_amount").alias("fee_amount"))


_AD_MEASURES = ("ad_spend", "impressions", "clicks", "attributed_orders", "attributed_sales", "new_customers")


def ad_efficiency(ads: DataFrame, campaigns: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Ad totals with ROAS, ACOS and spend-based CAC, all spend included.

    Ads are summed per campaign (and the other grain columns) before the
    campaign dimension is joined for the channel, so the join sees one row
    per campaign and grain value.
    """
    by = list(by)
    unknown = set(by) - set(AD_GRAINS)
    if unknown:
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {AD_GRAINS}")
    pre_keys = list(dict.fromkeys(["campaign_id", *[b for b in by if b != "channel"]]))
    pre = current_ads(ads, _AD_MEASURES).groupBy(*pre_keys).agg(
        *[F.sum(m).alias(m) for m in _AD_MEASURES]
    )
    if "channel" in by:
        pre = pre.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
    totals = pre.groupBy(*by).agg(
        money_sum("ad_spend").alias("ad_spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("attributed_orders").cast("bigint").alias("attributed_orders"),
        money_sum("attributed_sales").alias("attributed_sales"),
        F.sum("new_customers").cast("bigint").alias("new_customers"),
    )
    return totals.select(
        *by,
        "ad_spend",
        "impressions",
        "clicks",
        "attributed_orders",
        "attributed_sales",
        "new_customers",
        ratio(F.col("attributed_sales"), F.col("ad_spend")).alias("roas"),
        ratio(F.col("ad_spend"), F.col("attributed_sales")).alias("acos"),
        ratio(F.col("ad_spend"), F.col("new_customers")).alias("cac"),
    )


def period_over_period(
    v2: DataFrame,
    measure: str = "net_revenue",
    grain: str = "month",
    start="2024-01-01",
    end="2025-12-31",
) -> DataFrame:
    """Growth of a daily measure against the immediately preceding period.

    Only complete periods (all days inside ``[start, end]``) count.  The prior
    period is found by a join on its computed start, so a missing period is
    never skipped over the way a ``lag`` would.
    """
    p = period_start(F.col("date_day"), grain)
    complete = (p >= date_lit(start)) & (period_end(p, grain) <= date_lit(end))
    per_period = (
        v2.where(complete)
        .groupBy(p.alias("period_start"))
        .agg(money_sum(measure).alias("current"))
    )
    prior = per_period.select(
        F.col("period_start").alias("_prior_start"), F.col("current").alias("prior")
    )
    joined = per_period.join(
        prior, previous_period_start(F.col("period_start"), grain) == F.col("_prior_start"), "left"
    )
    return joined.select(
        "period_start",
        "current",
        "prior",
        (ratio(F.col("current"), F.col("prior")) - F.lit(1.0)).alias("growth"),
    )


# DuckDB statements of the same results (default parameters).


COMMERCE_METRICS_SQL = f"""
SELECT event_name, sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue,
    sum(discounts)::DECIMAL(22,2) AS discounts, sum(refunds)::DECIMAL(22,2) AS refunds,
    sum(net_revenue)::DECIMAL(22,2) AS net_revenue, count(DISTINCT order_id)::BIGINT AS orders,
    sum(units)::BIGINT AS units,
    sum(net_revenue)::DOUBLE / nullif(count(DISTINCT order_id)::DOUBLE, 0) AS average_order_value
FROM order_item_economics GROUP BY event_name
"""

REFUNDS_BY_BASIS_SQL = """
WITH r AS (SELECT DISTINCT refund_id, order_id, refund_date, refund_amount FROM fact_refunds),
o AS (SELECT DISTINCT order_id, order_date FROM fact_orders),
b AS (
    SELECT 'order' AS basis, date_trunc('month', o.order_date)::DATE AS period_start, r.refund_amount
    FROM r JOIN o ON o.order_id = r.order_id
    UNION ALL
    SELECT 'cash', date_trunc('month', refund_date)::DATE, refund_amount FROM r)
SELECT basis, period_start, count(*)::BIGINT AS refunds, sum(refund_amount)::DECIMAL(22,2) AS refund_amount
FROM b GROUP BY ALL
"""

FEES_BY_TYPE_SQL = """
SELECT date_trunc('month', fee_date)::DATE AS period_start, product_id, fee_type,
    count(*)::BIGINT AS fee_rows, sum(fee_amount)::DECIMAL(22,2) AS fee_amount
FROM (SELECT DISTINCT fee_id, fee_date, product_id, fee_type, fee_amount FROM fact_amazon_fees)
GROUP BY ALL
"""

AD_EFFICIENCY_SQL = """
WITH ads AS (
    SELECT * FROM fact_ad_performance
    QUALIFY row_number() OVER (
        PARTITION BY date_day, campaign_id, product_id ORDER BY loaded_at DESC) = 1)
SELECT c.channel, sum(ad_spend)::DECIMAL(22,2) AS ad_spend, sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks, sum(attributed_orders)::BIGINT AS attributed_orders,
    sum(attributed_sales)::DECIMAL(22,2) AS attributed_sales, sum(new_customers)::BIGINT AS new_customers,
    sum(attributed_sales)::DOUBLE / nullif(sum(ad_spend)::DOUBLE, 0) AS roas,
    sum(ad_spend)::DOUBLE / nullif(sum(attributed_sales)::DOUBLE, 0) AS acos,
    sum(ad_spend)::DOUBLE / nullif(sum(new_customers)::DOUBLE, 0) AS cac
FROM ads LEFT JOIN dim_campaigns c ON c.campaign_id = ads.campaign_id GROUP BY c.channel
"""

SUBSCRIPTION_REVENUE_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, sum(net_revenue)::DECIMAL(22,2) AS net_revenue,
    count(DISTINCT order_id)::BIGINT AS orders
FROM order_item_economics WHERE is_subscription_order GROUP BY ALL
"""

PERIOD_OVER_PERIOD_SQL = f"""
WITH m AS (
    SELECT date_trunc('month', date_day)::DATE AS period_start, sum(net_revenue) AS current
    FROM daily_business_metrics
    WHERE date_trunc('month', date_day) >= DATE '2024-01-01'
      AND last_day(date_trunc('month', date_day)) <= DATE '2025-12-31'
    GROUP BY ALL)
SELECT m.period_start, m.current::DECIMAL(22,2) AS current, p.current::DECIMAL(22,2) AS prior,
    m.current::DOUBLE / nullif(p.current::DOUBLE, 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.period_start = (m.period_start - INTERVAL 1 MONTH)::DATE
"""
