"""Acquisition efficiency: customer value against acquisition cost, and weekly
campaign spend.

Two definitions of CAC coexist on purpose.  Per channel and campaign, CAC is
the mean cost allocated to acquired customers.  Per campaign week it is ad
spend divided by the new customers the ad platform reports, so spend that wins
nobody still counts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import mean, money_sum, ratio, share
from marginflow.functions.dedupe import current_ads


def _value_against_cost(v4: DataFrame, key: F.Column) -> DataFrame:
    # Ratios of means over one group equal ratios of sums, which are exact.
    return v4.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"),
        mean("acquisition_cost").alias("cac"),
        mean("ltv_90d").alias("ltv_90d"),
        mean("lifetime_value").alias("ltv"),
        mean("lifetime_profit").alias("ltp"),
        share(F.col("is_repeat_customer")).alias("repeat_purchase_rate"),
        ratio(F.sum("lifetime_value"), F.sum("acquisition_cost")).alias("ltv_to_cac"),
        ratio(F.sum("lifetime_profit"), F.sum("acquisition_cost")).alias("ltp_to_cac"),
    )


def acquisition_channel_metrics(v4: DataFrame) -> DataFrame:
    """CAC, LTV and LTP per paid channel (customers with a positive cost)."""
    return _value_against_cost(
        v4.where(F.col("acquisition_cost") > 0), F.col("acquisition_channel")
    )


def acquisition_campaign_metrics(v4: DataFrame) -> DataFrame:
    """CAC, LTV and LTP per acquisition campaign, whatever the cost."""
    return _value_against_cost(
        v4.where(F.col("acquisition_campaign_id").isNotNull()),
        F.col("acquisition_campaign_id").alias("campaign_id"),
    )


def campaign_weekly_metrics(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, sales, new customers, CAC, ROAS and ACOS per campaign and week."""
    weekly = (
        current_ads(ads, ["ad_spend", "attributed_sales", "new_customers"])
        .groupBy(F.trunc("date_day", "week").alias("week_start"), "campaign_id")
        .agg(
            money_sum("ad_spend").alias("ad_spend"),
            money_sum("attributed_sales").alias("attributed_sales"),
            F.sum("new_customers").cast("bigint").alias("new_customers"),
        )
    )
    names = campaigns.select("campaign_id", "campaign_name", "channel")
    joined = weekly.join(names, "campaign_id", "inner")
    return joined.select(
        "week_start",
        "campaign_id",
        "campaign_name",
        "channel",
        "ad_spend",
        "attributed_sales",
        "new_customers",
        ratio(F.col("ad_spend"), F.col("new_customers")).alias("new_customer_cac"),
        ratio(F.col("attributed_sales"), F.col("ad_spend")).alias("roas"),
        ratio(F.col("ad_spend"), F.col("attributed_sales")).alias("acos"),
    )


def _value_against_cost_sql(where: str, key: str) -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS customers,
    avg(acquisition_cost::DOUBLE) AS cac, avg(ltv_90d::DOUBLE) AS ltv_90d,
    avg(lifetime_value::DOUBLE) AS ltv, avg(lifetime_profit::DOUBLE) AS ltp,
    avg(is_repeat_customer::INT::DOUBLE) AS repeat_purchase_rate,
    avg(lifetime_value::DOUBLE) / nullif(avg(acquisition_cost::DOUBLE), 0) AS ltv_to_cac,
    avg(lifetime_profit::DOUBLE) / nullif(avg(acquisition_cost::DOUBLE), 0) AS ltp_to_cac
FROM v4 WHERE {where} GROUP BY ALL
"""


def _with_v4(sql: str) -> str:
    return f"WITH v4 AS (SELECT * FROM customer_value) {sql}"


ACQUISITION_CHANNEL_METRICS_SQL = _with_v4(
    _value_against_cost_sql("acquisition_cost > 0", "acquisition_channel")
)

ACQUISITION_CAMPAIGN_METRICS_SQL = _with_v4(
    _value_against_cost_sql(
        "acquisition_campaign_id IS NOT NULL", "acquisition_campaign_id AS campaign_id"
    )
)

CAMPAIGN_WEEKLY_METRICS_SQL = """
WITH ads AS (
    SELECT * FROM fact_ad_performance
    QUALIFY row_number() OVER (
        PARTITION BY date_day, campaign_id, product_id ORDER BY loaded_at DESC) = 1),
weekly AS (
    SELECT date_trunc('week', date_day)::DATE AS week_start, campaign_id,
        sum(ad_spend) AS ad_spend, sum(attributed_sales) AS attributed_sales,
        sum(new_customers) AS new_customers
    FROM ads GROUP BY ALL)
SELECT w.week_start, w.campaign_id, c.campaign_name, c.channel,
    w.ad_spend::DECIMAL(22,2) AS ad_spend, w.attributed_sales::DECIMAL(22,2) AS attributed_sales,
    w.new_customers::BIGINT AS new_customers,
    w.ad_spend::DOUBLE / nullif(w.new_customers::DOUBLE, 0) AS new_customer_cac,
    w.attributed_sales::DOUBLE / nullif(w.ad_spend::DOUBLE, 0) AS roas,
    w.ad_spend::DOUBLE / nullif(w.attributed_sales::DOUBLE, 0) AS acos
FROM weekly w JOIN dim_campaigns c ON c.campaign_id = w.campaign_id
"""
