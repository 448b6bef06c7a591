"""Whether campaigns spend faster or slower than planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM, date_lit
from marginflow.functions.dedupe import current_ads
from marginflow.operators.derive import active_campaign_days


def campaign_daily_pacing(campaigns: DataFrame, ads: DataFrame, start="2024-01-01", end="2025-12-31", slack: float = 0.2) -> DataFrame:
    """Spend to date of each campaign and day against its plan.

    The plan is the campaign's planned CAC for all customers it won, spread
    evenly over its active days.  A campaign has a row for every day on which
    it is active or has an ad row; spending beyond ``slack`` of the plan is
    ``over`` or ``under``.
    """
    spent = current_ads(ads.where(F.col("date_day").between(date_lit(start), date_lit(end))), ["ad_spend", "new_customers"])
    spent = spent.groupBy("campaign_id", "date_day").agg(F.sum("ad_spend").alias("ad_spend"), F.sum("new_customers").alias("new_customers"))
    active = active_campaign_days(campaigns, start, end).withColumn("is_active", F.lit(True))
    days = active.join(spent, ["campaign_id", "date_day"], "full").join(campaigns.select("campaign_id", "planned_cac"), "campaign_id")
    days = days.select(
        "campaign_id", "date_day", "planned_cac", F.coalesce("is_active", F.lit(False)).alias("is_active"),
        F.coalesce("ad_spend", F.lit(0)).cast(MONEY_SUM).alias("ad_spend"), F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
    )
    campaign = Window.partitionBy("campaign_id")
    to_date = campaign.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("is_active").cast("int")
    budget = F.col("planned_cac") * F.sum("new_customers").over(campaign)
    planned = F.try_divide(budget.cast("double") * F.sum(running).over(to_date), F.sum(running).over(campaign).cast("double"))
    paced = days.select(
        "campaign_id", "date_day", "is_active", "ad_spend", "new_customers",
        F.sum("ad_spend").over(to_date).cast(MONEY_SUM).alias("spend_to_date"), F.coalesce(planned, F.lit(0.0)).alias("planned_to_date"),
    )
    pacing = (
        F.when(F.col("spend_to_date") > (1 + slack) * F.col("planned_to_date"), "over")
        .when(F.col("spend_to_date") < (1 - slack) * F.col("planned_to_date"), "under")
        .otherwise("on_plan")
    )
    return paced.withColumn("pacing", pacing)


SPEND_AGAINST_PLAN_SQL = """
WITH campaigns AS (SELECT DISTINCT campaign_id, planned_cac, start_date, end_date FROM dim_campaigns),
active AS (
    SELECT campaign_id, unnest(generate_series(greatest(start_date, DATE '2024-01-01'),
        least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS date_day FROM campaigns),
latest AS (
    SELECT campaign_id, date_day, arg_max(ad_spend, loaded_at) AS ad_spend, arg_max(new_customers, loaded_at) AS new_customers
    FROM fact_ad_performance WHERE date_day BETWEEN '2024-01-01' AND '2025-12-31' GROUP BY campaign_id, date_day, product_id),
spent AS (SELECT campaign_id, date_day, sum(ad_spend) AS ad_spend, sum(new_customers) AS new_customers FROM latest GROUP BY ALL),
days AS (
    SELECT campaign_id, date_day, a.campaign_id IS NOT NULL AS is_active, coalesce(ad_spend, 0) AS ad_spend, coalesce(new_customers, 0) AS new_customers
    FROM active a FULL JOIN spent s USING (campaign_id, date_day)),
planned AS (
    SELECT d.*, sum(ad_spend) OVER past AS spend_to_date,
        coalesce((planned_cac * sum(new_customers) OVER every)::DOUBLE * count(*) FILTER (is_active) OVER past
            / nullif(count(*) FILTER (is_active) OVER every, 0), 0) AS planned_to_date
    FROM days d JOIN campaigns c USING (campaign_id)
    WINDOW every AS (PARTITION BY campaign_id), past AS (PARTITION BY campaign_id ORDER BY date_day))
SELECT campaign_id, date_day, is_active, ad_spend::DECIMAL(22,2) AS ad_spend, new_customers::BIGINT AS new_customers,
    spend_to_date::DECIMAL(22,2) AS spend_to_date, planned_to_date,
    CASE WHEN spend_to_date::DOUBLE > 1.2 * planned_to_date THEN 'over' WHEN spend_to_date::DOUBLE < 0.8 * planned_to_date THEN 'under' ELSE 'on_plan' END AS pacing
FROM planned
"""
