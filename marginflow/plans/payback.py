"""How fast acquired customers earn back what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM, date_lit, money_sum, month_index, ratio

COHORT = ("campaign_id", "cohort_month")


def cac_payback_curve(v1: DataFrame, acquisition: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Acquisition cost and profit to date per campaign, acquisition month and month since.

    ``v1`` holds order lines with their profit before ads.  A cohort has one
    row for every month up to that of ``as_of``, with or without orders;
    orders from before the acquisition count from month 0 on.
    """
    end = date_lit(as_of)
    paid = (
        acquisition.where(F.col("is_paid") & (F.col("acquisition_date") <= end))
        .select("customer_id", "campaign_id", F.trunc("acquisition_date", "month").alias("cohort_month"), "acquisition_cost")
        .dropDuplicates(["customer_id"])
    )
    cohorts = paid.groupBy(*COHORT).agg(F.count("*").alias("customers"), money_sum("acquisition_cost").alias("acquisition_cost"))
    months = F.sequence(F.lit(0), month_index(end) - month_index("cohort_month"))
    grid = cohorts.withColumn("month_number", F.explode(months))
    # Lines shrink to one row per customer and month before they meet the customers.
    earned = v1.where(F.col("order_date") <= end).groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
    earned = earned.agg(F.sum("contribution_profit_before_ads").alias("profit"))
    since = F.greatest(month_index("month") - month_index("cohort_month"), F.lit(0))
    monthly = earned.join(paid.drop("acquisition_cost"), "customer_id").groupBy(*COHORT, since.alias("month_number")).agg(F.sum("profit").alias("profit"))
    # A missing campaign is a group of its own, so the join compares it as a value.
    at = [F.col(f"g.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*COHORT, "month_number")]
    joined = grid.alias("g").join(monthly.alias("m"), at, "left").select("g.*", "m.profit")
    to_date = Window.partitionBy(*COHORT).orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    profit = F.coalesce(F.sum("profit").over(to_date), F.lit(0)).cast(MONEY_SUM)
    return joined.select(*COHORT, "month_number", "customers", "acquisition_cost", profit.alias("cumulative_profit")).select(
        "*", ratio(F.col("cumulative_profit"), F.col("acquisition_cost")).alias("recovered_share"),
        (F.col("cumulative_profit") >= F.col("acquisition_cost")).alias("paid_back"),
    )
