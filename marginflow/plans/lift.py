"""What business events added to, or cost in, revenue and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM, ratio

LIFTED = ("gross_revenue", "contribution_profit")


def event_lift(daily: DataFrame, events: DataFrame, reach_days: int = 28) -> DataFrame:
    """Revenue and profit of each event against ordinary days around it.

    ``daily`` is the daily profit and loss; days without a row don't count.
    Ordinary days lie at most ``reach_days`` before or after the event, and
    within no event at all.  A day of several events counts for each.

    Events are written out as days and joined by date: their number is bounded
    by the calendar, so nothing here grows with the orders.
    """
    days = daily.select("date_day", *LIFTED)
    given = events.select("event_id", "event_name", "event_type", "start_date", "end_date")
    real = given.where("start_date <= end_date")
    within = real.select("event_id", F.explode(F.sequence("start_date", "end_date")).alias("date_day"), F.lit(True).alias("during"))
    reach = F.concat(
        F.sequence(F.date_sub("start_date", reach_days), F.date_sub("start_date", 1)),
        F.sequence(F.date_add("end_date", 1), F.date_add("end_date", reach_days)),
    )
    around = real.select("event_id", F.explode(reach).alias("date_day"), F.lit(False).alias("during"))
    if reach_days < 1:
        around = around.limit(0)
    ordinary = around.join(within.select("date_day").distinct(), "date_day", "left_anti")
    compared = within.unionByName(ordinary).join(days, "date_day")
    during, apart = F.col("during"), ~F.col("during")
    sums = compared.groupBy("event_id").agg(
        F.count_if(during).alias("event_days"), F.count_if(apart).alias("ordinary_days"),
        *(F.sum(F.when(during, F.col(m))).cast(MONEY_SUM).alias(m) for m in LIFTED),
        *(F.sum(F.when(apart, F.col(m))).alias(f"usual_{m}") for m in LIFTED),
    )
    usual = lambda m: ratio(F.col(f"usual_{m}"), F.col("ordinary_days"))
    extra = lambda m: F.col(m).cast("double") - F.col("event_days") * usual(m)
    lift = F.try_divide(ratio(F.col("gross_revenue"), F.col("event_days")), usual("gross_revenue")) - 1
    none = F.lit(0).cast("bigint")
    return given.join(sums, "event_id", "left").select(
        "event_id", "event_name", "event_type",
        F.coalesce("event_days", none).alias("event_days"), F.coalesce("ordinary_days", none).alias("ordinary_days"), *LIFTED,
        *(extra(m).alias(f"extra_{m}") for m in LIFTED), lift.alias("gross_lift"),
    )
