"""Risk of each active subscription to be cancelled soon.

A life table of past subscriptions tells how often they are cancelled at each
age.  Groups of subscriptions that leave more or less often than their ages
explain have that risk raised or lowered.  Nothing dated after the day of the
forecast is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import date_lit
from marginflow.functions.joins import never_sent
from marginflow.sources.sinks import replace_output

GROUP = ("acquisition_channel", "with_coupon", "billing_frequency_days")
#: Cancellations of average risk that every group is given, so that small groups stay near the average.
PRIOR = 20
#: Days before and after an age whose cancellations count for it.
SMOOTHED = 7
#: One subscription in so many is held out from learning, to measure the error.
HELD_OUT = 5


def life_table(ended: DataFrame, days: int) -> DataFrame:
    """Per ``age`` in days: the cancellations to expect so far (``past``) and in the next ``days`` (``soon``).

    ``ended`` has the ``age`` at which each subscription was last seen, and
    whether it was ``cancelled`` then.  The table has one row for each day of
    the oldest subscription's life.
    """
    seen = ended.groupBy("age").agg(F.count("*").alias("n"), F.count_if("cancelled").alias("left"))
    ages = seen.agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age")).join(seen, "age", "left")
    by_age = Window.orderBy("age")
    at_risk = ages.withColumn("at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    near = by_age.rowsBetween(-SMOOTHED, SMOOTHED)
    rate = F.coalesce(F.try_divide(F.sum("left").over(near), F.sum("at_risk").over(near)), F.lit(0.0))
    rates = at_risk.select("age", rate.alias("rate"))
    return rates.select(
        "age", F.sum("rate").over(by_age.rowsBetween(Window.unboundedPreceding, 0)).alias("past"),
        F.coalesce(F.sum("rate").over(by_age.rowsBetween(1, days)), F.lit(0.0)).alias("soon"),
    )


def _risks(subscriptions: DataFrame, learned: DataFrame, until, days: int) -> DataFrame:
    """``churn_risk`` of the ``subscriptions`` active on ``until``, from what ``learned`` showed by then."""
    gone = F.col("cancellation_date") <= until
    age = lambda day: F.greatest(F.datediff(day, "start_date"), F.lit(0))
    ended = learned.where(F.col("start_date") <= until).select(
        *GROUP, F.coalesce(gone, F.lit(False)).alias("cancelled"), age(F.when(gone, F.col("cancellation_date")).otherwise(until)).alias("age")
    )
    table = life_table(ended, days)
    groups = ended.join(F.broadcast(table), "age").groupBy(*GROUP).agg(((F.count_if("cancelled") + PRIOR) / (F.sum("past") + PRIOR)).alias("factor"))
    active = subscriptions.where((F.col("start_date") <= until) & ~F.coalesce(gone, F.lit(False))).withColumn("age", age(until))
    expected = F.coalesce(F.col("soon") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return active.join(table, "age", "left").join(groups, list(GROUP), "left").withColumn("churn_risk", 1 - F.exp(-expected))


def score_churn_risk(subscriptions: DataFrame, customers: DataFrame, errors: str, as_of: str = "2025-09-30", days: int = 60) -> DataFrame:
    """Chance of every subscription active on ``as_of`` to be cancelled within ``days``.

    The table ``errors`` tells how well this would have worked ``days`` earlier: the mean
    squared error on subscriptions held out from learning, beside that of one
    risk for all of them.  Without past subscriptions every risk is 0.
    """
    channels = customers.select("customer_id", "acquisition_channel").dropDuplicates(["customer_id"])
    known = (
        subscriptions.select("subscription_id", "customer_id", "start_date", "cancellation_date", "billing_frequency_days", "initial_coupon_code")
        .dropDuplicates(["subscription_id"])
        .join(never_sent(channels), "customer_id", "left")
        .select(
            "subscription_id", "customer_id", "start_date", "cancellation_date", F.coalesce("acquisition_channel", F.lit("")).alias("acquisition_channel"),
            F.col("initial_coupon_code").isNotNull().alias("with_coupon"), F.coalesce("billing_frequency_days", F.lit(0)).alias("billing_frequency_days"),
        )
    )
    today = date_lit(as_of)
    held_out = F.pmod(F.xxhash64("subscription_id"), F.lit(HELD_OUT)) == 0
    tested = _risks(known.where(held_out), known.where(~held_out), F.date_sub(today, days), days)
    tested = tested.select("churn_risk", F.coalesce(F.col("cancellation_date") <= today, F.lit(False)).cast("double").alias("left"))
    report = tested.agg(
        today.alias("as_of"), F.count("*").alias("subscriptions"), F.sum("left").cast("long").alias("cancelled"),
        F.avg((F.col("left") - F.col("churn_risk")) ** 2).alias("model_error"), F.var_pop("left").alias("one_risk_error"),
    )
    replace_output(subscriptions.sparkSession, errors, lambda: report.write.mode("overwrite").parquet(errors))
    return _risks(known, known, today, days).select("subscription_id", "customer_id", "churn_risk")
