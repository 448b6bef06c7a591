"""Invariants across the metric layer."""

from pyspark.sql import functions as F

from marginflow import jobs
from marginflow.sources.tables import Tables


def _total(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_one_row_per_line(spark, odd_dir):
    v1 = jobs.order_item_economics(spark, odd_dir)
    assert v1.count() == v1.select("order_item_id").distinct().count()


def test_ltv_windows_are_nested(spark, sf_mid):
    v4 = jobs.customer_value(spark, sf_mid)
    bad = v4.where(
        (F.col("ltv_30d") > F.col("ltv_60d"))
        | (F.col("ltv_60d") > F.col("ltv_90d"))
        | (F.col("ltv_90d") > F.col("lifetime_value"))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf_mid):
    def snapshot():
        return sorted(tuple(r) for r in jobs.daily_business_metrics(spark, sf_mid).collect())

    base = snapshot()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_weekly_churn_counts_each_cancellation_once(spark, sf_mid):
    from marginflow.operators.subscriptions import subscription_churn

    subscriptions = Tables(spark, sf_mid).fact_subscriptions
    weekly = subscription_churn(spark, subscriptions, grain="week", start="2024-01-01", end="2025-12-28")
    starts = [r["period_start"] for r in weekly.collect()]
    assert all(d.weekday() == 0 for d in starts)
    first, last = min(starts), max(starts)
    import datetime as dt

    expected = subscriptions.where(
        F.col("cancellation_date").between(first, last + dt.timedelta(days=6))
    ).count()
    assert _total(weekly, "cancellations") == expected
