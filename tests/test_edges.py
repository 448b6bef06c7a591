"""Edge rules on small built inputs: gaps, ties and zero bases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from marginflow.plans import insights, metrics

M = Decimal


def test_period_over_period_does_not_skip_a_gap(spark):
    # Daily figures made up for the test: January and March only.
    schema = StructType([StructField("date_day", DateType()), StructField("net_revenue", DecimalType(22, 2))])
    v2 = spark.createDataFrame(
        [(dt.date(2024, 1, 5), M("100")), (dt.date(2024, 1, 6), M("50")), (dt.date(2024, 3, 1), M("300"))], schema
    )
    rows = {r["period_start"]: r for r in metrics.period_over_period(v2, start="2024-01-01", end="2024-03-31").collect()}
    assert rows[dt.date(2024, 1, 1)]["current"] == M("150.00") and rows[dt.date(2024, 1, 1)]["prior"] is None
    assert rows[dt.date(2024, 3, 1)]["prior"] is None and rows[dt.date(2024, 3, 1)]["growth"] is None
    assert dt.date(2024, 2, 1) not in rows


def test_period_over_period_drops_incomplete_periods(spark):
    schema = StructType([StructField("date_day", DateType()), StructField("net_revenue", DecimalType(22, 2))])
    v2 = spark.createDataFrame([(dt.date(2024, 1, 31), M("10")), (dt.date(2024, 2, 1), M("20"))], schema)
    rows = metrics.period_over_period(v2, start="2024-01-15", end="2024-02-29").collect()
    assert [r["period_start"] for r in rows] == [dt.date(2024, 2, 1)]


def test_spend_threshold_tie_goes_to_the_earliest_week(spark):
    schema = StructType(
        [
            StructField("campaign_id", StringType()),
            StructField("week_start", DateType()),
            StructField("ad_spend", DecimalType(22, 2)),
            StructField("new_customer_cac", DoubleType()),
        ]
    )
    v8 = spark.createDataFrame(
        [
            ("K", dt.date(2024, 1, 15), M("5300.00"), None),
            ("K", dt.date(2024, 1, 8), M("5100.00"), None),
            ("K", dt.date(2024, 1, 1), M("9000.00"), None),
        ],
        schema,
    )
    rows = {r["week_start"]: r for r in insights.spend_threshold(v8).collect()}
    assert rows[dt.date(2024, 1, 8)]["is_nearest"] and not rows[dt.date(2024, 1, 15)]["is_nearest"]
    assert rows[dt.date(2024, 1, 15)]["above_threshold"] and not rows[dt.date(2024, 1, 8)]["above_threshold"]


def test_annual_growth_from_a_zero_base_is_zero(spark):
    schema = StructType(
        [
            StructField("month", DateType()),
            StructField("year", IntegerType()),
            StructField("gross_revenue", DecimalType(22, 2)),
            StructField("net_revenue", DecimalType(22, 2)),
            StructField("contribution_profit", DecimalType(22, 2)),
            StructField("ad_spend", DecimalType(22, 2)),
            StructField("orders", LongType()),
        ]
    )
    # Monthly figures made up for the test: a first year with no revenue.
    r1 = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), 2024, M("0"), M("0"), M("0"), M("0"), 0),
            (dt.date(2025, 1, 1), 2025, M("100"), M("80"), M("20"), M("5"), 4),
        ],
        schema,
    )
    rows = {r["year"]: r for r in insights.annual_kpis(r1).collect()}
    assert rows[2024]["gross_growth"] is None and rows[2024]["profit_change"] is None
    assert rows[2025]["gross_growth"] == 0.0 and rows[2025]["orders_growth"] == 0.0
    assert rows[2025]["profit_change"] == M("20.00")


def test_renewals_need_a_positive_frequency(spark):
    from marginflow.operators.subscriptions import renewal_schedule
    from marginflow.sources.schemas import RAW_SCHEMAS

    names = [f.name for f in RAW_SCHEMAS["fact_subscriptions"].fields]

    def sub(sid, freq, cancel=None):
        row = dict(subscription_id=sid, customer_id=1, product_id="A", start_date=dt.date(2025, 11, 1),
                   cancellation_date=cancel, status_at_end="active", billing_frequency_days=freq)
        return tuple(row.get(n) for n in names)

    subs = spark.createDataFrame(
        [sub(1, None), sub(2, 0), sub(3, -30), sub(4, 30), sub(5, 30, dt.date(2025, 12, 1))],
        RAW_SCHEMAS["fact_subscriptions"],
    )
    rows = sorted((r["subscription_id"], r["renewal_number"], r["billing_date"]) for r in renewal_schedule(subs).collect())
    assert rows == [(4, 1, dt.date(2025, 12, 1)), (4, 2, dt.date(2025, 12, 31))]


def test_calendar_is_empty_when_start_follows_end(spark, sf_small):
    from marginflow.operators.derive import build_calendar
    from marginflow.sources.tables import Tables

    events = Tables(spark, sf_small).dim_events
    assert build_calendar(spark, events, "2025-01-02", "2025-01-01").count() == 0
    week = build_calendar(spark, events, "2024-01-01", "2024-01-07").orderBy("date_day").collect()
    assert [r["day_of_week"] for r in week] == [1, 2, 3, 4, 5, 6, 7]
    assert [r["is_weekend"] for r in week][-2:] == [True, True]
    assert all(r["week_start"] == dt.date(2024, 1, 1) for r in week)


def test_campaign_days_open_end_and_reversed_interval(spark):
    from marginflow.operators.derive import active_campaign_days
    from marginflow.sources.schemas import RAW_SCHEMAS

    names = [f.name for f in RAW_SCHEMAS["dim_campaigns"].fields]

    def campaign(cid, start, end):
        row = dict(campaign_id=cid, start_date=start, end_date=end)
        return tuple(row.get(n) for n in names)

    campaigns = spark.createDataFrame(
        [campaign("open", dt.date(2025, 12, 30), None), campaign("reversed", dt.date(2025, 5, 2), dt.date(2025, 5, 1))],
        RAW_SCHEMAS["dim_campaigns"],
    )
    rows = sorted((r["campaign_id"], r["date_day"]) for r in active_campaign_days(campaigns).collect())
    assert rows == [("open", dt.date(2025, 12, 30)), ("open", dt.date(2025, 12, 31))]
