"""Hand-worked payback, event lift and pacing, and the quality of the value forecast."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marginflow.plans.forecast import forecast_customer_ltv
from marginflow.plans.lift import event_lift
from marginflow.plans.pacing import campaign_daily_pacing
from marginflow.plans.payback import cac_payback_curve
from marginflow.sources.tables import Tables


def test_payback_has_every_month_and_every_cost(spark):
    acquired = [(1, date(2025, 1, 5), "C", 10, True), (1, date(2025, 1, 5), "C", 10, True), (2, date(2025, 1, 6), "C", 10, True),
                (3, date(2025, 3, 1), None, 0, True), (4, date(2025, 1, 1), None, 0, False), (5, date(2025, 5, 1), "C", 9, True)]
    lines = [(1, date(2024, 12, 31), 5), (1, date(2025, 1, 31), 4), (1, date(2025, 3, 1), 12), (1, date(2025, 4, 30), 99), (3, date(2025, 3, 9), -1), (4, date(2025, 3, 9), 50)]
    got = cac_payback_curve(
        spark.createDataFrame(lines, "customer_id long, order_date date, contribution_profit_before_ads int"),
        spark.createDataFrame(acquired, "customer_id long, acquisition_date date, campaign_id string, acquisition_cost int, is_paid boolean"),
        as_of="2025-04-15",
    ).collect()
    rows = {(r["campaign_id"], r["month_number"]): (r["customers"], int(r["acquisition_cost"]), int(r["cumulative_profit"]), r["recovered_share"], r["paid_back"]) for r in got}
    assert rows == {
        ("C", 0): (2, 20, 9, 0.45, False), ("C", 1): (2, 20, 9, 0.45, False), ("C", 2): (2, 20, 21, 1.05, True), ("C", 3): (2, 20, 21, 1.05, True),
        (None, 0): (1, 0, -1, None, False), (None, 1): (1, 0, -1, None, False),
    }


def test_lift_leaves_days_of_other_events_out(spark):
    first = date(2025, 5, 1)
    daily = [(first + timedelta(d), 100 if d in (9, 10) else 50 if d == 12 else 10, d) for d in range(20) if d != 8]
    events = [("E1", date(2025, 5, 10), date(2025, 5, 11)), ("E2", date(2025, 5, 13), date(2025, 5, 13)), ("E3", date(2026, 1, 1), date(2026, 1, 2))]
    got = event_lift(
        spark.createDataFrame(daily, "date_day date, gross_revenue int, contribution_profit int"),
        spark.createDataFrame([(e, e, "holiday", s, t) for e, s, t in events], "event_id string, event_name string, event_type string, start_date date, end_date date"),
        reach_days=3,
    )
    rows = {r["event_id"]: tuple(r)[3:] for r in got.collect()}
    # Around E1: days 6, 7, 11 and 13; day 8 has no row, day 12 belongs to E2.
    assert rows["E1"] == (2, 4, 200, 19, 180.0, pytest.approx(19 - 2 * 37 / 4), pytest.approx(9.0))
    assert rows["E2"][:2] == (1, 4) and rows["E2"][6] == pytest.approx(4.0)
    assert rows["E3"] == (0, 0, None, None, None, None, None)


def test_pacing_against_an_even_plan(spark):
    campaigns = spark.createDataFrame([("C", date(2025, 1, 1), date(2025, 1, 4), 10)], "campaign_id string, start_date date, end_date date, planned_cac int")
    stamp = F.expr("timestamp_ntz'2025-02-01 00:00:00'")
    ads = spark.createDataFrame(
        [(date(2025, 1, 1), "C", 30, 4), (date(2025, 1, 3), "C", 0, 0), (date(2025, 1, 6), "C", 1, 0), (date(2025, 1, 1), "X", 9, 9)],
        "date_day date, campaign_id string, ad_spend int, new_customers int",
    ).withColumns({"product_id": F.lit("P"), "loaded_at": stamp})
    got = campaign_daily_pacing(campaigns, ads).orderBy("date_day").collect()
    assert [(r["date_day"].day, r["is_active"], int(r["spend_to_date"]), r["planned_to_date"], r["pacing"]) for r in got] == [
        (1, True, 30, 10.0, "over"), (2, True, 30, 20.0, "over"), (3, True, 30, 30.0, "on_plan"), (4, True, 30, 40.0, "under"), (6, False, 31, 40.0, "under"),
    ]


def _forecast(t, errors, **changed):
    tables = {n: changed.get(n, t[n]) for n in ("dim_customers", "fact_orders", "fact_order_items", "fact_refunds", "fact_subscriptions")}
    return forecast_customer_ltv(*tables.values(), errors)


def test_forecast_beats_both_simple_guesses(spark, sf_mid, scratch_dir):
    t = Tables(spark, sf_mid.replace("sf0.01", "sf0.1"))
    got = _forecast(t, f"{scratch_dir}/errors")
    money = t.fact_order_items.dropDuplicates(["order_item_id"]).join(t.fact_orders.select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"]), "order_id")
    back = t.fact_refunds.dropDuplicates(["refund_id"]).groupBy("order_item_id").agg(F.sum("refund_amount").alias("back"))
    value = money.join(back, "order_item_id", "left").join(t.dim_customers.select("customer_id", "first_order_date"), "customer_id")
    within = F.when(F.col("order_date") < F.date_add("first_order_date", 90), F.col("net_revenue_before_refunds") - F.coalesce("back", F.lit(0))).otherwise(0)
    value = value.groupBy("customer_id", "first_order_date").agg(F.sum(within).cast("double").alias("ltv"))
    grown_mean = value.where("first_order_date <= date'2025-09-30' - interval 90 days").agg(F.avg("ltv")).first()[0]
    compared = got.join(value.select("customer_id", "ltv"), "customer_id", "left").fillna(0.0, ["ltv"])
    error = lambda guess: F.avg((F.col("ltv") - guess) ** 2)
    n, model, observed, mean = compared.agg(
        F.count("predicted_ltv_90d"), error(F.col("predicted_ltv_90d")), error(F.col("observed_value")), error(F.lit(grown_mean))
    ).first()
    assert n == t.dim_customers.where("datediff(date'2025-09-30', first_order_date) BETWEEN 30 AND 89").count()
    assert model < 0.9 * observed and model < 0.9 * mean
    report = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert report["customers"] > 100 and report["model_error"] < min(report["observed_error"], report["mean_error"])


def test_forecast_ignores_what_happened_later(spark, sf_mid, scratch_dir):
    t = Tables(spark, sf_mid)
    after = lambda column: F.col(column) > F.lit("2025-09-30").cast("date")
    changed = _forecast(
        t, f"{scratch_dir}/later",
        fact_orders=t.fact_orders.where(~after("order_date")),
        fact_refunds=t.fact_refunds.where(~after("refund_date")),
        fact_subscriptions=t.fact_subscriptions.where(~after("start_date")).withColumn("cancellation_date", F.when(~after("cancellation_date"), F.col("cancellation_date"))),
    )
    rounded = lambda df: {(r[0], r[2], round(r[3], 6)) for r in df.collect()}
    assert rounded(changed) == rounded(_forecast(t, f"{scratch_dir}/known"))


def test_forecast_without_grown_customers_is_the_value_observed(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    young = t.dim_customers.where("first_order_date > date'2025-07-10'")
    rows = _forecast(t, f"{scratch_dir}/young", dim_customers=young).collect()
    assert rows and all(r["predicted_ltv_90d"] == float(r["observed_value"]) for r in rows)
