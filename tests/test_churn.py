"""The life table by hand, and how well churn risks foretell cancellations."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from marginflow.plans import churn
from marginflow.sources.tables import Tables


def test_life_table_counts_those_still_there(spark, monkeypatch):
    monkeypatch.setattr(churn, "SMOOTHED", 0)
    ended = spark.createDataFrame([(1, True), (1, False), (3, True), (3, False), (4, True)], "age int, cancelled boolean")
    rows = {r["age"]: (r["past"], r["soon"]) for r in churn.life_table(ended, 2).collect()}
    assert rows == {
        0: (0, pytest.approx(1 / 5)), 1: (pytest.approx(1 / 5), pytest.approx(1 / 3)), 2: (pytest.approx(1 / 5), pytest.approx(4 / 3)),
        3: (pytest.approx(8 / 15), 1), 4: (pytest.approx(23 / 15), 0),
    }


def test_risks_foretell_cancellations_and_ignore_the_future(spark, sf_large, scratch_dir):
    t = Tables(spark, sf_large)
    subscriptions = t.fact_subscriptions
    scored = churn.score_churn_risk(subscriptions, t.dim_customers, f"{scratch_dir}/churn").cache()
    later = subscriptions.select("subscription_id", "cancellation_date").distinct()
    rows = scored.join(later, "subscription_id").select("churn_risk", (F.coalesce(F.col("cancellation_date") <= "2025-11-29", F.lit(False))).alias("left")).collect()
    assert len(rows) == scored.count() > 1000
    assert all(0 <= r["churn_risk"] <= 1 for r in rows)
    cancelled = sum(r["left"] for r in rows)
    rate = cancelled / len(rows)
    assert sum((r["left"] - r["churn_risk"]) ** 2 for r in rows) < sum((r["left"] - rate) ** 2 for r in rows)
    riskiest = sorted(rows, key=lambda r: -r["churn_risk"])[: len(rows) // 10]
    assert sum(r["left"] for r in riskiest) > cancelled / 5
    (report,) = spark.read.parquet(f"{scratch_dir}/churn").collect()
    assert report["subscriptions"] > 100 and report["model_error"] < report["one_risk_error"]

    day = F.lit("2025-09-30").cast("date")
    known_then = subscriptions.where(F.col("start_date") <= day).withColumn("cancellation_date", F.when(F.col("cancellation_date") <= day, F.col("cancellation_date")))
    again = churn.score_churn_risk(known_then, t.dim_customers, f"{scratch_dir}/churn_then")
    assert {r["subscription_id"]: r["churn_risk"] for r in again.collect()} == pytest.approx({r["subscription_id"]: r["churn_risk"] for r in scored.collect()})


def test_odd_and_missing_subscriptions(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    rows = churn.score_churn_risk(t.fact_subscriptions, t.dim_customers, f"{scratch_dir}/churn_odd").collect()
    assert rows and len({r["subscription_id"] for r in rows}) == len(rows) and all(r["churn_risk"] is not None for r in rows)
    none = t.fact_subscriptions.where(F.lit(False))
    assert churn.score_churn_risk(none, t.dim_customers, f"{scratch_dir}/churn_none").collect() == []
    fresh = spark.createDataFrame([(1, 1, date(2025, 9, 30), None, 30, None)], "subscription_id long, customer_id long, start_date date, cancellation_date date, billing_frequency_days int, initial_coupon_code string")
    assert [r["churn_risk"] for r in churn.score_churn_risk(fresh, t.dim_customers, f"{scratch_dir}/churn_fresh").collect()] == [0]
