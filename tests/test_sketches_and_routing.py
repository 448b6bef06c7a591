"""Approximate aggregates stay within their error bounds; question routing
follows the topic order."""

import pytest
from pyspark.sql import functions as F

from marginflow.plans.insights import route_questions
from marginflow.plans.sketches import approx_daily_customers, approx_order_value_quantiles
from marginflow.sources.tables import Tables


def test_daily_customers_within_five_percent_and_exact_when_small(spark, sf_mid):
    orders = Tables(spark, sf_mid).fact_orders
    exact = orders.where(F.col("customer_id").isNotNull()).groupBy("order_date").agg(
        F.countDistinct("customer_id").alias("exact")
    )
    got = approx_daily_customers(orders).join(exact, "order_date", "left").collect()
    assert len(got) == orders.select("order_date").distinct().count()
    for r in got:
        true = r["exact"] or 0
        if true <= 100:
            assert r["customers"] == true
        else:
            assert abs(r["customers"] - true) <= 0.05 * true


def test_order_value_quantiles_are_observed_values_near_the_exact_rank(spark, sf_mid):
    orders = Tables(spark, sf_mid).fact_orders
    got = {r["month"]: r for r in approx_order_value_quantiles(orders).collect()}
    values = (
        orders.dropDuplicates(["order_id"]).where(F.col("net_revenue_before_refunds").isNotNull())
        .select(F.trunc("order_date", "month").alias("month"), F.col("net_revenue_before_refunds").cast("double").alias("v"))
        .groupBy("month").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    )
    for row in values:
        vs, q = row["vs"], got[row["month"]]
        n = len(vs)
        assert q["orders"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(vs) if v == q[col]]
            assert ranks, "a quantile must be an observed value"
            target = p * n
            assert min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize(
    "text, topic",
    [
        # Questions below are made up for the test.
        ("What should we do next?", "next_steps"),
        ("Which transaction grew?", "next_steps"),
        ("Do SUBSCRIBERS stay longer?", "subscribers"),
        ("one-time buyers vs others", "subscribers"),
        ("one\ntime buyers", "subscribers"),
        ("Is our CAC getting worse?", "spend_curve"),
        ("Where are we losing margin?", "growth_risk"),
        ("Which SKU wins?", "best_product"),
        ("Why is margin down?", "margin_decline"),
        (None, "margin_decline"),
    ],
)
def test_route_questions(spark, text, topic):
    df = spark.createDataFrame([(1, 0, text)], "conv_id bigint, turn bigint, text string")
    assert route_questions(df).collect()[0]["topic"] == topic
