"""What renewal orders were worth against what was collected for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM, money_sum
from marginflow.sources.sinks import replace_output


def billing_cases(orders: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per subscription order, and per paid charge that belongs to none.

    Orders are ``unpaid`` without a paid charge, else ``matched``, ``overcharged``
    or ``undercharged``; a charge without such an order is ``no_order``.
    """
    renewals = (
        orders.where("is_subscription_order")
        .select("order_id", F.col("order_date").alias("day"), F.col("net_revenue_before_refunds").cast(MONEY_SUM).alias("ordered"))
        .dropDuplicates(["order_id"])
    )
    paid = charges.where(F.col("charge_status") == "paid").select("charge_id", "order_id", "charged_at", "amount").dropDuplicates(["charge_id"])
    named = paid.where("order_id is not null")
    collected = named.groupBy("order_id").agg(money_sum("amount").alias("collected"))
    billed = renewals.join(collected, "order_id", "left")
    outcome = (
        F.when(F.col("collected").isNull(), "unpaid")
        .when(F.col("collected") == F.col("ordered"), "matched")
        .when(F.col("collected") > F.col("ordered"), "overcharged")
        .otherwise("undercharged")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    of_orders = billed.select(
        outcome.alias("outcome"), "order_id", F.lit(None).cast("long").alias("charge_id"), "day", "ordered", F.coalesce("collected", zero).alias("collected")
    )
    # Charges without an order id skip the join, where they would all meet in one task.
    loose = named.join(renewals.select("order_id"), "order_id", "left_anti").unionByName(paid.where("order_id is null"))
    of_charges = loose.select(
        F.lit("no_order").alias("outcome"), "order_id", "charge_id", F.to_date("charged_at").alias("day"), zero.alias("ordered"),
        F.col("amount").cast(MONEY_SUM).alias("collected"),
    )
    return of_orders.unionByName(of_charges)


def reconcile_subscription_billing(orders: DataFrame, charges: DataFrame, mismatches: str) -> DataFrame:
    """Cases and amounts per month and outcome; every case that does not match goes to ``mismatches``.

    The collected amounts add up to all paid charges.
    """
    cases = billing_cases(orders, charges)
    spark = orders.sparkSession
    replace_output(spark, mismatches, lambda: cases.where("outcome <> 'matched'").write.mode("overwrite").parquet(mismatches))
    return cases.groupBy(F.trunc("day", "month").alias("month"), "outcome").agg(
        F.count("*").alias("cases"), money_sum("ordered").alias("ordered_amount"), money_sum("collected").alias("collected_amount")
    )


BILLED_AGAINST_ORDERED_SQL = """
WITH renewals AS (SELECT DISTINCT order_id, order_date, net_revenue_before_refunds AS ordered FROM fact_orders WHERE is_subscription_order),
paid AS (SELECT DISTINCT charge_id, order_id, charged_at, amount FROM fact_subscription_charges WHERE charge_status = 'paid'),
cases AS (
    SELECT date_trunc('month', any_value(r.order_date))::DATE AS month, any_value(r.ordered) AS ordered, coalesce(sum(p.amount), 0) AS collected,
        CASE WHEN count(p.charge_id) = 0 THEN 'unpaid' WHEN sum(p.amount) = any_value(r.ordered) THEN 'matched'
            WHEN sum(p.amount) > any_value(r.ordered) THEN 'overcharged' ELSE 'undercharged' END AS outcome
    FROM renewals r LEFT JOIN paid p USING (order_id) GROUP BY r.order_id
    UNION ALL
    SELECT date_trunc('month', charged_at)::DATE, 0, amount, 'no_order' FROM paid
    WHERE NOT EXISTS (SELECT 1 FROM renewals r WHERE r.order_id = paid.order_id))
SELECT month, outcome, count(*) AS cases, sum(ordered)::DECIMAL(22,2) AS ordered_amount, sum(collected)::DECIMAL(22,2) AS collected_amount
FROM cases GROUP BY ALL
"""
