"""Every integrity check is seen to fail on corrupted input, and the
validation run reports every check.

The corrupted rows (repeated or NULL ids, orphan lines, a header off by a
cent) are made on purpose for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marginflow.operators import checks
from marginflow.plans.validation import CHECK_NAMES, ValidationSubjects, check_plans, run_data_validation
from marginflow.sources.tables import Tables


def test_uniqueness_fails_on_a_repeated_or_null_id(spark, sf_small):
    t = Tables(spark, sf_small)
    orders = t.fact_orders.dropDuplicates(["order_id"])
    assert checks.check_unique_orders(orders).collect()[0]["passed"]
    assert not checks.check_unique_orders(orders.unionByName(orders.limit(1))).collect()[0]["passed"]
    nulled = orders.withColumn("order_id", F.when(F.col("order_id") == F.col("order_id"), None).cast("bigint"))
    assert not checks.check_unique_orders(nulled.limit(1)).collect()[0]["passed"]
    empty = orders.limit(0)
    assert checks.check_unique_orders(empty).collect()[0]["passed"]


def test_parent_checks_count_orphans(spark, sf_small):
    t = Tables(spark, sf_small)
    orders = t.fact_orders
    items = t.fact_order_items.join(orders.select("order_id"), "order_id", "left_semi")
    assert checks.check_item_orders(items, orders).collect()[0]["passed"]
    orphan = items.limit(1).withColumn("order_id", F.lit(-1).cast("bigint"))
    row = checks.check_item_orders(items.unionByName(orphan), orders).collect()[0]
    assert (row["orphan_lines"], row["orphan_orders"], row["passed"]) == (1, 1, False)


def test_reconciliation_fails_on_a_cent(spark, sf_small):
    t = Tables(spark, sf_small)
    items = t.fact_order_items.dropDuplicates(["order_item_id"])
    from marginflow.operators.derive import rollup_order_headers

    headers = rollup_order_headers(items).select(
        "order_id",
        F.col("gross_revenue").cast("decimal(12,2)").alias("gross_revenue"),
        F.col("discounts").cast("decimal(12,2)").alias("discounts"),
        F.col("coupons").cast("decimal(12,2)").alias("coupons"),
        F.col("net_revenue_before_refunds").cast("decimal(12,2)").alias("net_revenue_before_refunds"),
        F.col("units").cast("int").alias("units"),
    )
    assert checks.check_order_reconciliation(headers, items).collect()[0]["passed"]
    first = headers.agg(F.min("order_id")).collect()[0][0]
    off = headers.withColumn(
        "gross_revenue",
        F.when(F.col("order_id") == first, F.col("gross_revenue") + F.lit(Decimal("0.01"))).otherwise(
            F.col("gross_revenue")
        ).cast("decimal(12,2)"),
    )
    row = checks.check_order_reconciliation(off, items).collect()[0]
    assert row["mismatched_orders"] == 1 and not row["passed"]


def test_date_coverage_ignores_gaps_but_not_bounds(spark):
    dates = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 6, 1),), (dt.date(2025, 12, 31),)], "d date")
    assert checks.check_date_coverage(dates, "d").collect()[0]["passed"]
    short = dates.where(F.col("d") < dt.date(2025, 12, 31))
    assert not checks.check_date_coverage(short, "d").collect()[0]["passed"]
    assert checks.check_date_coverage(dates.limit(0), "d").collect()[0]["passed"] is None


def test_validation_reports_every_check_and_never_null(spark, sf_small):
    t = Tables(spark, sf_small)
    ids = sorted(r[0] for r in t.dim_campaigns.select("campaign_id").collect())
    subjects = ValidationSubjects(
        spend_campaign=ids[0], cheap_campaign=ids[0], premium_campaign=ids[-1], coupon_campaign=ids[0],
        benchmark_campaign=ids[-1], spike_campaign=ids[0],
    )
    rows = run_data_validation(spark, t, subjects).collect()
    assert [r["check_name"] for r in rows] == list(CHECK_NAMES)
    assert all(r["passed"] in (True, False) for r in rows)
    # The raw export repeats rows, so uniqueness must fail on it.
    assert not {r["check_name"]: r["passed"] for r in rows}["check_unique_items"]


def test_missing_subject_is_a_failed_verdict(spark, sf_small):
    t = Tables(spark, sf_small)
    rows = run_data_validation(spark, t, ValidationSubjects(refund_product="NO-SUCH-SKU")).collect()
    assert {r["check_name"]: r["passed"] for r in rows}["refund_outliers"] is False


def test_months_and_factor_of_the_caller_decide(spark, sf_mid):
    """Peak and base months swapped turn the verdict on the season; other deal days turn that on the margin."""
    t = Tables(spark, sf_mid)
    verdict = lambda name, **given: check_plans(t, ValidationSubjects(**given))[name]().first()["passed"]
    low = {"thresholds": {"seasonality_factor": 1.0}}
    usual, swapped = verdict("seasonality_lift", **low), verdict("seasonality_lift", peak_months=(1, 2, 3), base_months=(6, 7, 8), **low)
    assert usual != swapped
    assert not verdict("seasonality_lift", thresholds={"seasonality_factor": 100.0})
    assert verdict("event_margin_compression") is True
    assert verdict("event_margin_compression", deal_events=("No such event",)) is False
    assert verdict("event_margin_compression", deal_months=()) is False
