"""Hand-worked ad attribution, baskets, billing and closed months."""

from datetime import date, datetime

import pytest

from marginflow.plans.attribution import attribute_ad_orders
from marginflow.plans.baskets import basket_affinity
from marginflow.plans.billing import reconcile_subscription_billing
from marginflow.plans.restatements import restate_closed_months

TOUCHES = "touch_id long, touched_at timestamp_ntz, touch_type string, customer_id long, campaign_id string, order_id long"


def test_last_ad_before_checkout_wins(spark):
    at = lambda day, hour=0, minute=0: datetime(2025, 3, day, hour, minute)
    touches = [
        (1, at(1, 8), "ad_view", 7, "C1", None),
        (2, at(1, 9), "ad_click", 7, "C2", None),
        (3, at(1, 9), "ad_view", 7, "C3", None),  # the same second: the higher id wins
        (4, at(1, 9), "checkout", 7, None, 10),
        (5, at(1, 9, 1), "ad_click", 7, "C9", None),  # after the first order, before the others
        (6, at(15, 9, 1), "checkout", 7, None, 11),  # exactly fourteen days later
        (7, at(15, 9, 2), "checkout", 7, None, 12),  # a minute too late
        (8, at(15, 9, 2), "ad_click", None, "C8", None),
        (9, at(15, 9, 0), "ad_click", 8, "C8", None),
        (10, at(16, 9), "checkout", 7, None, 11),  # a later checkout of the same order
    ]
    orders = [(10, 7, date(2025, 3, 1), 5), (10, 7, date(2025, 3, 1), 5), (11, 7, date(2025, 3, 15), 6), (12, 7, date(2025, 3, 15), 7), (13, 9, date(2025, 3, 2), 8)]
    frame = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, net_revenue_before_refunds int")
    got = attribute_ad_orders(frame, spark.createDataFrame(touches + touches[:3], TOUCHES)).orderBy("order_id").collect()
    assert [(r["order_id"], r["touch_id"], r["campaign_id"]) for r in got] == [(10, 3, "C3"), (11, 5, "C9"), (12, None, None), (13, None, None)]
    assert got[1]["checkout_at"] == at(15, 9, 1) and got[3]["checkout_at"] is None


def test_customer_with_many_touches_keeps_the_right_one(spark):
    """One customer holds nearly all touches; each day's sort stays that day's."""
    ads = spark.range(20_000).selectExpr(
        "id AS touch_id", "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, id * 30) AS touched_at", "'ad_view' AS touch_type",
        "1L AS customer_id", "concat('C', id % 7) AS campaign_id", "NULL::bigint AS order_id",
    )
    placed = spark.range(200).selectExpr(
        "id + 100000 AS touch_id", "timestamp_ntz'2025-01-01 00:00:10' + make_dt_interval(0, 0, id * 3000) AS touched_at", "'checkout' AS touch_type",
        "1L AS customer_id", "NULL AS campaign_id", "id AS order_id",
    )
    orders = spark.range(200).selectExpr("id AS order_id", "1L AS customer_id", "date'2025-01-01' AS order_date", "1 AS net_revenue_before_refunds")
    got = attribute_ad_orders(orders, ads.unionByName(placed)).collect()
    assert {r["order_id"]: r["touch_id"] for r in got} == {i: i * 100 for i in range(200)}


def test_pairs_count_baskets_not_lines(spark):
    lines = [(1, "A"), (1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (3, "A"), (4, "A"), (4, "C"), (99, "A"), (99, "B")]
    items = spark.createDataFrame(lines, "order_id long, product_id string")
    orders = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "order_id long")
    got = {(r["product_a"], r["product_b"]): tuple(r)[2:] for r in basket_affinity(items, orders).collect()}
    assert got == {("A", "B"): (2, 3, 2, 1.0), ("A", "C"): (2, 3, 2, 1.0), ("B", "C"): (1, 2, 2, pytest.approx(0.75))}


def test_billing_keeps_unmatched_rows_of_both_sides(spark, scratch_dir):
    orders = [(1, date(2025, 1, 5), 10, True), (1, date(2025, 1, 5), 10, True), (2, date(2025, 1, 6), 10, True), (3, date(2025, 1, 7), 10, True),
              (4, date(2025, 2, 1), 10, True), (5, date(2025, 1, 1), 10, False)]
    charges = [(1, 1, datetime(2025, 1, 5), 10, "paid"), (2, 2, datetime(2025, 1, 6), 10, "paid"), (2, 2, datetime(2025, 1, 6), 10, "paid"),
               (3, 2, datetime(2025, 2, 6), 10, "paid"), (4, 3, datetime(2025, 1, 7), 10, "declined"), (5, 4, datetime(2025, 2, 1), 9, "paid"),
               (6, None, datetime(2025, 3, 1), 4, "paid"), (7, 5, datetime(2025, 3, 2), 3, "paid"), (8, 77, datetime(2025, 3, 2), 2, "paid")]
    out = f"{scratch_dir}/billing"
    got = reconcile_subscription_billing(
        spark.createDataFrame(orders, "order_id long, order_date date, net_revenue_before_refunds int, is_subscription_order boolean"),
        spark.createDataFrame(charges, "charge_id long, order_id long, charged_at timestamp_ntz, amount int, charge_status string"), out,
    ).collect()
    assert {(r["month"].month, r["outcome"]): (r["cases"], int(r["ordered_amount"]), int(r["collected_amount"])) for r in got} == {
        (1, "matched"): (1, 10, 10), (1, "overcharged"): (1, 10, 20), (1, "unpaid"): (1, 10, 0), (2, "undercharged"): (1, 10, 9), (3, "no_order"): (3, 0, 9),
    }
    written = spark.read.parquet(out).collect()
    assert {(r["outcome"], r["order_id"], r["charge_id"]) for r in written} == {
        ("overcharged", 2, None), ("unpaid", 3, None), ("undercharged", 4, None), ("no_order", None, 6), ("no_order", 5, 7), ("no_order", 77, 8),
    }


def test_months_move_by_what_was_loaded_after_their_close(spark):
    early, late = datetime(2025, 2, 5, 23, 59), datetime(2025, 2, 6)
    items = spark.createDataFrame(
        [(1, 1, 100, 10, None, 90, early), (2, 1, 50, 0, 5, 45, late), (3, 2, 7, 0, 0, 7, early), (4, 99, 1, 0, 0, 1, early)],
        "order_item_id long, order_id long, gross_revenue int, discount_amount int, coupon_amount int, net_revenue_before_refunds int, loaded_at timestamp_ntz",
    )
    orders = spark.createDataFrame([(1, date(2025, 1, 31), early), (2, date(2025, 1, 2), late)], "order_id long, order_date date, loaded_at timestamp_ntz")
    refunds = spark.createDataFrame(
        [(1, 1, 20, early), (1, 1, 20, early), (2, 1, 5, late), (3, 3, 7, early)], "refund_id long, order_item_id long, refund_amount int, loaded_at timestamp_ntz"
    )
    ads = spark.createDataFrame(
        [(date(2025, 1, 1), "C", "P", 3, datetime(2025, 1, 2)), (date(2025, 1, 1), "C", "P", 4, late), (date(2025, 3, 1), "C", "P", 9, datetime(2025, 6, 1))],
        "date_day date, campaign_id string, product_id string, ad_spend int, loaded_at timestamp_ntz",
    )
    got = {(r["month"].month, r["measure"]): (int(r["at_close"]), int(r["current"]), int(r["change"])) for r in restate_closed_months(items, orders, refunds, ads).collect()}
    nothing = {(3, m): (0, 0, 0) for m in ("gross_revenue", "discounts", "refunds", "net_revenue")}
    assert got == nothing | {
        (1, "gross_revenue"): (100, 157, 57), (1, "discounts"): (10, 15, 5), (1, "refunds"): (20, 32, 12), (1, "net_revenue"): (70, 110, 40),
        (1, "ad_spend"): (3, 4, 1), (3, "ad_spend"): (0, 9, 9),
    }
