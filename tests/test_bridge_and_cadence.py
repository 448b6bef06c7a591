"""Hand-worked margin bridge and renewal gaps."""

from datetime import date

import pytest

from marginflow.operators.subscriptions import subscriber_order_cadence
from marginflow.plans.bridge import STEPS, margin_bridge


def test_effects_add_up_and_unchanged_rates_have_none(spark):
    columns = "date_day date, product_id string, gross_revenue double, discounts double, refunds double, cogs double, amazon_fees double, ad_spend double"
    rows = [
        (date(2024, 5, 1), "A", 100.0, 10.0, 10.0, 20.0, 10.0, 10.0),
        (date(2025, 5, 1), "A", 200.0, 20.0, 20.0, 60.0, 20.0, 20.0),
        (date(2025, 5, 1), "B", 50.0, 0.0, 0.0, 10.0, 5.0, 5.0),
    ]
    got = {r["product_id"]: r for r in margin_bridge(spark.createDataFrame(rows, columns)).collect()}
    a = got["A"]
    assert a["margin_base"] == pytest.approx(0.5) and a["margin_year"] == pytest.approx(0.375)
    assert sum(a[name] for _, name in STEPS) == pytest.approx(a["margin_change"])
    assert a["cogs_effect"] == pytest.approx(-0.125) and a["fee_effect"] == 0 and a["discount_effect"] == 0
    assert got["B"]["margin_base"] is None and got["B"]["margin_year"] == pytest.approx(0.6)
    assert got["B"]["margin_change"] is None and got["B"]["cogs_effect"] is None


def test_skipped_doubled_and_open_gaps(spark):
    subs = spark.createDataFrame(
        [(1, 7, "A", date(2025, 1, 1), None, 30)],
        "subscription_id long, customer_id long, product_id string, start_date date, cancellation_date date, billing_frequency_days int",
    )
    days = [(10, date(2025, 1, 31)), (11, date(2025, 2, 5)), (12, date(2025, 4, 30)), (12, date(2025, 4, 30))]
    orders = spark.createDataFrame([(o, 7, d, True) for o, d in days], "order_id long, customer_id long, order_date date, is_subscription_order boolean")
    items = spark.createDataFrame([(o, "A") for o, _ in days], "order_id long, product_id string")
    got = subscriber_order_cadence(subs, orders, items, as_of="2025-05-20").orderBy("gap_number").collect()
    assert [(r["order_id"], r["gap_days"], r["status"]) for r in got] == [
        (10, 30, "on_time"), (11, 5, "doubled"), (12, 84, "skipped"), (None, 20, "open"),
    ]
