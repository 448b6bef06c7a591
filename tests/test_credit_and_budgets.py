"""Campaign credit, refund onsets and budget splits against plain computations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from marginflow import jobs
from marginflow.plans.budgets import best_split, reallocate_ad_spend
from marginflow.plans.credit import ORDERS_BY_CONTACT_SQL, contact_frequency, credit_campaigns
from marginflow.plans.refund_onset import REFUND_RATE_CHANGE_SQL, date_refund_problems
from tests.compare import assert_same_rows

TOUCHES = "touch_id long, touched_at timestamp_ntz, touch_type string, customer_id long, campaign_id string"


def credited(spark, rows):
    return {r["campaign_id"]: tuple(r)[1:] for r in credit_campaigns(spark.createDataFrame(rows, TOUCHES)).collect()}


def plain_credit(rows):
    """Removal effects by walking the chain step by step until nothing is left on the way."""
    ways = defaultdict(list)
    for touch in sorted(set(rows), key=lambda r: (r[1], r[2] == "checkout", r[0])):
        if touch[3] is not None and (touch[2] == "checkout" or (touch[2] in ("ad_view", "ad_click") and touch[4])):
            ways[touch[3]].append("order" if touch[2] == "checkout" else touch[4])
    steps, orders = defaultdict(Counter), 0
    for way in ways.values():
        state = "start"
        for at in [*way, "none"]:
            if state != "start" or at not in ("order", "none"):
                steps[state][at] += 1
                orders += at == "order"
            state = "start" if at == "order" else at

    def chance(removed=None):
        here, won = {"start": 1.0}, 0.0
        for _ in range(2000):
            after = defaultdict(float)
            for state, p in here.items():
                for to, times in steps[state].items():
                    after[to] += p * times / sum(steps[state].values())
            won += after.pop("order", 0.0)
            here = {s: p for s, p in after.items() if s not in ("none", removed)}
        return won

    campaigns = {c for counts in steps.values() for c in counts} - {"order", "none"}
    effects = {c: 1 - chance(c) / chance() for c in campaigns}
    return {c: (sum(s[c] for s in steps.values()), e, orders * e / sum(effects.values())) for c, e in effects.items()}


def test_credit_equals_walking_the_chain(spark):
    rng = random.Random(5)
    kinds = ("ad_view", "ad_view", "ad_click", "checkout", "site_visit")
    rows = []
    for i in range(1500):
        kind = rng.choice(kinds)
        campaign = rng.choice(["C1", "C2", "C3", "C4", None]) if kind != "checkout" else None
        # Hours over few days: equal times, and ways that run over midnight.
        rows.append((i, datetime(2025, 1, 1) + timedelta(hours=rng.randrange(200)), kind, rng.choice([*range(60), None, 1, 1, 1]), campaign))
    got, expected = credited(spark, rows + rows[:200]), plain_credit(rows)
    assert got.keys() == expected.keys()
    for campaign, values in expected.items():
        assert got[campaign] == pytest.approx(values), campaign


def test_credit_without_orders_or_touches(spark):
    at = datetime(2025, 1, 1)
    assert credited(spark, [(1, at, "ad_view", 1, "C1"), (2, at, "checkout", 2, None)]) == {"C1": (1, None, None)}
    assert credited(spark, [(2, at, "checkout", 2, None)]) == {}


def test_contacts_count_from_the_previous_checkout(spark, sf_mid, odd_dir):
    at = lambda day, hour=0: datetime(2025, 1, day, hour)
    rows = [(1, at(1), "ad_view", 1, "A"), (2, at(1, 5), "ad_click", 1, "B"), (3, at(3), "checkout", 1, None), (4, at(3), "ad_view", 1, "A"),
            (5, at(3, 1), "ad_view", 1, "A"), (6, at(9), "checkout", 1, None), (7, at(9, 1), "checkout", 1, None), (8, at(1), "ad_view", 2, "A")]
    got = contact_frequency(spark.createDataFrame(rows + rows[:3], TOUCHES)).collect()
    # Touch 4 falls in the second of the first checkout and so comes before it.
    assert {r["contacts"]: tuple(r)[1:] for r in got} == {3: (1, 1, 1.0), 1: (3, 1, pytest.approx(1 / 3))}
    for tables in (sf_mid, odd_dir):
        assert_same_rows(jobs.contact_frequency(spark, tables), tables, ORDERS_BY_CONTACT_SQL)


def test_refunds_run_high_since_a_batch(spark):
    first = date(2025, 1, 1)
    orders = [(d, first + timedelta(d)) for d in range(40)]
    items = [(d * 10 + i, d, "P") for d in range(40) for i in range(10)]
    # One in ten comes back, from day 25 on one in two; the last days are too young to count.
    refunds = [(line,) for line, d, _ in items if line % 10 == 0 or (d >= 25 and line % 2 == 0)]
    frames = (
        spark.createDataFrame(items + items[:9] + [(9999, 777, "P")], "order_item_id long, order_id long, product_id string"),
        spark.createDataFrame(orders, "order_id long, order_date date"), spark.createDataFrame(refunds + refunds[:3], "order_item_id long"),
    )
    (found,) = date_refund_problems(*frames, as_of="2025-02-09", wait_days=5).collect()
    assert (found["since"], found["rate_before"], found["rate_since"]) == (first + timedelta(25), 0.1, 0.5) and found["score"] > 0
    assert date_refund_problems(*frames, as_of="2025-02-09", wait_days=5, min_lines=200).count() == 0


def test_refund_onsets_equal_their_statement(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        assert_same_rows(jobs.date_refund_problems(spark, tables), tables, REFUND_RATE_CHANGE_SQL, rel=1e-7)


def test_no_other_split_wins_more_customers():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = rng.integers(1, 7)
        response, lowest = rng.uniform(0.02, 9, n), rng.uniform(1, 50, n)
        highest = lowest + rng.uniform(0.1, 90, n)
        spend = rng.uniform(lowest, highest)
        best = best_split(spend.sum(), response, lowest, highest)
        assert best.sum() == pytest.approx(spend.sum()) and (best >= lowest - 1e-9).all() and (best <= highest + 1e-9).all()
        # Moving a little money between any two campaigns never helps.
        customers = lambda x: (response * np.log(x)).sum()
        assert customers(best) >= customers(spend) - 1e-9
        for a in range(n):
            for b in range(n):
                moved = min(0.01, best[a] - lowest[a], highest[b] - best[b])
                if a != b and moved > 1e-6:
                    other = best.copy()
                    other[a], other[b] = other[a] - moved, other[b] + moved
                    assert customers(other) <= customers(best) + 1e-9


def test_budgets_move_between_responding_campaigns_only(spark):
    weeks = [date(2025, 1, 6), date(2025, 1, 13)]
    rows = [(weeks[0], "A", 100, 10), (weeks[1], "A", 200, 20), (weeks[0], "B", 200, 12), (weeks[1], "B", 100, 11),
            (weeks[0], "flat", 70, 5), (weeks[0], "worse", 10, 9), (weeks[1], "worse", 20, 1), (weeks[1], "idle", 0, 3)]
    weekly = spark.createDataFrame(rows, "week_start date, campaign_id string, ad_spend int, new_customers long").selectExpr(
        "week_start", "campaign_id", "cast(ad_spend as decimal(22,2)) ad_spend", "new_customers"
    )
    got = {(r["week_start"], r["campaign_id"]): r for r in reallocate_ad_spend(weekly).collect()}
    assert {k: r["best_spend"] for k, r in got.items()} == pytest.approx({
        (weeks[0], "A"): 200, (weeks[0], "B"): 100, (weeks[1], "A"): 200, (weeks[1], "B"): 100, (weeks[0], "flat"): 70, (weeks[0], "worse"): 10, (weeks[1], "worse"): 20,
    })
    assert got[weeks[0], "A"]["expected_customers"] == pytest.approx(10) and got[weeks[0], "A"]["best_customers"] == pytest.approx(20)
    assert got[weeks[0], "flat"]["expected_customers"] is None and got[weeks[1], "worse"]["best_customers"] is None


def test_tables_keep_their_totals(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        credit = jobs.credit_campaigns(spark, tables).collect()
        assert credit and all(0 <= r["removal_effect"] <= 1 + 1e-9 for r in credit)
        totals = defaultdict(lambda: [0.0, 0.0])
        for row in jobs.reallocate_ad_spend(spark, tables).collect():
            totals[row["week_start"]][0] += float(row["ad_spend"])
            totals[row["week_start"]][1] += row["best_spend"]
        assert totals and all(a == pytest.approx(b) for a, b in totals.values())
