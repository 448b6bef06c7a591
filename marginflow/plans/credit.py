"""Orders credited to campaigns by what would be lost without each one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import ratio
from marginflow.plans.attribution import AD_TOUCHES


def ad_moments(touches: DataFrame) -> DataFrame:
    """Ad contacts and checkouts per customer and day, each once; ``at`` sorts them in time."""
    ad = F.col("touch_type").isin(*AD_TOUCHES) & F.col("campaign_id").isNotNull()
    checkout = F.col("touch_type") == "checkout"
    # Fields in the order of time; an ad in the second of a checkout comes before it.
    moment = F.struct("touched_at", checkout.alias("checkout"), "touch_id", F.when(~checkout, F.col("campaign_id")).alias("campaign_id"))
    return (
        touches.where(F.col("customer_id").isNotNull() & (ad | checkout))
        .select("customer_id", F.to_date("touched_at").alias("day"), moment.alias("at"))
        .dropDuplicates(["customer_id", "day", "at"])
    )


def ad_steps(touches: DataFrame) -> DataFrame:
    """How often one state of a customer's way to an order follows another.

    A way leads over the campaigns touched since the last checkout.  ``came_from``
    is NULL at its start; ``campaign_id`` is NULL at its end, where ``ordered``
    tells a checkout from a way that ended without one.

    Rows of a customer are put in order one day at a time, and days are then
    linked by their first and last row.  So the longest sort is one day of one
    customer, however many touches a customer collects.
    """
    moments = ad_moments(touches)
    within = Window.partitionBy("customer_id", "day").orderBy("at")
    on_a_day = moments.select(F.lag("at").over(within).alias("a"), F.col("at").alias("b")).where("a is not null")
    days = moments.groupBy("customer_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    across = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("first", "last", F.lag("last").over(across).alias("before"), F.lead("day").over(across).isNull().alias("ends"))
    between = days.select(F.col("before").alias("a"), F.col("first").alias("b"))
    ends = days.where("ends").select(F.col("last").alias("a"), F.lit(None).cast(moments.schema["at"].dataType).alias("b"))
    pairs = on_a_day.unionByName(between).unionByName(ends)
    steps = pairs.select(F.col("a.campaign_id").alias("came_from"), "b.campaign_id", F.coalesce("b.checkout", F.lit(False)).alias("ordered"))
    # Checkouts without an ad since the one before are no way at all.
    steps = steps.where("came_from is not null or campaign_id is not null")
    return steps.groupBy("came_from", "campaign_id", "ordered").agg(F.count("*").alias("times"))


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse by pivots on the diagonal, which is never 0 where every way ends."""
    m = matrix.copy()
    for k in range(len(m)):
        pivot, column, row = m[k, k], m[:, k].copy(), m[k] / m[k, k]
        m -= np.outer(column, row)
        m[k], m[:, k] = row, -column / pivot
        m[k, k] = 1 / pivot
    return m


def _credit(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effects from the counted steps.

    Without a campaign, the chance of an order falls by the chance to come
    there at all, times the chance of an order from there.
    """
    into = steps[steps["campaign_id"].notna()]
    touched = into.groupby("campaign_id")["times"].sum().sort_index()
    place = {campaign: i for i, campaign in enumerate(touched.index)}
    start, order, onward = np.zeros(len(place)), np.zeros(len(place)), np.zeros((len(place), len(place)))
    for a, b, ordered, times in zip(steps["came_from"], steps["campaign_id"], steps["ordered"], steps["times"], strict=True):
        if pd.isna(a):
            start[place[b]] += times
        elif not pd.isna(b):
            onward[place[a], place[b]] += times
        elif ordered:
            order[place[a]] += times
    orders = order.sum()
    out = pd.DataFrame({"campaign_id": touched.index, "touches": touched.to_numpy(), "removal_effect": None, "credited_orders": None})
    if orders:
        leaving = touched.to_numpy(float)
        visits = _inverse(np.eye(len(place)) - onward / leaving[:, None])
        chance = (visits * (order / leaving)).sum(axis=1)
        first = start / start.sum()
        reached = (first[:, None] * visits).sum(axis=0) / visits.diagonal()
        out["removal_effect"] = effect = reached * chance / (first * chance).sum()
        out["credited_orders"] = orders * effect / effect.sum()
    return out


def credit_campaigns(touches: DataFrame) -> DataFrame:
    """Campaigns with their touches, removal effect and share of the orders.

    Every ad contact on the way to an order counts, not only the last.  The
    next step of a way is taken to depend on the campaign just touched alone.
    Where no way led to an order, effect and orders are NULL.

    Touches are reduced to counted steps between campaigns.  Only these reach
    the one task that solves for the chances; it holds a square table of the
    campaigns, 0.8 GB for 10,000 of them.
    """
    schema = "campaign_id string, touches long, removal_effect double, credited_orders double"
    return ad_steps(touches).groupBy().applyInPandas(_credit, schema)


def contact_frequency(touches: DataFrame) -> DataFrame:
    """How often the n-th ad contact is the one that leads to an order.

    Contacts count from a customer's previous checkout on.  ``reached`` counts
    the ways with at least ``contacts`` of them, ``orders`` those that ended in
    a checkout right after; ``order_rate`` is their share.  Where it stops
    paying tells how often one customer should be shown ads.

    Checkouts are counted within each day and carried from day to day, so no
    sort is longer than one day of one customer.
    """
    moments = ad_moments(touches)
    checkout = F.col("at.checkout")
    on_the_day = Window.partitionBy("customer_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("customer_id", "day").agg(F.count_if(checkout).alias("placed"))
    days = days.select("customer_id", "day", F.coalesce(F.sum("placed").over(earlier), F.lit(0)).alias("before"))
    numbered = moments.withColumn("today", F.count_if(checkout).over(on_the_day)).join(days, ["customer_id", "day"])
    ways = numbered.groupBy("customer_id", (F.col("before") + F.col("today")).alias("way")).agg(
        F.count_if(~checkout).alias("contacts"), F.bool_or(checkout).alias("ordered")
    )
    lengths = ways.where("contacts > 0").groupBy("contacts").agg(F.count("*").alias("ways"), F.count_if("ordered").alias("orders"))
    reached = F.sum("ways").over(Window.orderBy(F.desc("contacts")))
    return lengths.select("contacts", reached.alias("reached"), "orders", ratio(F.col("orders"), reached).alias("order_rate"))


ORDERS_BY_CONTACT_SQL = """
WITH log AS (
    SELECT DISTINCT touch_id, touched_at, customer_id, touch_type = 'checkout' AS checkout FROM fact_touchpoints
    WHERE customer_id IS NOT NULL AND (touch_type = 'checkout' OR (touch_type IN ('ad_view', 'ad_click') AND campaign_id IS NOT NULL))),
numbered AS (
    SELECT *, count(*) FILTER (checkout) OVER (PARTITION BY customer_id ORDER BY touched_at, checkout, touch_id) - checkout::INT AS way FROM log),
ways AS (SELECT count(*) FILTER (NOT checkout) AS contacts, bool_or(checkout) AS ordered FROM numbered GROUP BY customer_id, way)
SELECT n.contacts, count(*) AS reached, count(*) FILTER (ordered AND w.contacts = n.contacts) AS orders,
    count(*) FILTER (ordered AND w.contacts = n.contacts) / count(*) AS order_rate
FROM (SELECT DISTINCT contacts FROM ways WHERE contacts > 0) n JOIN ways w ON w.contacts >= n.contacts GROUP BY ALL
"""
