"""Which ad led to which order: the last ad contact before each checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY

AD_TOUCHES = ("ad_view", "ad_click")


def attribute_ad_orders(orders: DataFrame, touches: DataFrame, window_days: int = 14) -> DataFrame:
    """Every order with the last ad its customer saw or clicked before checkout.

    An ad counts when it lies at most ``window_days`` times 24 hours before the
    order's earliest checkout; of ads in the same instant the highest touch
    id wins.  Orders without a checkout or without such an ad keep NULLs.

    Ads and checkouts of a customer are put in time order one day at a time.
    What a day starts with, the last ad of all days before, comes from a
    second pass over one row per customer and day.  So the longest sort is one
    day of one customer, however many touches a customer collects.
    """
    placed = touches.where(F.col("touch_type") == "checkout").groupBy("order_id").agg(F.min("touched_at").alias("checkout_at"))
    known = orders.select("order_id", "customer_id", "order_date", "net_revenue_before_refunds").dropDuplicates(["order_id"])
    order = F.struct("order_id", "order_date", F.col("net_revenue_before_refunds").cast(MONEY).alias("net_revenue_before_refunds"))
    checkouts = known.join(placed, "order_id", "left").select("customer_id", F.col("checkout_at").alias("at"), order.alias("order"))
    ad = F.struct("touched_at", "touch_id", "touch_type", "campaign_id")
    ads = touches.where(F.col("touch_type").isin(*AD_TOUCHES) & F.col("campaign_id").isNotNull() & F.col("customer_id").isNotNull())
    ads = ads.select("customer_id", F.col("touched_at").alias("at"), ad.alias("ad"))
    moments = checkouts.unionByName(ads, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    # An ad in the second of the checkout comes before it: ads have no order, and NULL sorts first.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", F.col("order").isNotNull(), "ad.touch_id")
    seen = moments.withColumn("today", F.last("ad", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    days = moments.groupBy("customer_id", "day").agg(F.max("ad").alias("last_ad"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.last("last_ad", ignorenulls=True).over(earlier).alias("before"))
    found = seen.where("order is not null").join(days.where("before is not null"), ["customer_id", "day"], "left")

    last = F.coalesce("today", "before")
    recent = last["touched_at"] >= F.col("at") - F.expr(f"make_dt_interval({int(window_days)})")
    won = found.select("order.*", "customer_id", F.col("at").alias("checkout_at"), F.when(recent, last).alias("ad"))
    return won.select(
        "order_id", "customer_id", "order_date", "net_revenue_before_refunds", "checkout_at",
        "ad.touch_id", "ad.touch_type", "ad.campaign_id", "ad.touched_at",
    )


LAST_AD_BEFORE_CHECKOUT_SQL = """
WITH checkouts AS (
    SELECT order_id, min(touched_at) AS checkout_at FROM fact_touchpoints WHERE touch_type = 'checkout' GROUP BY ALL),
ranked AS (
    SELECT c.order_id, t.*, row_number() OVER (PARTITION BY c.order_id ORDER BY t.touched_at DESC, t.touch_id DESC) AS place
    FROM checkouts c
    JOIN (SELECT DISTINCT order_id, customer_id FROM fact_orders) o USING (order_id)
    JOIN (SELECT DISTINCT * EXCLUDE (order_id) FROM fact_touchpoints) t ON t.customer_id = o.customer_id
        AND t.touch_type IN ('ad_view', 'ad_click') AND t.campaign_id IS NOT NULL
        AND t.touched_at BETWEEN c.checkout_at - INTERVAL 14 DAY AND c.checkout_at)
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, o.net_revenue_before_refunds, c.checkout_at,
    r.touch_id, r.touch_type, r.campaign_id, r.touched_at
FROM fact_orders o LEFT JOIN checkouts c USING (order_id) LEFT JOIN ranked r ON r.order_id = o.order_id AND r.place = 1
"""
