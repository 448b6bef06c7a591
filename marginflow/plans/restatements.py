"""How closed months have moved since: the same measures at two states of knowledge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM
from marginflow.functions.dedupe import AD_KEY

RESTATED = ("gross_revenue", "discounts", "refunds", "net_revenue", "ad_spend")


def _close(day: str, close_days: int) -> Column:
    """The moment at which the month of a date closes."""
    return F.date_add(F.add_months(F.trunc(day, "month"), 1), close_days).cast("timestamp_ntz")


def _both(name: str, amount: Column, early: Column) -> list[Column]:
    return [F.sum(F.when(early, amount)).alias(f"{name}_at_close"), F.sum(amount).alias(name)]


def restate_closed_months(items: DataFrame, orders: DataFrame, refunds: DataFrame, ads: DataFrame, close_days: int = 5) -> DataFrame:
    """Revenue, discounts, refunds and ad spend per month: as closed, as known now, and the change.

    A month closes ``close_days`` days after the next one has begun; ``at_close``
    uses the rows loaded before.  A line counts once its order is loaded too,
    and its refunds belong to the order's month.  Of restated ad rows the latest one loaded counts in each state.

    Refunds are first summed per line and day of loading, which is all that
    the close asks for, so a line meets at most one row per day.
    """
    days = refunds.select("refund_id", "order_item_id", "refund_amount", F.to_date("loaded_at").alias("day")).dropDuplicates(["refund_id"])
    days = days.groupBy("order_item_id", "day").agg(F.sum("refund_amount").alias("amount"))
    per_line = days.groupBy("order_item_id").agg(F.collect_list(F.struct("day", "amount")).alias("refunds"))
    lines = items.select(
        "order_item_id", "order_id", "gross_revenue", "net_revenue_before_refunds", "loaded_at",
        (F.col("discount_amount") + F.coalesce("coupon_amount", F.lit(0))).alias("discounts"),
    ).dropDuplicates(["order_item_id"]).join(per_line, "order_item_id", "left")
    headers = orders.select("order_id", "order_date", F.col("loaded_at").alias("order_loaded_at")).dropDuplicates(["order_id"])
    close = _close("order_date", close_days)
    early = F.greatest("loaded_at", "order_loaded_at") < close
    zero = F.lit(0).cast(MONEY_SUM)
    returned = lambda wanted: F.aggregate(
        F.coalesce(F.filter("refunds", wanted), F.array()), zero, lambda total, r: (total + r["amount"]).cast(MONEY_SUM)
    )
    known = lines.join(headers, "order_id").select(
        F.trunc("order_date", "month").alias("month"), early.alias("early"), "gross_revenue", "discounts", "net_revenue_before_refunds",
        returned(lambda r: r["day"] < F.to_date(close)).alias("refunds_then"), returned(lambda r: F.lit(True)).alias("refunds_now"),
    )
    net = F.col("net_revenue_before_refunds")
    sales = known.groupBy("month").agg(
        *_both("gross_revenue", F.col("gross_revenue"), F.col("early")),
        *_both("discounts", F.col("discounts"), F.col("early")),
        F.sum(F.when(F.col("early"), F.col("refunds_then"))).alias("refunds_at_close"), F.sum("refunds_now").alias("refunds"),
        F.sum(F.when(F.col("early"), net - F.col("refunds_then"))).alias("net_revenue_at_close"), F.sum(net - F.col("refunds_now")).alias("net_revenue"),
    )
    loaded = F.col("loaded_at")
    stated = ads.groupBy(*AD_KEY).agg(
        F.max_by("ad_spend", loaded).alias("now"),
        F.max_by("ad_spend", F.when(loaded < _close("date_day", close_days), loaded)).alias("then"),
    )
    spend = stated.groupBy(F.trunc("date_day", "month").alias("month")).agg(F.sum("then").alias("ad_spend_at_close"), F.sum("now").alias("ad_spend"))
    months = sales.join(spend, "month", "full")
    amount = lambda name: F.coalesce(F.col(name).cast(MONEY_SUM), zero)
    measures = F.array(*(
        F.struct(F.lit(m).alias("measure"), amount(f"{m}_at_close").alias("at_close"), amount(m).alias("current")) for m in RESTATED
    ))
    rows = months.select("month", F.explode(measures).alias("m")).select("month", "m.*")
    return rows.withColumn("change", (F.col("current") - F.col("at_close")).cast(MONEY_SUM))


MONTHS_AT_CLOSE_AND_NOW_SQL = """
WITH orders AS (SELECT DISTINCT order_id, order_date, loaded_at FROM fact_orders),
lines AS (
    SELECT i.order_item_id, date_trunc('month', o.order_date)::DATE AS month, i.gross_revenue AS gross,
        i.discount_amount + coalesce(i.coupon_amount, 0) AS discounts, i.net_revenue_before_refunds AS net,
        date_trunc('month', o.order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes, greatest(i.loaded_at, o.loaded_at) AS known
    FROM (SELECT DISTINCT * FROM fact_order_items) i JOIN orders o USING (order_id)),
facts AS (
    SELECT month, unnest(['gross_revenue', 'discounts', 'net_revenue']) AS measure, unnest([gross, discounts, net]) AS amount, known < closes AS early
    FROM lines
    UNION ALL
    SELECT month, unnest(['refunds', 'net_revenue']), unnest([refund_amount, -refund_amount]), greatest(known, r.loaded_at) < closes
    FROM lines JOIN (SELECT DISTINCT * FROM fact_refunds) r USING (order_item_id)),
ads AS (
    SELECT date_trunc('month', date_day)::DATE AS month, arg_max(ad_spend, loaded_at) AS now,
        arg_max(ad_spend, loaded_at) FILTER (loaded_at < date_trunc('month', date_day) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS before
    FROM fact_ad_performance GROUP BY date_day, campaign_id, product_id),
sums AS (
    SELECT month, measure, sum(amount) FILTER (early) AS at_close, sum(amount) AS current FROM facts GROUP BY ALL
    UNION ALL SELECT month, 'ad_spend', sum(before), sum(now) FROM ads GROUP BY ALL)
SELECT month, measure, coalesce(at_close, 0)::DECIMAL(22,2) AS at_close, coalesce(current, 0)::DECIMAL(22,2) AS current,
    (coalesce(current, 0) - coalesce(at_close, 0))::DECIMAL(22,2) AS change
FROM (SELECT DISTINCT month FROM sums) CROSS JOIN (SELECT unnest(['gross_revenue', 'discounts', 'refunds', 'net_revenue', 'ad_spend']) AS measure)
LEFT JOIN sums USING (month, measure)
"""
