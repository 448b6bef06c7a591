"""Subscriptions: summary by customer type and campaign, active counts, churn,
subscription rate and revenue, status and renewal schedule.

A subscription is active on the half-open interval ``[start_date,
cancellation_date)``.  Daily active counts are a running sum of +1/-1 changes
over a date spine, never a join of subscriptions to days, so the work grows
with the number of subscriptions and days separately, not with their product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import date_lit, mean, money_sum, period_start, ratio, share
from marginflow.functions.joins import never_sent
from marginflow.operators.economics import order_grain


def subscription_summary(v1: DataFrame, customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscription share, ever-cancelled share and mean value per type and campaign.

    Each customer with lines is paired with each of its subscriptions (or once
    with none), so a customer holding two subscriptions counts twice.
    """
    per_customer = (
        order_grain(v1, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.sum("net_revenue").alias("value"),
            F.sum("contribution_profit_before_ads").alias("profit"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    pairs = (
        customers.select("customer_id", "customer_type", "acquisition_campaign_id")
        .join(never_sent(per_customer), "customer_id", "inner")
        .join(
            never_sent(subscriptions.select("customer_id", "subscription_id", "cancellation_date")),
            "customer_id",
            "left",
        )
    )
    return pairs.groupBy("customer_type", "acquisition_campaign_id").agg(
        F.count(F.lit(1)).alias("customers"),
        share(F.col("subscription_id").isNotNull()).alias("subscription_rate"),
        share(F.col("cancellation_date").isNotNull()).alias("subscriber_churn_rate"),
        mean("value").alias("average_ltv"),
        mean("profit").alias("average_ltp"),
        mean("orders").alias("average_orders"),
    )


def day_spine(spark: SparkSession, start, end, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when start > end."""
    start_d = _dt.date.fromisoformat(str(start))
    end_d = _dt.date.fromisoformat(str(end))
    n = (end_d - start_d).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(date_lit(start_d), F.col("id").cast("int")).alias(name)
    )


def _active_changes(subscriptions: DataFrame, start) -> DataFrame:
    """+1/-1 changes per day for subscriptions overlapping ``[start, ...)``.

    A subscription begun before ``start`` enters as an opening balance on
    ``start``; one cancelled on or before its effective first day never counts.
    """
    eff_start = F.greatest(F.col("start_date"), date_lit(start))
    live = subscriptions.where(F.col("start_date").isNotNull()).select(
        eff_start.alias("on"), F.col("cancellation_date").alias("off")
    ).where(F.col("off").isNull() | (F.col("off") > F.col("on")))
    changes = live.select(
        F.explode(
            F.array(
                F.struct(F.col("on").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("off").alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("c")
    ).where(F.col("c.day").isNotNull())
    return changes.groupBy(F.col("c.day").alias("day")).agg(F.sum("c.delta").alias("delta"))


def active_subscriptions(
    spark: SparkSession, subscriptions: DataFrame, start="2024-01-01", end="2025-12-31"
) -> DataFrame:
    """Subscriptions active on each day of ``[start, end]``, zeros included.

    The changes are reduced to one row per day before the running sum, so the
    ordered window covers the days of the range only.
    """
    changes = _active_changes(subscriptions, start)
    spine = day_spine(spark, start, end)
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(changes, spine.date_day == changes.day, "left")
        .select("date_day", F.coalesce(F.col("delta"), F.lit(0)).alias("delta"))
        .select(
            "date_day",
            F.sum("delta").over(running).cast("bigint").alias("active_subscriptions"),
        )
    )


def subscription_churn(
    spark: SparkSession,
    subscriptions: DataFrame,
    grain: str = "month",
    start="2024-01-01",
    end="2025-12-31",
) -> DataFrame:
    """Cancellations per period over subscriptions active at the period's start."""
    start_d = _dt.date.fromisoformat(str(start))
    eve = start_d - _dt.timedelta(days=1)
    days = active_subscriptions(spark, subscriptions, eve, end)
    periods = (
        day_spine(spark, start, end, "period_start")
        .where(period_start(F.col("period_start"), grain) == F.col("period_start"))
    )
    opening = periods.join(
        days, F.date_sub(F.col("period_start"), 1) == F.col("date_day"), "left"
    ).select("period_start", F.coalesce("active_subscriptions", F.lit(0)).alias("active_at_start"))
    cancelled = (
        subscriptions.where(F.col("cancellation_date").isNotNull())
        .groupBy(period_start(F.col("cancellation_date"), grain).alias("period_start"))
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    joined = opening.join(cancelled, "period_start", "left")
    cancellations = F.coalesce(F.col("cancellations"), F.lit(0)).cast("bigint")
    return joined.select(
        "period_start",
        F.col("active_at_start").cast("bigint").alias("active_at_start"),
        cancellations.alias("cancellations"),
        ratio(cancellations, F.col("active_at_start")).alias("churn_rate"),
    )


RATE_GROUPINGS = ("cohort_month", "acquisition_channel", "acquisition_campaign_id")


def subscription_rate(
    customers: DataFrame, subscriptions: DataFrame, by: tuple[str, ...] = ("cohort_month",)
) -> DataFrame:
    """Share of acquired customers who ever started a subscription, by
    first-order cohort month (default), acquisition channel or campaign.

    Subscribers are reduced to distinct customer ids (a map-side combined
    aggregate) before the join, so a customer with several subscriptions
    counts once.
    """
    unknown = set(by) - set(RATE_GROUPINGS)
    if unknown:
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {RATE_GROUPINGS}")
    subscribers = (
        subscriptions.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .dropDuplicates()
        .withColumn("_subscribed", F.lit(1))
    )
    flagged = customers.join(subscribers, "customer_id", "left")
    keys = [
        F.trunc("first_order_date", "month").alias("cohort_month") if b == "cohort_month" else F.col(b)
        for b in by
    ]
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_subscribed").alias("subscribers"),
        ratio(F.count("_subscribed"), F.count(F.lit(1))).alias("subscription_rate"),
    )


REVENUE_GROUPINGS = ("month", "order_date", "product_id")


def subscription_revenue(v1: DataFrame, by: tuple[str, ...] = ("month",)) -> DataFrame:
    """Net revenue (after refunds) and orders of subscription orders, by
    month (default), day or product.  The order flag is trusted as given."""
    unknown = set(by) - set(REVENUE_GROUPINGS)
    if unknown:
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {REVENUE_GROUPINGS}")
    grain = [b for b in by if b != "month"]
    if "month" in by and "order_date" not in grain:
        grain.append("order_date")
    per_order = order_grain(v1.where(F.col("is_subscription_order")), grain)
    keys = [F.trunc("order_date", "month").alias("month") if b == "month" else F.col(b) for b in by]
    return per_order.groupBy(*keys).agg(
        money_sum("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_subscription_status(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customer type and status, from the earliest subscription by (start, id)."""
    first = subscriptions.groupBy("customer_id").agg(
        F.min_by(
            F.col("cancellation_date"), F.struct("start_date", "subscription_id")
        ).alias("first_cancellation"),
        F.count(F.lit(1)).alias("_subs"),
    )
    joined = customers.select("customer_id").join(first, "customer_id", "left")
    has = F.col("_subs").isNotNull()
    return joined.select(
        "customer_id",
        F.when(has, F.lit("subscriber")).otherwise(F.lit("one_time")).alias("customer_type"),
        F.when(~has, F.lit("never_subscribed"))
        .when(F.col("first_cancellation").isNotNull(), F.lit("cancelled"))
        .otherwise(F.lit("active"))
        .alias("subscription_status"),
    )


def subscriber_order_cadence(
    subscriptions: DataFrame, orders: DataFrame, items: DataFrame, as_of="2025-12-31", low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Gaps between each subscription's renewal orders, against its billing frequency.

    A renewal is a subscription order of the customer with a line of the
    subscribed product, after the start and before a cancellation.  One row
    per renewal, and a last one for the time since.  A gap above ``high``
    billing periods is ``skipped``, one below ``low`` is ``doubled``.
    """
    subs = (
        subscriptions.where(F.col("start_date") <= date_lit(as_of)).dropDuplicates(["subscription_id"])
        .select("subscription_id", "customer_id", "product_id", "start_date", "cancellation_date", "billing_frequency_days")
    )
    bought = items.select("order_id", "product_id").distinct()
    renewals = (
        orders.where("is_subscription_order").select("order_id", "customer_id", "order_date").distinct()
        .join(bought, "order_id").join(subs, ["customer_id", "product_id"])
        .where((F.col("order_date") > F.col("start_date")) & (F.col("order_date") <= date_lit(as_of)))
        .where(F.col("cancellation_date").isNull() | (F.col("order_date") < F.col("cancellation_date")))
    )
    own = ["subscription_id", "start_date", "billing_frequency_days"]
    since = subs.select(*own, F.lit(None).cast("long").alias("order_id"), F.least(date_lit(as_of), "cancellation_date").alias("to_date"), F.lit(True).alias("last"))
    rows = renewals.select(*own, "order_id", F.col("order_date").alias("to_date"), F.lit(False).alias("last")).unionByName(since)
    order = Window.partitionBy("subscription_id").orderBy("last", "to_date", "order_id")
    rows = rows.withColumn("gap_number", F.row_number().over(order).cast("int")).withColumn(
        "from_date", F.coalesce(F.lag("to_date").over(order), "start_date")
    )
    gap = F.datediff("to_date", "from_date")
    status = (
        F.when(gap > high * F.col("billing_frequency_days"), "skipped").when(F.col("last"), "open")
        .when(gap < low * F.col("billing_frequency_days"), "doubled").otherwise("on_time")
    )
    return rows.select("subscription_id", "gap_number", "order_id", "from_date", "to_date", gap.alias("gap_days"), status.alias("status"))


def renewal_schedule(subscriptions: DataFrame, end="2025-12-31") -> DataFrame:
    """Billing dates every ``billing_frequency_days`` after the start.

    Dates run up to ``end`` and strictly before cancellation; the start itself
    is not billed.  Each subscription expands to at most its own number of
    renewals, computed up front so ``sequence`` is never asked to count down.
    """
    freq = F.col("billing_frequency_days")
    last_day = F.least(
        date_lit(end), F.coalesce(F.date_sub(F.col("cancellation_date"), 1), date_lit(end))
    )
    renewals = F.floor(F.datediff(last_day, F.col("start_date")) / freq).cast("int")
    base = subscriptions.where(freq.isNotNull() & (freq > 0) & F.col("start_date").isNotNull()).select(
        "subscription_id", "customer_id", "product_id", "start_date", freq.alias("freq"),
        renewals.alias("n"),
    ).where(F.col("n") >= 1)
    expanded = base.select(
        "subscription_id",
        "customer_id",
        "product_id",
        "start_date",
        "freq",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("renewal_number"),
    )
    return expanded.select(
        "subscription_id",
        F.col("renewal_number").cast("int"),
        "customer_id",
        "product_id",
        F.date_add(F.col("start_date"), F.col("renewal_number") * F.col("freq")).alias(
            "billing_date"
        ),
    )


_SUBSCRIPTION_SUMMARY_TEMPLATE = """
WITH v1 AS ({v1}),
per_customer AS (
    SELECT customer_id, sum(net_revenue) AS value,
        sum(contribution_profit_before_ads) AS profit, count(DISTINCT order_id) AS orders
    FROM v1 GROUP BY customer_id),
pairs AS (
    SELECT c.customer_type, c.acquisition_campaign_id, p.value, p.profit, p.orders,
        s.subscription_id, s.cancellation_date
    FROM dim_customers c JOIN per_customer p ON p.customer_id = c.customer_id
    LEFT JOIN fact_subscriptions s ON s.customer_id = c.customer_id)
SELECT customer_type, acquisition_campaign_id, count(*)::BIGINT AS customers,
    avg((subscription_id IS NOT NULL)::INT::DOUBLE) AS subscription_rate,
    avg((cancellation_date IS NOT NULL)::INT::DOUBLE) AS subscriber_churn_rate,
    avg(value::DOUBLE) AS average_ltv, avg(profit::DOUBLE) AS average_ltp,
    avg(orders::DOUBLE) AS average_orders
FROM pairs GROUP BY ALL
"""


def _subscription_summary_sql() -> str:
    return _SUBSCRIPTION_SUMMARY_TEMPLATE.format(v1="SELECT * FROM order_item_economics")


SUBSCRIPTION_SUMMARY_SQL = _subscription_summary_sql()

ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT d::DATE AS date_day, (
    SELECT count(*) FROM fact_subscriptions s
    WHERE s.start_date <= d::DATE AND (s.cancellation_date IS NULL OR s.cancellation_date > d::DATE)
)::BIGINT AS active_subscriptions
FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
"""

SUBSCRIPTION_CHURN_SQL = """
WITH periods AS (
    SELECT d::DATE AS period_start FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
counted AS (
    SELECT p.period_start,
        (SELECT count(*) FROM fact_subscriptions s
         WHERE s.start_date <= p.period_start - 1
           AND (s.cancellation_date IS NULL OR s.cancellation_date > p.period_start - 1)) AS active_at_start,
        (SELECT count(*) FROM fact_subscriptions s
         WHERE date_trunc('month', s.cancellation_date)::DATE = p.period_start) AS cancellations
    FROM periods p)
SELECT period_start, active_at_start::BIGINT AS active_at_start,
    cancellations::BIGINT AS cancellations,
    cancellations::DOUBLE / nullif(active_at_start::DOUBLE, 0) AS churn_rate
FROM counted
"""

SUBSCRIPTION_RATE_SQL = """
SELECT date_trunc('month', c.first_order_date)::DATE AS cohort_month,
    count(*)::BIGINT AS customers,
    count(*) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM fact_subscriptions))::BIGINT
        AS subscribers,
    (count(*) FILTER (WHERE c.customer_id IN (SELECT customer_id FROM fact_subscriptions)))::DOUBLE
        / count(*)::DOUBLE AS subscription_rate
FROM dim_customers c GROUP BY ALL
"""

CUSTOMER_SUBSCRIPTION_STATUS_SQL = """
WITH first_sub AS (
    SELECT customer_id, cancellation_date FROM fact_subscriptions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date, subscription_id) = 1)
SELECT c.customer_id,
    CASE WHEN f.customer_id IS NULL THEN 'one_time' ELSE 'subscriber' END AS customer_type,
    CASE WHEN f.customer_id IS NULL THEN 'never_subscribed'
         WHEN f.cancellation_date IS NOT NULL THEN 'cancelled' ELSE 'active' END AS subscription_status
FROM dim_customers c LEFT JOIN first_sub f ON f.customer_id = c.customer_id
"""

RENEWAL_SCHEDULE_SQL = """
SELECT subscription_id, k::INT AS renewal_number, customer_id, product_id,
    (start_date + (k * billing_frequency_days)::INT) AS billing_date
FROM fact_subscriptions, range(1, 1000) t(k)
WHERE billing_frequency_days > 0
  AND start_date + (k * billing_frequency_days)::INT <= DATE '2025-12-31'
  AND (cancellation_date IS NULL OR start_date + (k * billing_frequency_days)::INT < cancellation_date)
"""
