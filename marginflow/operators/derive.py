"""Deterministic accounting and calendar rules applied to a brand's own tables.

These derive the columns the raw export carries (calendar, event tags, prices,
costs, fees, refund ledger, order headers, first-order flags, cohort flags)
from their inputs, so a load can be rebuilt or audited.  Rates are parameters
with the brand's current values as defaults; money is rounded half up to the
cent from exact decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginflow.functions.columns import MONEY, MONEY_SUM, date_lit, round_half_up_cents
from marginflow.functions.dedupe import current_ads
from marginflow.functions.events import tag_with_event
from marginflow.operators.subscriptions import day_spine

RATE = DecimalType(6, 4)


def _rate(value) -> F.Column:
    return F.lit(str(value)).cast(RATE)


def build_calendar(spark: SparkSession, events: DataFrame, start="2024-01-01", end="2025-12-31") -> DataFrame:
    """Date spine with calendar parts and the winning business event of each day."""
    spine = day_spine(spark, start, end)
    d = F.col("date_day")
    dow = (F.weekday(d) + 1).cast("int")
    cal = spine.select(
        "date_day",
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.trunc(d, "month").alias("month_start"),
        F.trunc(d, "week").alias("week_start"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )
    return tag_with_event(cal, "date_day", events, ("event_name", "event_type"))


def tag_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct order with the event holding its order date (lowest id wins)."""
    distinct_orders = orders.select("order_id", "order_date").dropDuplicates(["order_id"])
    return tag_with_event(distinct_orders, "order_date", events)


def active_campaign_days(campaigns: DataFrame, start="2024-01-01", end="2025-12-31") -> DataFrame:
    """One row per campaign and active day within ``[start, end]``; NULL end is open."""
    lo = F.greatest(F.col("start_date"), date_lit(start))
    hi = F.least(F.coalesce(F.col("end_date"), date_lit(end)), date_lit(end))
    bounded = campaigns.select("campaign_id", lo.alias("lo"), hi.alias("hi")).where(
        F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))
    )
    return bounded.select("campaign_id", F.explode(F.sequence("lo", "hi")).alias("date_day"))


def allocate_acquisition_cost(customers: DataFrame, ads: DataFrame) -> DataFrame:
    """Split each campaign-day's spend equally over that day's new customers.

    Spend and head counts are both reduced to one row per (day, campaign)
    before they meet, and the per-head cost is computed at that grain; only
    then is it joined back to the customers.
    """
    spend = (
        current_ads(ads, ["ad_spend"])
        .groupBy(F.col("date_day").alias("acquisition_date"), F.col("campaign_id"))
        .agg(F.sum("ad_spend").cast(MONEY_SUM).alias("spend"))
    )
    paid = customers.where(F.col("acquisition_campaign_id").isNotNull())
    heads = paid.groupBy(
        F.col("first_order_date").alias("acquisition_date"),
        F.col("acquisition_campaign_id").alias("campaign_id"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_head = heads.join(spend, ["acquisition_date", "campaign_id"], "inner").select(
        "acquisition_date",
        "campaign_id",
        round_half_up_cents(F.col("spend") / F.col("n").cast("decimal(20,0)")).alias("per_head"),
    )
    base = customers.select(
        "customer_id",
        F.col("first_order_date").alias("acquisition_date"),
        F.col("acquisition_campaign_id").alias("campaign_id"),
        F.col("acquisition_channel").alias("channel"),
    )
    joined = base.join(per_head, ["acquisition_date", "campaign_id"], "left")
    is_paid = F.col("campaign_id").isNotNull()
    return joined.select(
        "customer_id",
        "acquisition_date",
        "campaign_id",
        "channel",
        F.when(is_paid, F.coalesce(F.col("per_head"), F.lit(0).cast(MONEY)))
        .otherwise(F.lit(0).cast(MONEY))
        .cast(MONEY)
        .alias("acquisition_cost"),
        is_paid.alias("is_paid"),
    )


def classify_first_orders(orders: DataFrame) -> DataFrame:
    """Label each customer's first order (by date, then id) new, others returning.

    The first order is found with a map-side combined ``min`` per customer
    rather than a window, so a customer with very many orders never has to be
    sorted in one task.
    """
    distinct_orders = orders.select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"])
    firsts = distinct_orders.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).alias("_first")
    )
    joined = distinct_orders.join(firsts, "customer_id", "left")
    is_first = F.col("order_id") == F.col("_first.order_id")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(is_first, F.lit("new")).otherwise(F.lit("returning")).alias("new_vs_returning"),
        F.col("_first.order_date").alias("first_order_date"),
    )


# Discount rules of the price list: additive rates, capped, with the first-
# order coupon applied to gross outside the cap.
SUBSCRIPTION_DISCOUNT = "0.10"
EVENT_DISCOUNTS = (("Midsummer Deal Days", "0.20"), ("Black Friday", "0.27"), ("Cyber Monday", "0.27"))
PROMO_PRODUCT_DISCOUNT = "0.08"
DISCOUNT_CAP = "0.42"
FIRST_ORDER_COUPON = "0.25"
COUPON_OBJECTIVE = "promotion"


def _known_lines(items: DataFrame, orders: DataFrame, products: DataFrame, product_cols: Sequence[str]) -> DataFrame:
    lines = items.select("order_item_id", "order_id", "product_id", "quantity").dropDuplicates(["order_item_id"])
    headers = orders.select("order_id", "customer_id", "order_date", "is_subscription_order").dropDuplicates(
        ["order_id"]
    )
    return lines.join(headers, "order_id", "inner").join(
        products.select("product_id", *product_cols), "product_id", "inner"
    )


def _coupon_orders(orders: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """First orders (by date, then id) of customers whom a coupon campaign won."""
    won = customers.select("customer_id", F.col("acquisition_campaign_id").alias("campaign_id")).join(
        campaigns.where(F.col("objective") == COUPON_OBJECTIVE).select("campaign_id"), "campaign_id", "left_semi"
    )
    # Copies of an order don't change the first one, so they may stay.
    firsts = orders.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id")).alias("first"))
    return firsts.join(won, "customer_id", "left_semi").select("first.order_id", F.lit(True).alias("_coupon"))


def price_order_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    promo_product_ids: Sequence[str] = (),
) -> DataFrame:
    """List-price gross, capped discount and first-order coupon per line.

    What a line needs from customers is settled per order, so the lines
    themselves move only once after their copies are gone, by order.
    """
    lines = _known_lines(items, orders, products, ["list_price"])
    lines = tag_with_event(lines, "order_date", events, ("event_name",))
    event_rate = F.lit(0).cast(RATE)
    for prefix, rate in reversed(EVENT_DISCOUNTS):
        event_rate = F.when(F.coalesce(F.col("event_name").startswith(prefix), F.lit(False)), _rate(rate)).otherwise(
            event_rate
        )
    promo = F.col("product_id").isin(list(promo_product_ids)) if promo_product_ids else F.lit(False)
    raw_rate = (
        F.when(F.coalesce(F.col("is_subscription_order"), F.lit(False)), _rate(SUBSCRIPTION_DISCOUNT)).otherwise(
            _rate(0)
        )
        + event_rate
        + F.when(promo, _rate(PROMO_PRODUCT_DISCOUNT)).otherwise(_rate(0))
    )
    rate = F.least(raw_rate, _rate(DISCOUNT_CAP)).cast(DecimalType(4, 2))

    priced = lines.join(_coupon_orders(orders, customers, campaigns), "order_id", "left")
    gross = (F.col("list_price") * F.col("quantity")).cast(MONEY)
    gets_coupon = F.col("_coupon").isNotNull()
    discount = round_half_up_cents(gross * rate)
    coupon = F.when(gets_coupon, round_half_up_cents(gross * _rate(FIRST_ORDER_COUPON))).otherwise(
        F.lit(0).cast(MONEY)
    )
    return priced.select(
        "order_item_id",
        F.col("list_price").cast(MONEY).alias("unit_price"),
        gross.alias("gross_revenue"),
        rate.alias("discount_rate"),
        discount.alias("discount_amount"),
        coupon.cast(MONEY).alias("coupon_amount"),
        (gross - discount - coupon).cast(MONEY).alias("net_revenue_before_refunds"),
    )


# Yearly cost inflation after the base year, with per-product overrides.
COST_INFLATION_RATE = "0.025"
COST_INFLATION_OVERRIDES = {"P0001": "0.07"}


def cost_order_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    base_year: int = 2024,
    rate=COST_INFLATION_RATE,
    product_rates: Mapping[str, str] = COST_INFLATION_OVERRIDES,
) -> DataFrame:
    """Unit cost inflated linearly per year after ``base_year``, and line COGS."""
    lines = _known_lines(items, orders, products, ["unit_cost"])
    r = _rate(rate)
    for pid, override in product_rates.items():
        r = F.when(F.col("product_id") == F.lit(pid), _rate(override)).otherwise(r)
    years = F.greatest(F.year("order_date") - F.lit(base_year), F.lit(0))
    unit = F.col("unit_cost") * (F.lit(1) + years.cast("decimal(10,0)") * r)
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("order_date").alias("cogs_date"),
        "quantity",
        round_half_up_cents(unit).alias("unit_cost"),
        round_half_up_cents(unit * F.col("quantity")).alias("cogs_amount"),
    )


# Marketplace fee schedule: referral and other fees are shares of pre-refund
# net revenue; fulfilment and storage are per unit.
REFERRAL_RATE = "0.15"
REFERRAL_OVERRIDES = {"P0001": "0.17"}
FULFILLMENT_PER_UNIT = "4.25"
FULFILLMENT_PRODUCT_OVERRIDES = {"P0001": "6.40"}
FULFILLMENT_CATEGORY_OVERRIDES = {"Gear": "5.10"}
STORAGE_PER_UNIT = "0.38"
STORAGE_PEAK_PER_UNIT = "0.85"
STORAGE_PEAK_MONTHS = (10, 11, 12)
OTHER_FEE_RATE = "0.012"
FEE_TYPES = ("referral_fee", "fulfillment_fee", "storage_fee", "other_marketplace_fee")


def assess_marketplace_fees(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    net_col: str = "net_revenue_before_refunds",
) -> DataFrame:
    """Four fee rows per line from the fee schedule with overrides."""
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", net_col
    ).dropDuplicates(["order_item_id"])
    headers = orders.select("order_id", "order_date").dropDuplicates(["order_id"])
    known = lines.join(headers, "order_id", "inner").join(
        products.select("product_id", "category"), "product_id", "inner"
    )
    money = DecimalType(12, 2)

    def lookup(default: str, overrides: Mapping[str, str], col: str):
        expr = F.lit(default).cast(RATE)
        for key, value in overrides.items():
            expr = F.when(F.col(col) == F.lit(key), F.lit(value).cast(RATE)).otherwise(expr)
        return expr

    referral_rate = lookup(REFERRAL_RATE, REFERRAL_OVERRIDES, "product_id")
    per_unit = lookup(FULFILLMENT_PER_UNIT, FULFILLMENT_CATEGORY_OVERRIDES, "category")
    for pid, value in FULFILLMENT_PRODUCT_OVERRIDES.items():
        per_unit = F.when(F.col("product_id") == F.lit(pid), F.lit(value).cast(RATE)).otherwise(per_unit)
    storage = F.when(
        F.month("order_date").isin(list(STORAGE_PEAK_MONTHS)), F.lit(STORAGE_PEAK_PER_UNIT).cast(RATE)
    ).otherwise(F.lit(STORAGE_PER_UNIT).cast(RATE))
    qty = F.col("quantity")
    net = F.col(net_col)
    amounts = [
        ("referral_fee", net * referral_rate),
        ("fulfillment_fee", qty * per_unit),
        ("storage_fee", qty * storage),
        ("other_marketplace_fee", net * F.lit(OTHER_FEE_RATE).cast(RATE)),
    ]
    fees = known.select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("fee_type"), F.round(amount, 2).cast(money).alias("fee_amount"))
                    for name, amount in amounts
                ]
            )
        ).alias("f"),
    )
    return fees.select(
        "order_item_id",
        F.col("f.fee_type").alias("fee_type"),
        "order_id",
        "product_id",
        F.col("order_date").alias("fee_date"),
        F.col("f.fee_amount").alias("fee_amount"),
    )


def value_refunds(refunds: DataFrame, items: DataFrame, orders: DataFrame, end="2025-12-31") -> DataFrame:
    """Refund ledger at each returned line's full pre-refund net, dated by ``end`` at the latest."""
    distinct_refunds = refunds.select("refund_id", "order_item_id", "refund_date").dropDuplicates(["refund_id"])
    lines = items.select("order_item_id", "order_id", "product_id", "net_revenue_before_refunds").dropDuplicates(
        ["order_item_id"]
    )
    headers = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    known_lines = lines.join(headers, "order_id", "inner")
    joined = distinct_refunds.join(known_lines, "order_item_id", "inner")
    return joined.select(
        "refund_id",
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        F.least(F.col("refund_date"), date_lit(end)).alias("refund_date"),
        F.col("net_revenue_before_refunds").cast(MONEY).alias("refund_amount"),
    )


def rollup_order_headers(items: DataFrame) -> DataFrame:
    """Order header sums from the distinct lines of each order."""
    lines = items.select(
        "order_item_id", "order_id", "gross_revenue", "discount_amount", "coupon_amount",
        "net_revenue_before_refunds", "quantity",
    ).dropDuplicates(["order_item_id"])
    return lines.groupBy("order_id").agg(
        F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("discounts"),
        F.sum(F.coalesce(F.col("coupon_amount"), F.lit(0).cast(MONEY))).cast(MONEY_SUM).alias("coupons"),
        F.sum("net_revenue_before_refunds").cast(MONEY_SUM).alias("net_revenue_before_refunds"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def flag_acquisition_cohorts(
    customers: DataFrame, events: DataFrame, campaigns: DataFrame, event_pattern: str = "Midsummer Deal Days"
) -> DataFrame:
    """Each customer's acquisition event and its event and coupon cohort flags."""
    tagged = tag_with_event(
        customers.select("customer_id", "first_order_date", "acquisition_campaign_id"),
        "first_order_date",
        events,
        ("event_name",),
    )
    promo = (
        campaigns.where(F.col("objective") == COUPON_OBJECTIVE)
        .select(F.col("campaign_id").alias("acquisition_campaign_id"))
        .distinct()
        .withColumn("_promo", F.lit(True))
    )
    joined = tagged.join(promo, "acquisition_campaign_id", "left")
    return joined.select(
        "customer_id",
        F.col("event_name").alias("acquisition_event"),
        F.coalesce(F.col("event_name").contains(event_pattern), F.lit(False)).alias("is_event_cohort"),
        F.col("_promo").isNotNull().alias("is_coupon_cohort"),
    )


# DuckDB statements of the same results (default parameters).

_EVENT_DAYS_SQL = """
SELECT event_day, arg_min(event_id, event_id) AS event_id, arg_min(event_name, event_id) AS event_name,
    arg_min(event_type, event_id) AS event_type
FROM (SELECT unnest(range(start_date, end_date + 1, INTERVAL 1 DAY))::DATE AS event_day, event_id, event_name, event_type
      FROM dim_events WHERE start_date <= end_date)
GROUP BY event_day
"""

BUILD_CALENDAR_SQL = f"""
WITH d AS (SELECT r::DATE AS date_day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(r)),
e AS ({_EVENT_DAYS_SQL})
SELECT d.date_day, year(d.date_day)::INT AS year, month(d.date_day)::INT AS month,
    date_trunc('month', d.date_day)::DATE AS month_start, date_trunc('week', d.date_day)::DATE AS week_start,
    isodow(d.date_day)::INT AS day_of_week, isodow(d.date_day) >= 6 AS is_weekend, e.event_name, e.event_type
FROM d LEFT JOIN e ON e.event_day = d.date_day
"""

TAG_EVENTS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date FROM fact_orders), e AS ({_EVENT_DAYS_SQL})
SELECT o.order_id, o.order_date, e.event_id, e.event_name, e.event_type
FROM o LEFT JOIN e ON e.event_day = o.order_date
"""

ACTIVE_CAMPAIGN_DAYS_SQL = """
SELECT campaign_id, unnest(range(greatest(start_date, DATE '2024-01-01'),
    least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') + 1, INTERVAL 1 DAY))::DATE AS date_day
FROM dim_campaigns
WHERE greatest(start_date, DATE '2024-01-01') <= least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31')
"""

ALLOCATE_ACQUISITION_COST_SQL = """
WITH ads AS (
    SELECT * FROM fact_ad_performance
    QUALIFY row_number() OVER (PARTITION BY date_day, campaign_id, product_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT date_day, campaign_id, sum(ad_spend) AS spend FROM ads GROUP BY ALL),
n AS (SELECT first_order_date, acquisition_campaign_id, count(*) AS n FROM dim_customers
      WHERE acquisition_campaign_id IS NOT NULL GROUP BY ALL)
SELECT c.customer_id, c.first_order_date AS acquisition_date, c.acquisition_campaign_id AS campaign_id,
    c.acquisition_channel AS channel,
    CASE WHEN c.acquisition_campaign_id IS NULL THEN 0
         ELSE coalesce(round(s.spend::DECIMAL(38,10) / n.n, 2), 0) END::DECIMAL(12,2) AS acquisition_cost,
    c.acquisition_campaign_id IS NOT NULL AS is_paid
FROM dim_customers c
LEFT JOIN n ON n.first_order_date = c.first_order_date AND n.acquisition_campaign_id = c.acquisition_campaign_id
LEFT JOIN s ON s.date_day = c.first_order_date AND s.campaign_id = c.acquisition_campaign_id
"""

_KNOWN_LINES_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.net_revenue_before_refunds,
    o.customer_id, o.order_date, o.is_subscription_order, p.unit_cost, p.list_price, p.category
FROM (SELECT * FROM fact_order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1) i
JOIN (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1) o ON o.order_id = i.order_id
JOIN dim_products p ON p.product_id = i.product_id
"""

COST_ORDER_LINES_SQL = f"""
WITH l AS ({_KNOWN_LINES_SQL}),
u AS (SELECT *, unit_cost * (1 + greatest(year(order_date) - 2024, 0)
        * CASE WHEN product_id = 'P0001' THEN 0.07 ELSE 0.025 END) AS u FROM l)
SELECT order_item_id, order_id, product_id, order_date AS cogs_date, quantity,
    round(u, 2)::DECIMAL(12,2) AS unit_cost, round(u * quantity, 2)::DECIMAL(12,2) AS cogs_amount
FROM u
"""

ASSESS_MARKETPLACE_FEES_SQL = f"""
WITH l AS ({_KNOWN_LINES_SQL}),
f AS (
    SELECT order_item_id, order_id, product_id, order_date,
        round(net_revenue_before_refunds * CASE WHEN product_id = 'P0001' THEN 0.17 ELSE 0.15 END, 2) AS referral_fee,
        round(quantity * CASE WHEN product_id = 'P0001' THEN 6.40 WHEN category = 'Gear' THEN 5.10 ELSE 4.25 END, 2)
            AS fulfillment_fee,
        round(quantity * CASE WHEN month(order_date) IN (10, 11, 12) THEN 0.85 ELSE 0.38 END, 2) AS storage_fee,
        round(net_revenue_before_refunds * 0.012, 2) AS other_marketplace_fee
    FROM l)
SELECT order_item_id, fee_type, order_id, product_id, order_date AS fee_date, fee_amount::DECIMAL(12,2) AS fee_amount
FROM f UNPIVOT (fee_amount FOR fee_type IN (referral_fee, fulfillment_fee, storage_fee, other_marketplace_fee))
"""

VALUE_REFUNDS_SQL = """
WITH r AS (SELECT * FROM fact_refunds QUALIFY row_number() OVER (PARTITION BY refund_id) = 1),
i AS (SELECT * FROM fact_order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1),
o AS (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
SELECT r.refund_id, i.order_item_id, i.order_id, o.customer_id, i.product_id,
    least(r.refund_date, DATE '2025-12-31') AS refund_date,
    i.net_revenue_before_refunds::DECIMAL(12,2) AS refund_amount
FROM r JOIN i ON i.order_item_id = r.order_item_id JOIN o ON o.order_id = i.order_id
"""

ROLLUP_ORDER_HEADERS_SQL = """
SELECT order_id, sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue, sum(discount_amount)::DECIMAL(22,2) AS discounts,
    sum(coalesce(coupon_amount, 0))::DECIMAL(22,2) AS coupons,
    sum(net_revenue_before_refunds)::DECIMAL(22,2) AS net_revenue_before_refunds, sum(quantity)::BIGINT AS units
FROM (SELECT * FROM fact_order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1)
GROUP BY order_id
"""

CLASSIFY_FIRST_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders)
SELECT order_id, customer_id, order_date,
    CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
         THEN 'new' ELSE 'returning' END AS new_vs_returning,
    min(order_date) OVER (PARTITION BY customer_id) AS first_order_date
FROM o
"""

FLAG_ACQUISITION_COHORTS_SQL = f"""
WITH e AS ({_EVENT_DAYS_SQL})
SELECT c.customer_id, e.event_name AS acquisition_event,
    coalesce(contains(e.event_name, 'Midsummer Deal Days'), false) AS is_event_cohort,
    c.acquisition_campaign_id IN (SELECT campaign_id FROM dim_campaigns WHERE objective = 'promotion')
        IS TRUE AS is_coupon_cohort
FROM dim_customers c LEFT JOIN e ON e.event_day = c.first_order_date
"""

PRICE_ORDER_LINES_SQL = f"""
WITH l AS ({_KNOWN_LINES_SQL}), e AS ({_EVENT_DAYS_SQL}),
first_orders AS (
    SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1),
coupon_customers AS (
    SELECT customer_id FROM dim_customers
    WHERE acquisition_campaign_id IN (SELECT campaign_id FROM dim_campaigns WHERE objective = 'promotion')),
r AS (
    SELECT l.order_item_id, l.list_price, (l.list_price * l.quantity)::DECIMAL(12,2) AS gross,
        least(CASE WHEN coalesce(l.is_subscription_order, false) THEN 0.10 ELSE 0 END
              + CASE WHEN starts_with(e.event_name, 'Midsummer Deal Days') THEN 0.20
                     WHEN starts_with(e.event_name, 'Black Friday') OR starts_with(e.event_name, 'Cyber Monday')
                     THEN 0.27 ELSE 0 END, 0.42)::DECIMAL(4,2) AS rate,
        l.order_id IN (SELECT order_id FROM first_orders)
            AND l.customer_id IN (SELECT customer_id FROM coupon_customers) AS coupon
    FROM l LEFT JOIN e ON e.event_day = l.order_date)
SELECT order_item_id, list_price::DECIMAL(12,2) AS unit_price, gross AS gross_revenue, rate AS discount_rate,
    round(gross * rate, 2)::DECIMAL(12,2) AS discount_amount,
    (CASE WHEN coupon THEN round(gross * 0.25, 2) ELSE 0 END)::DECIMAL(12,2) AS coupon_amount,
    (gross - round(gross * rate, 2) - CASE WHEN coupon THEN round(gross * 0.25, 2) ELSE 0 END)::DECIMAL(12,2)
        AS net_revenue_before_refunds
FROM r
"""
