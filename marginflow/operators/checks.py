"""Data checks and business diagnostics.

Every check returns the measured values next to its verdict ``passed`` so a
failure explains itself.  Integrity checks (coverage, uniqueness, parents,
reconciliation, allocation) must hold on any correct load.  Diagnostic checks
(lifts, outliers, spend curves) test business patterns; ``false`` is a valid
answer there.  A NULL verdict means the check could not decide.

Checks that compare an entity with the whole portfolio compute the portfolio
total with an unpartitioned window over the already aggregated per-entity
rows (products, campaigns), never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import (
    date_lit,
    mean_where,
    money_sum,
    ratio,
    share_where,
)
from marginflow.functions.dedupe import current_ads
from marginflow.functions.joins import never_sent


def _all():
    return Window.partitionBy()


def check_date_coverage(dates: DataFrame, date_col: str, start="2024-01-01", end="2025-12-31") -> DataFrame:
    """Minimum and maximum date equal the bounds; gaps inside do not fail."""
    d = F.col(date_col)
    stats = dates.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"), F.countDistinct(d).alias("days"))
    return stats.select(
        "min_date",
        "max_date",
        "days",
        ((F.col("min_date") == date_lit(start)) & (F.col("max_date") == date_lit(end))).alias("passed"),
    )


def check_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Every row has its own non-NULL id (repeated rows fail)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.col(id_col)).alias("distinct_ids"),
        F.count(F.when(F.col(id_col).isNull(), F.lit(1))).alias("null_ids"),
    )
    return stats.select(
        "row_count",
        "distinct_ids",
        "null_ids",
        ((F.col("row_count") == F.col("distinct_ids")) & (F.col("null_ids") == 0)).alias("passed"),
    )


def check_unique_orders(orders: DataFrame) -> DataFrame:
    return check_unique_ids(orders, "order_id")


def check_unique_items(items: DataFrame) -> DataFrame:
    return check_unique_ids(items, "order_item_id")


def check_parents(
    children: DataFrame, child_col: str, parents: DataFrame, parent_col: str, rows_name: str, keys_name: str
) -> DataFrame:
    """Rows whose reference is NULL or matches no parent, and their distinct keys."""
    known = parents.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    orphans = children.select(child_col).join(never_sent(known), child_col, "left_anti")
    stats = orphans.agg(
        F.count(F.lit(1)).alias(rows_name), F.countDistinct(F.col(child_col)).alias(keys_name)
    )
    return stats.select(rows_name, keys_name, (F.col(rows_name) == 0).alias("passed"))


def check_item_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    return check_parents(items, "order_id", orders, "order_id", "orphan_lines", "orphan_orders")


def check_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return check_parents(orders, "customer_id", customers, "customer_id", "orphan_orders", "orphan_customers")


def check_order_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Header gross, discounts, coupons and units equal the sums of the lines."""
    lines = items.select(
        "order_item_id", "order_id", "gross_revenue", "discount_amount", "coupon_amount",
        "net_revenue_before_refunds", "quantity",
    ).dropDuplicates(["order_item_id"])
    sums = lines.groupBy("order_id").agg(
        F.sum("gross_revenue").alias("l_gross"),
        F.sum("discount_amount").alias("l_discounts"),
        F.sum(F.coalesce(F.col("coupon_amount"), F.lit(0))).alias("l_coupons"),
        F.sum("net_revenue_before_refunds").alias("l_net"),
        F.sum("quantity").alias("l_units"),
        F.lit(True).alias("has_lines"),
    )
    headers = orders.select(
        "order_id", "gross_revenue", "discounts", "coupons", "net_revenue_before_refunds", "units"
    ).dropDuplicates(["order_id"])
    joined = headers.join(never_sent(sums), "order_id", "left")

    def differs(header: str, line: str):
        return F.coalesce(F.col(header) != F.col(line), F.lit(False))

    has = F.col("has_lines").isNotNull()
    mismatch = differs("gross_revenue", "l_gross") | differs("discounts", "l_discounts") | differs(
        "coupons", "l_coupons"
    ) | differs("units", "l_units")
    stats = joined.agg(
        F.count(F.when(has, F.lit(1))).alias("checked_orders"),
        F.count(F.when(has & mismatch, F.lit(1))).alias("mismatched_orders"),
        F.count(F.when(has & differs("net_revenue_before_refunds", "l_net"), F.lit(1))).alias(
            "net_mismatched_orders"
        ),
        F.count(F.when(~has, F.lit(1))).alias("orders_without_lines"),
    )
    return stats.select("*", (F.col("mismatched_orders") == 0).alias("passed"))


def segment_ltv_lift(v4: DataFrame, a: str = "subscriber", b: str = "one_time") -> DataFrame:
    t = F.col("customer_type")
    stats = v4.agg(
        mean_where(F.col("ltv_90d"), t == F.lit(a)).alias("mean_a"),
        mean_where(F.col("ltv_90d"), t == F.lit(b)).alias("mean_b"),
    )
    return stats.select("*", (F.col("mean_a") > F.col("mean_b")).alias("passed"))


def segment_repeat_lift(v4: DataFrame, a: str = "subscriber", b: str = "one_time") -> DataFrame:
    t = F.col("customer_type")
    stats = v4.agg(
        share_where(F.col("is_repeat_customer"), t == F.lit(a)).alias("rate_a"),
        share_where(F.col("is_repeat_customer"), t == F.lit(b)).alias("rate_b"),
    )
    return stats.select("*", (F.col("rate_a") > F.col("rate_b")).alias("passed"))


def event_cohort_quality(v4: DataFrame, prefix: str = "Midsummer Deal Days") -> DataFrame:
    event = F.col("acquisition_event")
    stats = v4.agg(
        share_where(F.col("is_repeat_customer"), F.coalesce(event.startswith(prefix), F.lit(False))).alias(
            "event_repeat_rate"
        ),
        share_where(F.col("is_repeat_customer"), event.isNull()).alias("normal_repeat_rate"),
    )
    return stats.select("*", (F.col("event_repeat_rate") < F.col("normal_repeat_rate")).alias("passed"))


def refund_outliers(v1: DataFrame, since="2025-07-01", factor: float = 2.0) -> DataFrame:
    """SKUs whose refund rate since a date exceeds ``factor`` x the portfolio's."""
    per_product = (
        v1.where(F.col("order_date") >= date_lit(since))
        .groupBy("product_id")
        .agg(F.sum("refunds").alias("refunds"), F.sum("gross_revenue").alias("gross"))
    )
    portfolio = ratio(F.sum("refunds").over(_all()), F.sum("gross").over(_all()))
    rated = per_product.select(
        "product_id",
        ratio(F.col("refunds"), F.col("gross")).alias("refund_rate"),
        portfolio.alias("portfolio_refund_rate"),
    )
    return rated.select(
        "*", (F.col("refund_rate") > F.lit(factor) * F.col("portfolio_refund_rate")).alias("passed")
    )


def high_revenue_low_margin(v3: DataFrame, top: int = 2) -> DataFrame:
    """SKUs in the top revenue ranks whose margin is below the portfolio's."""
    per_product = v3.groupBy("product_id").agg(
        money_sum("gross_revenue").alias("revenue"),
        F.sum("contribution_profit").alias("cp"),
        F.sum("net_revenue").alias("net"),
    )
    ranked = per_product.select(
        "product_id",
        "revenue",
        F.dense_rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
        ratio(F.col("cp"), F.col("net")).alias("margin"),
        ratio(F.sum("cp").over(_all()), F.sum("net").over(_all())).alias("portfolio_margin"),
    )
    return ranked.select(
        "*",
        ((F.col("revenue_rank") <= top) & (F.col("margin") < F.col("portfolio_margin"))).alias("passed"),
    )


def diminishing_returns(
    v8: DataFrame, band_low=4000, band_high=6000, high=8500, factor: float = 1.3
) -> DataFrame:
    """Per campaign: mean weekly CAC above ``high`` spend against the moderate band."""
    spend = F.col("ad_spend")
    cac = F.col("new_customer_cac")
    in_band = (spend >= F.lit(band_low)) & (spend <= F.lit(band_high))
    stats = v8.groupBy("campaign_id").agg(
        F.avg(F.when(in_band, cac)).alias("moderate_cac"),
        F.avg(F.when(spend > F.lit(high), cac)).alias("high_cac"),
    )
    return stats.select("*", (F.col("high_cac") > F.lit(factor) * F.col("moderate_cac")).alias("passed"))


def _pick(v6: DataFrame, campaign: str, col: str):
    return F.max(F.when(F.col("campaign_id") == F.lit(campaign), F.col(col)))


def cheap_cac_poor_quality(v6: DataFrame, a: str, b: str) -> DataFrame:
    """Campaign ``a`` has both lower CAC and lower LTP:CAC than ``b``."""
    stats = v6.agg(
        _pick(v6, a, "cac").alias("cac_a"),
        _pick(v6, b, "cac").alias("cac_b"),
        _pick(v6, a, "ltp_to_cac").alias("ltp_to_cac_a"),
        _pick(v6, b, "ltp_to_cac").alias("ltp_to_cac_b"),
    )
    return stats.select(
        "*",
        ((F.col("cac_a") < F.col("cac_b")) & (F.col("ltp_to_cac_a") < F.col("ltp_to_cac_b"))).alias("passed"),
    )


def premium_ltp(v6: DataFrame, a: str, b: str) -> DataFrame:
    """Campaign ``b``'s customers have a higher mean lifetime profit than ``a``'s."""
    stats = v6.agg(_pick(v6, a, "ltp").alias("ltp_a"), _pick(v6, b, "ltp").alias("ltp_b"))
    return stats.select("*", (F.col("ltp_b") > F.col("ltp_a")).alias("passed"))


def seasonality_lift(
    v3: DataFrame,
    product_ids: DataFrame,
    peak: Sequence[int] = (6, 7, 8),
    base: Sequence[int] = (1, 2, 3),
    factor: float = 1.45,
) -> DataFrame:
    """A product group's mean product-day gross in peak months against base months."""
    rows = v3.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    m = F.month("date_day")
    stats = rows.agg(
        mean_where(F.col("gross_revenue"), m.isin(list(peak))).alias("peak_mean"),
        mean_where(F.col("gross_revenue"), m.isin(list(base))).alias("base_mean"),
    )
    return stats.select("*", (F.col("peak_mean") > F.lit(factor) * F.col("base_mean")).alias("passed"))


def event_margin_compression(
    v2: DataFrame, event_dates: DataFrame, months: Sequence[int] = (10, 11, 12)
) -> DataFrame:
    """Mean daily margin on event dates against other days of the given months."""
    dates = event_dates.select(F.col("date_day").alias("_event_day")).distinct().withColumn("_is_event", F.lit(True))
    flagged = v2.join(F.broadcast(dates), F.col("date_day") == F.col("_event_day"), "left")
    is_event = F.col("_is_event").isNotNull()
    margin = F.col("contribution_margin")
    stats = flagged.agg(
        F.avg(F.when(is_event, margin)).alias("event_margin"),
        F.avg(F.when(~is_event & F.month("date_day").isin(list(months)), margin)).alias("normal_margin"),
    )
    return stats.select("*", (F.col("event_margin") < F.col("normal_margin")).alias("passed"))


def event_dates(events: DataFrame, prefixes: Sequence[str] = ("Black Friday", "Cyber Monday")) -> DataFrame:
    """Every day inside an event interval whose name starts with one of ``prefixes``."""
    cond = None
    for p in prefixes:
        c = F.col("event_name").startswith(p)
        cond = c if cond is None else cond | c
    chosen = events.where(cond & (F.col("start_date") <= F.col("end_date")))
    return chosen.select(F.explode(F.sequence("start_date", "end_date")).alias("date_day")).distinct()


def growth_with_margin_decline(v3: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """SKUs whose gross rose from ``base_year`` to ``year`` while margin fell."""
    y = F.year("date_day")

    def in_year(col: str, yr: int):
        return F.sum(F.when(y == yr, F.col(col)))

    stats = (
        v3.where(y.isin(base_year, year))
        .groupBy("product_id")
        .agg(
            in_year("gross_revenue", base_year).cast("decimal(22,2)").alias("revenue_base"),
            in_year("gross_revenue", year).cast("decimal(22,2)").alias("revenue_year"),
            ratio(in_year("contribution_profit", base_year), in_year("net_revenue", base_year)).alias("margin_base"),
            ratio(in_year("contribution_profit", year), in_year("net_revenue", year)).alias("margin_year"),
        )
    )
    return stats.select(
        "*",
        ((F.col("revenue_year") > F.col("revenue_base")) & (F.col("margin_year") < F.col("margin_base"))).alias(
            "passed"
        ),
    )


def coupon_economics(v4: DataFrame, benchmark: str, factor: float = 1.5) -> DataFrame:
    """Per campaign: subscriber share against all other campaigns pooled, and
    mean lifetime profit against a benchmark campaign (leave-one-out totals)."""
    per_campaign = (
        v4.where(F.col("acquisition_campaign_id").isNotNull())
        .groupBy(F.col("acquisition_campaign_id").alias("campaign_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("customer_type") == "subscriber", F.lit(1))).alias("subs"),
            F.sum("lifetime_profit").alias("ltp_sum"),
        )
    )
    ltp = ratio(F.col("ltp_sum"), F.col("n"))
    rated = per_campaign.select(
        "campaign_id",
        ratio(F.col("subs"), F.col("n")).alias("subscriber_share"),
        ratio(F.sum("subs").over(_all()) - F.col("subs"), F.sum("n").over(_all()) - F.col("n")).alias("others_share"),
        ltp.alias("ltp"),
        F.max(F.when(F.col("campaign_id") == F.lit(benchmark), ltp)).over(_all()).alias("benchmark_ltp"),
    )
    return rated.select(
        "*",
        (
            (F.col("subscriber_share") > F.lit(factor) * F.col("others_share"))
            & (F.col("ltp") < F.col("benchmark_ltp"))
        ).alias("passed"),
    )


def cac_spike(v8: DataFrame, radius_days: int = 21, factor: float = 1.7) -> DataFrame:
    """Campaign weeks whose CAC exceeds ``factor`` x the mean of nearby weeks."""
    day = F.datediff(F.col("week_start"), F.lit("1970-01-01").cast("date"))
    by_campaign = Window.partitionBy("campaign_id").orderBy(day)
    before = by_campaign.rangeBetween(-radius_days, -1)
    after = by_campaign.rangeBetween(1, radius_days)
    cac = F.col("new_customer_cac")
    total = F.coalesce(F.sum(cac).over(before), F.lit(0.0)) + F.coalesce(F.sum(cac).over(after), F.lit(0.0))
    count = F.count(cac).over(before) + F.count(cac).over(after)
    rows = v8.select(
        "campaign_id",
        "week_start",
        cac.alias("cac"),
        F.when(count > 0, total / count).alias("neighbour_cac"),
    )
    return rows.select("*", (F.col("cac") > F.lit(factor) * F.col("neighbour_cac")).alias("passed"))


def check_acquisition_allocation(acquisition: DataFrame, ads: DataFrame) -> DataFrame:
    """Allocated acquisition cost adds up to each campaign-day's spend."""
    spend = (
        current_ads(ads, ["ad_spend"])
        .groupBy("date_day", "campaign_id")
        .agg(F.sum("ad_spend").alias("spend"))
    )
    allocated = (
        acquisition.where(F.col("campaign_id").isNotNull())
        .select("customer_id", "acquisition_date", "campaign_id", "acquisition_cost")
        .dropDuplicates(["customer_id"])
        .groupBy(F.col("acquisition_date").alias("date_day"), "campaign_id")
        .agg(F.sum("acquisition_cost").alias("allocated"), F.count(F.lit(1)).alias("n"))
    )
    joined = spend.join(allocated, ["date_day", "campaign_id"], "full")
    has = F.col("n").isNotNull()
    gap = F.abs(F.coalesce(F.col("spend"), F.lit(0)) - F.col("allocated"))
    stats = joined.agg(
        F.count(F.when(has, F.lit(1))).alias("allocated_days"),
        F.count(F.when(has & (gap > F.lit(0.005) * F.col("n")), F.lit(1))).alias("mismatched_days"),
        F.coalesce(money_sum(F.when(~has, F.col("spend"))), F.lit(0).cast("decimal(22,2)")).alias(
            "unallocated_spend"
        ),
    )
    return stats.select("*", (F.col("mismatched_days") == 0).alias("passed"))


# DuckDB statements of the same results (default parameters; campaign
# subjects are the lowest and second-lowest campaign ids).

def _sql_sources():
    from marginflow.operators import acquisition, economics

    return {
        "v1": "SELECT * FROM order_item_economics",
        "v2": "SELECT * FROM daily_business_metrics",
        "v3": "SELECT * FROM product_daily_metrics",
        "v4": "SELECT * FROM customer_value",
        "v6": acquisition.ACQUISITION_CAMPAIGN_METRICS_SQL,
        "v8": acquisition.CAMPAIGN_WEEKLY_METRICS_SQL,
        "ads": economics.CURRENT_ADS_SQL,
    }


def _with(views: str, body: str) -> str:
    src = _sql_sources()
    ctes = ", ".join(f"{v} AS ({src[v]})" for v in views.split())
    return f"WITH {ctes} {body}"


_CAMPAIGN_A = "(SELECT min(campaign_id) FROM dim_campaigns)"
_CAMPAIGN_B = "(SELECT coalesce(min(campaign_id) FILTER (WHERE campaign_id > (SELECT min(campaign_id) FROM dim_campaigns)), min(campaign_id)) FROM dim_campaigns)"

CHECK_DATE_COVERAGE_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date, count(DISTINCT order_date)::BIGINT AS days,
    min(order_date) = DATE '2024-01-01' AND max(order_date) = DATE '2025-12-31' AS passed
FROM fact_orders
"""


def _unique_sql(table: str, key: str) -> str:
    return f"""
SELECT count(*)::BIGINT AS row_count, count(DISTINCT {key})::BIGINT AS distinct_ids,
    count(*) FILTER (WHERE {key} IS NULL)::BIGINT AS null_ids,
    count(*) = count(DISTINCT {key}) AND count(*) FILTER (WHERE {key} IS NULL) = 0 AS passed
FROM {table}
"""


CHECK_UNIQUE_ORDERS_SQL = _unique_sql("fact_orders", "order_id")
CHECK_UNIQUE_ITEMS_SQL = _unique_sql("fact_order_items", "order_item_id")


def _parents_sql(child: str, col: str, parent: str, pcol: str, rows: str, keys: str) -> str:
    return f"""
SELECT count(*)::BIGINT AS {rows}, count(DISTINCT {col})::BIGINT AS {keys}, count(*) = 0 AS passed
FROM {child} WHERE {col} IS NULL OR {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
"""


CHECK_ITEM_ORDERS_SQL = _parents_sql("fact_order_items", "order_id", "fact_orders", "order_id", "orphan_lines", "orphan_orders")
CHECK_ORDER_CUSTOMERS_SQL = _parents_sql(
    "fact_orders", "customer_id", "dim_customers", "customer_id", "orphan_orders", "orphan_customers"
)

CHECK_ORDER_RECONCILIATION_SQL = """
WITH differences AS (
    SELECT count(order_item_id) = 0 AS empty,
        any_value(h.gross_revenue) <> sum(i.gross_revenue) OR any_value(h.discounts) <> sum(discount_amount)
            OR any_value(h.coupons) <> sum(coalesce(coupon_amount, 0)) OR any_value(units) <> sum(quantity) AS header_off,
        any_value(h.net_revenue_before_refunds) <> sum(i.net_revenue_before_refunds) AS net_off
    FROM (SELECT row_number() OVER () AS header, * FROM (
        SELECT DISTINCT order_id, gross_revenue, discounts, coupons, net_revenue_before_refunds, units FROM fact_orders)) h
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (loaded_at, product_id, unit_price) FROM fact_order_items) i USING (order_id)
    GROUP BY header)
SELECT count_if(NOT empty)::BIGINT AS checked_orders, count_if(NOT empty AND header_off)::BIGINT AS mismatched_orders,
    count_if(NOT empty AND net_off)::BIGINT AS net_mismatched_orders, count_if(empty)::BIGINT AS orders_without_lines,
    count_if(NOT empty AND header_off) = 0 AS passed
FROM differences
"""

SEGMENT_LTV_LIFT_SQL = _with("v4", """
SELECT avg(ltv_90d::DOUBLE) FILTER (WHERE customer_type = 'subscriber') AS mean_a,
    avg(ltv_90d::DOUBLE) FILTER (WHERE customer_type = 'one_time') AS mean_b,
    avg(ltv_90d::DOUBLE) FILTER (WHERE customer_type = 'subscriber')
        > avg(ltv_90d::DOUBLE) FILTER (WHERE customer_type = 'one_time') AS passed
FROM v4
""")

SEGMENT_REPEAT_LIFT_SQL = _with("v4", """
SELECT avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE customer_type = 'subscriber') AS rate_a,
    avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE customer_type = 'one_time') AS rate_b,
    avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE customer_type = 'subscriber')
        > avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE customer_type = 'one_time') AS passed
FROM v4
""")

EVENT_COHORT_QUALITY_SQL = _with("v4", """
SELECT avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE starts_with(acquisition_event, 'Midsummer Deal Days'))
        AS event_repeat_rate,
    avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE acquisition_event IS NULL) AS normal_repeat_rate,
    avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE starts_with(acquisition_event, 'Midsummer Deal Days'))
        < avg(is_repeat_customer::INT::DOUBLE) FILTER (WHERE acquisition_event IS NULL) AS passed
FROM v4
""")

REFUND_OUTLIERS_SQL = _with("v1", """
, p AS (SELECT product_id, sum(refunds) AS r, sum(gross_revenue) AS g FROM v1
        WHERE order_date >= DATE '2025-07-01' GROUP BY product_id),
t AS (SELECT sum(r)::DOUBLE / nullif(sum(g)::DOUBLE, 0) AS pr FROM p)
SELECT product_id, r::DOUBLE / nullif(g::DOUBLE, 0) AS refund_rate, t.pr AS portfolio_refund_rate,
    r::DOUBLE / nullif(g::DOUBLE, 0) > 2 * t.pr AS passed
FROM p, t
""")

HIGH_REVENUE_LOW_MARGIN_SQL = _with("v3", """
, p AS (SELECT product_id, sum(gross_revenue) AS revenue, sum(contribution_profit) AS cp, sum(net_revenue) AS n
        FROM v3 GROUP BY product_id),
t AS (SELECT sum(cp)::DOUBLE / nullif(sum(n)::DOUBLE, 0) AS pm FROM p)
SELECT product_id, revenue::DECIMAL(22,2) AS revenue,
    dense_rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
    cp::DOUBLE / nullif(n::DOUBLE, 0) AS margin, t.pm AS portfolio_margin,
    dense_rank() OVER (ORDER BY revenue DESC) <= 2 AND cp::DOUBLE / nullif(n::DOUBLE, 0) < t.pm AS passed
FROM p, t
""")

DIMINISHING_RETURNS_SQL = _with("v8", """
SELECT campaign_id,
    avg(new_customer_cac) FILTER (WHERE ad_spend BETWEEN 4000 AND 6000) AS moderate_cac,
    avg(new_customer_cac) FILTER (WHERE ad_spend > 8500) AS high_cac,
    avg(new_customer_cac) FILTER (WHERE ad_spend > 8500)
        > 1.3 * avg(new_customer_cac) FILTER (WHERE ad_spend BETWEEN 4000 AND 6000) AS passed
FROM v8 GROUP BY campaign_id
""")

CHEAP_CAC_POOR_QUALITY_SQL = _with("v6", f"""
, a AS (SELECT * FROM v6 WHERE campaign_id = {_CAMPAIGN_A}),
b AS (SELECT * FROM v6 WHERE campaign_id = {_CAMPAIGN_B})
SELECT (SELECT cac FROM a) AS cac_a, (SELECT cac FROM b) AS cac_b,
    (SELECT ltp_to_cac FROM a) AS ltp_to_cac_a, (SELECT ltp_to_cac FROM b) AS ltp_to_cac_b,
    (SELECT cac FROM a) < (SELECT cac FROM b) AND (SELECT ltp_to_cac FROM a) < (SELECT ltp_to_cac FROM b) AS passed
""")

PREMIUM_LTP_SQL = _with("v6", f"""
SELECT (SELECT ltp FROM v6 WHERE campaign_id = {_CAMPAIGN_A}) AS ltp_a,
    (SELECT ltp FROM v6 WHERE campaign_id = {_CAMPAIGN_B}) AS ltp_b,
    (SELECT ltp FROM v6 WHERE campaign_id = {_CAMPAIGN_B}) > (SELECT ltp FROM v6 WHERE campaign_id = {_CAMPAIGN_A})
        AS passed
""")

SEASONALITY_LIFT_SQL = _with("v3", """
, r AS (SELECT * FROM v3 WHERE product_id IN (SELECT product_id FROM dim_products WHERE category = 'Electrolytes'))
SELECT avg(gross_revenue::DOUBLE) FILTER (WHERE month(date_day) IN (6, 7, 8)) AS peak_mean,
    avg(gross_revenue::DOUBLE) FILTER (WHERE month(date_day) IN (1, 2, 3)) AS base_mean,
    avg(gross_revenue::DOUBLE) FILTER (WHERE month(date_day) IN (6, 7, 8))
        > 1.45 * avg(gross_revenue::DOUBLE) FILTER (WHERE month(date_day) IN (1, 2, 3)) AS passed
FROM r
""")

EVENT_MARGIN_COMPRESSION_SQL = _with("v2", """
, d AS (SELECT DISTINCT unnest(range(start_date, end_date + 1, INTERVAL 1 DAY))::DATE AS date_day
        FROM dim_events WHERE (starts_with(event_name, 'Black Friday') OR starts_with(event_name, 'Cyber Monday'))
          AND start_date <= end_date)
SELECT avg(contribution_margin) FILTER (WHERE date_day IN (SELECT date_day FROM d)) AS event_margin,
    avg(contribution_margin) FILTER (WHERE date_day NOT IN (SELECT date_day FROM d) AND month(date_day) IN (10, 11, 12))
        AS normal_margin,
    avg(contribution_margin) FILTER (WHERE date_day IN (SELECT date_day FROM d))
        < avg(contribution_margin) FILTER (WHERE date_day NOT IN (SELECT date_day FROM d)
                                           AND month(date_day) IN (10, 11, 12)) AS passed
FROM v2
""")

GROWTH_WITH_MARGIN_DECLINE_SQL = _with("v3", """
, p AS (
    SELECT product_id,
        sum(gross_revenue) FILTER (WHERE year(date_day) = 2024) AS g0,
        sum(gross_revenue) FILTER (WHERE year(date_day) = 2025) AS g1,
        (sum(contribution_profit) FILTER (WHERE year(date_day) = 2024))::DOUBLE
            / nullif((sum(net_revenue) FILTER (WHERE year(date_day) = 2024))::DOUBLE, 0) AS m0,
        (sum(contribution_profit) FILTER (WHERE year(date_day) = 2025))::DOUBLE
            / nullif((sum(net_revenue) FILTER (WHERE year(date_day) = 2025))::DOUBLE, 0) AS m1
    FROM v3 WHERE year(date_day) IN (2024, 2025) GROUP BY product_id)
SELECT product_id, g0::DECIMAL(22,2) AS revenue_base, g1::DECIMAL(22,2) AS revenue_year,
    m0 AS margin_base, m1 AS margin_year, g1 > g0 AND m1 < m0 AS passed
FROM p
""")

COUPON_ECONOMICS_SQL = _with("v4", f"""
, c AS (SELECT acquisition_campaign_id AS campaign_id, count(*) AS n,
            count(*) FILTER (WHERE customer_type = 'subscriber') AS s, sum(lifetime_profit) AS lp
        FROM v4 WHERE acquisition_campaign_id IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(n) AS tn, sum(s) AS ts FROM c),
b AS (SELECT lp::DOUBLE / n AS bl FROM c WHERE campaign_id = {_CAMPAIGN_A})
SELECT campaign_id, s::DOUBLE / n AS subscriber_share,
    (ts - s)::DOUBLE / nullif((tn - n)::DOUBLE, 0) AS others_share, lp::DOUBLE / n AS ltp,
    (SELECT bl FROM b) AS benchmark_ltp,
    s::DOUBLE / n > 1.5 * ((ts - s)::DOUBLE / nullif((tn - n)::DOUBLE, 0)) AND lp::DOUBLE / n < (SELECT bl FROM b)
        AS passed
FROM c, t
""")

CAC_SPIKE_SQL = _with("v8", """
SELECT a.campaign_id, a.week_start, a.new_customer_cac AS cac,
    avg(b.new_customer_cac) AS neighbour_cac,
    a.new_customer_cac > 1.7 * avg(b.new_customer_cac) AS passed
FROM v8 a LEFT JOIN v8 b ON b.campaign_id = a.campaign_id AND b.week_start <> a.week_start
    AND abs(b.week_start - a.week_start) <= 21
GROUP BY a.campaign_id, a.week_start, a.new_customer_cac
""")

CHECK_ACQUISITION_ALLOCATION_SQL = _with("ads", """
, s AS (SELECT date_day, campaign_id, sum(ad_spend) AS spend FROM ads GROUP BY ALL),
a AS (SELECT acquisition_date AS date_day, campaign_id, sum(acquisition_cost) AS allocated, count(*) AS n
      FROM (SELECT * FROM fact_customer_acquisition WHERE campaign_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)
      GROUP BY ALL),
j AS (SELECT s.spend, a.allocated, a.n FROM s FULL JOIN a ON a.date_day = s.date_day AND a.campaign_id = s.campaign_id)
SELECT count(*) FILTER (WHERE n IS NOT NULL)::BIGINT AS allocated_days,
    count(*) FILTER (WHERE n IS NOT NULL AND abs(coalesce(spend, 0) - allocated) > 0.005 * n)::BIGINT AS mismatched_days,
    coalesce(sum(spend) FILTER (WHERE n IS NULL), 0)::DECIMAL(22,2) AS unallocated_spend,
    count(*) FILTER (WHERE n IS NOT NULL AND abs(coalesce(spend, 0) - allocated) > 0.005 * n) = 0 AS passed
FROM j
""")
