"""Dashboard and analyst figures computed on the full metric views.

These are the numbers a dashboard derives for its tiles and the analyst panel
quotes in its answers: yearly KPIs with deltas, revenue leaders, spend
threshold weeks, top campaigns, product risk and margin diagnosis, the best
product, yearly product trends, analyst signals and question routing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import money_sum, ratio
from marginflow.operators.acquisition import CAMPAIGN_WEEKLY_METRICS_SQL
from marginflow.operators.cohorts import COHORT_WINDOW_SQL
from marginflow.plans.reports import CAMPAIGN_RANKING_SQL, MONTHLY_PERFORMANCE_SQL, PRODUCT_SCORECARD_SQL


def annual_kpis(r1: DataFrame) -> DataFrame:
    """Yearly totals and change against the previous calendar year.

    Growth from a zero base is 0 here (the dashboard's rule); a missing
    previous year leaves every change NULL.  The previous year is found by a
    join on ``year - 1``, so a gap year is never skipped over.
    """
    yearly = r1.groupBy("year").agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("net_revenue").alias("net_revenue"),
        money_sum("contribution_profit").alias("contribution_profit"),
        F.sum("orders").cast("bigint").alias("orders"),
        money_sum("ad_spend").alias("ad_spend"),
    ).select(
        "*",
        ratio(F.col("contribution_profit"), F.col("net_revenue")).alias("contribution_margin"),
        ratio(F.col("net_revenue"), F.col("orders")).alias("aov"),
        ratio(F.col("ad_spend"), F.col("gross_revenue")).alias("tacos"),
    )
    prior = yearly.select(
        (F.col("year") + 1).alias("year"),
        F.col("gross_revenue").alias("p_gross"),
        F.col("net_revenue").alias("p_net"),
        F.col("orders").alias("p_orders"),
        F.col("contribution_margin").alias("p_margin"),
        F.col("contribution_profit").alias("p_profit"),
        F.lit(True).alias("p_exists"),
    )
    joined = yearly.join(prior, "year", "left")

    def growth(cur: str, prev: str):
        return (
            F.when(F.col("p_exists").isNull(), F.lit(None).cast("double"))
            .when(F.col(prev) == 0, F.lit(0.0))
            .otherwise(ratio(F.col(cur), F.col(prev)) - F.lit(1.0))
        )

    return joined.select(
        F.col("year").cast("int").alias("year"),
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        "orders",
        "ad_spend",
        "contribution_margin",
        "aov",
        "tacos",
        growth("gross_revenue", "p_gross").alias("gross_growth"),
        growth("net_revenue", "p_net").alias("net_growth"),
        growth("orders", "p_orders").alias("orders_growth"),
        (F.col("contribution_margin") - F.col("p_margin")).alias("margin_change"),
        (F.col("contribution_profit") - F.col("p_profit")).cast("decimal(22,2)").alias("profit_change"),
    ).orderBy("year")


def revenue_leaders(r2: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` SKUs of the scorecard, flagged loss-making or new."""
    return r2.where(F.col("rank") <= k).select(
        "rank",
        "product_id",
        "product_name",
        "gross_revenue",
        "contribution_margin",
        "yoy_revenue_growth",
        F.coalesce(F.col("contribution_margin") < 0, F.lit(False)).alias("is_loss_making"),
        F.col("yoy_revenue_growth").isNull().alias("is_new"),
    ).orderBy("rank")


def spend_threshold(v8: DataFrame, threshold=5200.00) -> DataFrame:
    """Weeks at or above a spend threshold, and each campaign's nearest week."""
    t = F.lit(str(threshold)).cast("decimal(22,2)")
    nearest = Window.partitionBy("campaign_id").orderBy(
        F.abs(F.col("ad_spend") - t).asc(), F.col("week_start").asc()
    )
    return v8.select(
        "campaign_id",
        "week_start",
        "ad_spend",
        "new_customer_cac",
        (F.col("ad_spend") >= t).alias("above_threshold"),
        (F.row_number().over(nearest) == 1).alias("is_nearest"),
    )


def top_campaigns(r5: DataFrame, k: int = 5) -> DataFrame:
    """The best ``k`` campaigns by LTP:CAC, flagging those that pay back."""
    return r5.where(F.col("rank") <= k).select(
        "rank",
        "campaign_id",
        "campaign_name",
        "channel",
        "cac",
        "ltp_to_cac",
        F.coalesce(F.col("ltp_to_cac") >= 1, F.lit(False)).alias("pays_back"),
    ).orderBy("rank")


def product_risk(v3: DataFrame) -> DataFrame:
    """Lifetime margin and refund rate per SKU, worst margin first."""
    per_product = v3.groupBy("product_id").agg(
        ratio(F.sum("contribution_profit"), F.sum("net_revenue")).alias("margin"),
        ratio(F.sum("refunds"), F.sum("gross_revenue")).alias("refund_rate"),
    )
    order = Window.orderBy(F.col("margin").asc_nulls_last(), F.col("product_id").asc())
    return per_product.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "margin", "refund_rate"
    ).orderBy("rank")


def margin_diagnosis(v3: DataFrame) -> DataFrame:
    """Lifetime revenue, margin and TACOS per SKU, largest revenue first."""
    per_product = v3.groupBy("product_id").agg(
        money_sum("gross_revenue").alias("revenue"),
        ratio(F.sum("contribution_profit"), F.sum("net_revenue")).alias("margin"),
        ratio(F.sum("ad_spend"), F.sum("gross_revenue")).alias("tacos"),
    )
    order = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return per_product.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "revenue", "margin", "tacos"
    ).orderBy("rank")


def best_profit_product(v3: DataFrame, products: DataFrame) -> DataFrame:
    """The product name with the highest lifetime contribution profit after ads."""
    per_product = v3.groupBy("product_id").agg(
        F.sum("contribution_profit").alias("cp"), F.sum("net_revenue").alias("net")
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    per_name = named.groupBy("product_name").agg(
        money_sum("cp").alias("contribution_profit"), F.sum("net").alias("_net")
    )
    return (
        per_name.orderBy(F.col("contribution_profit").desc(), F.col("product_name").asc())
        .limit(1)
        .select(
            "product_name",
            "contribution_profit",
            ratio(F.col("contribution_profit"), F.col("_net")).alias("contribution_margin"),
        )
    )


def product_yearly_trend(v3: DataFrame) -> DataFrame:
    """Gross revenue and contribution margin per SKU and calendar year."""
    return v3.groupBy("product_id", F.year("date_day").cast("int").alias("year")).agg(
        money_sum("gross_revenue").alias("gross_revenue"),
        ratio(F.sum("contribution_profit"), F.sum("net_revenue")).alias("contribution_margin"),
    )


def analyst_signals(
    r2: DataFrame,
    r3: DataFrame,
    r5: DataFrame,
    hero_product_id: str = "P0001",
    risk_product_id: str = "P0005",
) -> DataFrame:
    """The figures behind the analyst's answers as ``(signal, subject, value)``."""

    def rows(df: DataFrame, subject: str, pairs: list[tuple[str, str]]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(signal).alias("signal"),
                            F.col(subject).cast("string").alias("subject"),
                            F.col(col).cast("double").alias("value"),
                        )
                        for signal, col in pairs
                    ]
                )
            ).alias("s")
        ).select("s.*")

    hero = rows(
        r2.where(F.col("product_id") == F.lit(hero_product_id)),
        "product_id",
        [
            ("hero_margin", "contribution_margin"),
            ("hero_revenue_growth", "yoy_revenue_growth"),
            ("hero_margin_change", "margin_change"),
        ],
    )
    risk = rows(
        r2.where(F.col("product_id") == F.lit(risk_product_id)),
        "product_id",
        [("risk_refund_rate", "refund_rate")],
    )
    segments = rows(
        r3,
        "customer_type",
        [("segment_ltv_90d", "ltv_90d"), ("segment_ltp", "ltp"), ("segment_repeat_rate", "repeat_rate")],
    )
    best_product = rows(
        r2.orderBy(F.col("contribution_profit").desc(), F.col("product_id").asc()).limit(1),
        "product_id",
        [("best_product_profit", "contribution_profit")],
    )
    best_campaign = rows(
        r5.where(F.col("rank") == 1), "campaign_id", [("best_campaign_ltp_to_cac", "ltp_to_cac")]
    )
    return hero.unionByName(risk).unionByName(segments).unionByName(best_product).unionByName(best_campaign)


# Analyst topics and the keywords that select them, tested in this order on
# the lower-cased question; the first topic with any keyword wins.  Keywords
# are patterns: "one.?time" allows one character between its words.
QUESTION_TOPICS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("next_steps", ("next", "recommend", "action", "should", "priorit")),
    ("subscribers", ("subscriber", "subscribe", "one.?time", "retention")),
    ("spend_curve", ("cac", "spend", "deterior", "advertis")),
    ("growth_risk", ("grow", "losing margin")),
    ("best_product", ("sku", "product", "contribution profit", "most profit")),
)
DEFAULT_TOPIC = "margin_decline"


def topic_of(text: F.Column) -> F.Column:
    """The analyst topic of a question column (NULL text gets the default)."""
    lowered = F.lower(text)
    expr = None
    for topic, keywords in QUESTION_TOPICS:
        cond = lowered.rlike("(?s)" + "|".join(keywords))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return F.coalesce(expr.otherwise(F.lit(DEFAULT_TOPIC)), F.lit(DEFAULT_TOPIC))


def route_questions(conversations: DataFrame, text_col: str = "text") -> DataFrame:
    """Label every question row with its analyst topic; repeats are kept."""
    return conversations.select("conv_id", "turn", topic_of(F.col(text_col)).alias("topic"))


def _figure(signals: DataFrame, signal: str, subject: str | None = None):
    cond = F.col("signal") == F.lit(signal)
    if subject is not None:
        cond = cond & (F.col("subject") == F.lit(subject))
    return F.max(F.when(cond, F.col("value")))


def _subject(signal: str):
    return F.max(F.when(F.col("signal") == F.lit(signal), F.col("subject")))


def analyst_answers(signals: DataFrame) -> DataFrame:
    """One prepared answer per topic, filled with the current figures."""
    figures = signals.agg(
        _figure(signals, "hero_margin").alias("hero_margin"),
        _figure(signals, "hero_revenue_growth").alias("hero_growth"),
        _figure(signals, "hero_margin_change").alias("hero_margin_change"),
        _subject("hero_margin").alias("hero"),
        _figure(signals, "risk_refund_rate").alias("risk_refund_rate"),
        _subject("risk_refund_rate").alias("risk"),
        _figure(signals, "segment_ltv_90d", "subscriber").alias("sub_ltv"),
        _figure(signals, "segment_ltv_90d", "one_time").alias("one_ltv"),
        _figure(signals, "segment_repeat_rate", "subscriber").alias("sub_repeat"),
        _figure(signals, "segment_repeat_rate", "one_time").alias("one_repeat"),
        _figure(signals, "best_product_profit").alias("best_profit"),
        _subject("best_product_profit").alias("best_product"),
        _figure(signals, "best_campaign_ltp_to_cac").alias("best_ltp_cac"),
        _subject("best_campaign_ltp_to_cac").alias("best_campaign"),
    )

    def pct(c: str):
        return F.coalesce(F.format_number(F.col(c) * 100, 1), F.lit("n/a"))

    def num(c: str, d: int = 2):
        return F.coalesce(F.format_number(F.col(c), d), F.lit("n/a"))

    def txt(c: str):
        return F.coalesce(F.col(c), F.lit("n/a"))

    def moved(c: str, up: str, down: str, unit: str):
        """The change in words that follow its sign."""
        size = F.concat(F.format_number(F.abs(F.col(c)) * 100, 1), F.lit(unit))
        return F.coalesce(F.concat(F.when(F.col(c) < 0, down).otherwise(up), size), F.lit(f"{up}n/a{unit}"))

    answers = [
        ("next_steps", F.concat(
            F.lit("Prioritise "), txt("best_campaign"), F.lit(" (LTP:CAC "), num("best_ltp_cac"),
            F.lit("), fix refunds on "), txt("risk"), F.lit(" (refund rate "), pct("risk_refund_rate"),
            F.lit("%) and protect the margin of "), txt("hero"), F.lit("."))),
        ("subscribers", F.concat(
            F.lit("Subscribers reach a 90-day LTV of "), num("sub_ltv"), F.lit(" against "),
            num("one_ltv"), F.lit(" for one-time buyers, and repeat at "), pct("sub_repeat"),
            F.lit("% against "), pct("one_repeat"), F.lit("%."))),
        ("spend_curve", F.concat(
            F.lit("The most efficient campaign is "), txt("best_campaign"), F.lit(" at an LTP:CAC of "),
            num("best_ltp_cac"), F.lit("."))),
        ("growth_risk", F.concat(
            txt("hero"), moved("hero_growth", " grew revenue by ", " lost revenue of ", "%"),
            F.lit(" and"), moved("hero_margin_change", " gained ", " lost ", " points of margin"), F.lit("."))),
        ("best_product", F.concat(
            txt("best_product"), F.lit(" made the most contribution profit: "), num("best_profit"),
            F.lit("."))),
        ("margin_decline", F.concat(
            txt("hero"), F.lit(" has a margin of "), pct("hero_margin"), F.lit("% and"),
            moved("hero_margin_change", " gained ", " lost ", " points over the year"), F.lit("; "), txt("risk"),
            F.lit(" has a refund rate of "), pct("risk_refund_rate"), F.lit("%."))),
    ]
    return figures.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("topic"), a.alias("answer")) for t, a in answers])
        ).alias("a")
    ).select("a.*")


def answer_analyst_questions(conversations: DataFrame, signals: DataFrame) -> DataFrame:
    """Route each question to a topic and attach that topic's current answer.

    The answers table holds one row per topic, so it is broadcast into an
    equi-join on the topic; questions are never paired with each other.
    """
    routed = route_questions(conversations)
    return routed.join(F.broadcast(analyst_answers(signals)), "topic", "left").select(
        "conv_id", "turn", "topic", "answer"
    )


# DuckDB statements of the same results.


ANNUAL_KPIS_SQL = f"""
WITH r1 AS ({MONTHLY_PERFORMANCE_SQL}),
y AS (
    SELECT year, sum(gross_revenue) AS g, sum(net_revenue) AS n, sum(contribution_profit) AS cp,
        sum(orders) AS o, sum(ad_spend) AS a,
        sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS m
    FROM r1 GROUP BY year)
SELECT y.year::INT AS year, y.g::DECIMAL(22,2) AS gross_revenue, y.n::DECIMAL(22,2) AS net_revenue,
    y.cp::DECIMAL(22,2) AS contribution_profit, y.o::BIGINT AS orders, y.a::DECIMAL(22,2) AS ad_spend,
    y.m AS contribution_margin, y.n::DOUBLE / nullif(y.o::DOUBLE, 0) AS aov,
    y.a::DOUBLE / nullif(y.g::DOUBLE, 0) AS tacos,
    CASE WHEN p.year IS NULL THEN NULL WHEN p.g = 0 THEN 0.0 ELSE y.g::DOUBLE / p.g::DOUBLE - 1 END AS gross_growth,
    CASE WHEN p.year IS NULL THEN NULL WHEN p.n = 0 THEN 0.0 ELSE y.n::DOUBLE / p.n::DOUBLE - 1 END AS net_growth,
    CASE WHEN p.year IS NULL THEN NULL WHEN p.o = 0 THEN 0.0 ELSE y.o::DOUBLE / p.o::DOUBLE - 1 END AS orders_growth,
    y.m - p.m AS margin_change, (y.cp - p.cp)::DECIMAL(22,2) AS profit_change
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY y.year
"""

REVENUE_LEADERS_SQL = f"""
SELECT rank, product_id, product_name, gross_revenue, contribution_margin, yoy_revenue_growth,
    coalesce(contribution_margin < 0, false) AS is_loss_making, yoy_revenue_growth IS NULL AS is_new
FROM ({PRODUCT_SCORECARD_SQL}) WHERE rank <= 7 ORDER BY rank
"""

COHORT_MATRIX_SQL = f"""
WITH w AS ({COHORT_WINDOW_SQL}),
latest AS (SELECT DISTINCT cohort_month FROM w ORDER BY cohort_month DESC LIMIT 12)
SELECT cohort_month, max(cohort_size)::BIGINT AS cohort_size,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 0), 0.0) AS m0,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 1), 0.0) AS m1,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 2), 0.0) AS m2,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 3), 0.0) AS m3,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 4), 0.0) AS m4,
    coalesce(max(retention_rate) FILTER (WHERE month_number = 5), 0.0) AS m5
FROM w WHERE cohort_month IN (SELECT cohort_month FROM latest)
GROUP BY cohort_month ORDER BY cohort_month
"""

SPEND_THRESHOLD_SQL = f"""
SELECT campaign_id, week_start, ad_spend, new_customer_cac, ad_spend >= 5200.00 AS above_threshold,
    row_number() OVER (PARTITION BY campaign_id ORDER BY abs(ad_spend - 5200.00), week_start) = 1 AS is_nearest
FROM ({CAMPAIGN_WEEKLY_METRICS_SQL})
"""

TOP_CAMPAIGNS_SQL = f"""
SELECT rank, campaign_id, campaign_name, channel, cac, ltp_to_cac, coalesce(ltp_to_cac >= 1, false) AS pays_back
FROM ({CAMPAIGN_RANKING_SQL}) WHERE rank <= 5 ORDER BY rank
"""

PRODUCT_RISK_SQL = f"""
WITH p AS (
    SELECT product_id, sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS margin,
        sum(refunds)::DOUBLE / nullif(sum(gross_revenue)::DOUBLE, 0) AS refund_rate
    FROM product_daily_metrics GROUP BY product_id)
SELECT row_number() OVER (ORDER BY margin ASC NULLS LAST, product_id)::INT AS rank, product_id, margin, refund_rate
FROM p ORDER BY rank
"""

MARGIN_DIAGNOSIS_SQL = f"""
WITH p AS (
    SELECT product_id, sum(gross_revenue) AS revenue,
        sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS margin,
        sum(ad_spend)::DOUBLE / nullif(sum(gross_revenue)::DOUBLE, 0) AS tacos
    FROM product_daily_metrics GROUP BY product_id)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS rank, product_id,
    revenue::DECIMAL(22,2) AS revenue, margin, tacos
FROM p ORDER BY rank
"""

BEST_PROFIT_PRODUCT_SQL = f"""
SELECT d.product_name, sum(v3.contribution_profit)::DECIMAL(22,2) AS contribution_profit,
    sum(v3.contribution_profit)::DOUBLE / nullif(sum(v3.net_revenue)::DOUBLE, 0) AS contribution_margin
FROM product_daily_metrics v3 JOIN dim_products d ON d.product_id = v3.product_id
GROUP BY d.product_name ORDER BY contribution_profit DESC, d.product_name LIMIT 1
"""

PRODUCT_YEARLY_TREND_SQL = f"""
SELECT product_id, year(date_day)::INT AS year, sum(gross_revenue)::DECIMAL(22,2) AS gross_revenue,
    sum(contribution_profit)::DOUBLE / nullif(sum(net_revenue)::DOUBLE, 0) AS contribution_margin
FROM product_daily_metrics GROUP BY ALL
"""

ROUTE_QUESTIONS_SQL = """
WITH q AS (SELECT conv_id, turn, lower(text) AS t FROM conversations)
SELECT conv_id, turn,
    CASE
        WHEN regexp_matches(t, 'next|recommend|action|should|priorit', 's') THEN 'next_steps'
        WHEN regexp_matches(t, 'subscriber|subscribe|one.?time|retention', 's') THEN 'subscribers'
        WHEN regexp_matches(t, 'cac|spend|deterior|advertis', 's') THEN 'spend_curve'
        WHEN regexp_matches(t, 'grow|losing margin', 's') THEN 'growth_risk'
        WHEN regexp_matches(t, 'sku|product|contribution profit|most profit', 's') THEN 'best_product'
        ELSE 'margin_decline'
    END AS topic
FROM q
"""
