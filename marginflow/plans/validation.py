"""The validation run: every data check, one verdict per check.

All checks are assembled into one lazy plan (a union of one-row verdicts) so
Spark reuses the shared exchanges, such as the order-line economics, across
checks.  If that plan fails, each check is evaluated on its own so one
broken check cannot hide the others; a check that errors, yields no row or
yields a NULL verdict counts as failed.

Run from a shell, ``python -m marginflow.plans.validation <tables_dir>``
prints the verdicts and exits with status 1 when any check failed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from marginflow.operators import acquisition as acq
from marginflow.operators import checks, economics as econ
from marginflow.sources.tables import Tables


@dataclass
class ValidationSubjects:
    """Subjects and parameters of the checks that test a named entity."""

    coverage_start: str = "2024-01-01"
    coverage_end: str = "2025-12-31"
    segment_a: str = "subscriber"
    segment_b: str = "one_time"
    event_prefix: str = "Midsummer Deal Days"
    refund_product: str = "P0005"
    refund_since: str = "2025-07-01"
    hero_product: str = "P0001"
    spend_campaign: str | None = None
    cheap_campaign: str | None = None
    premium_campaign: str | None = None
    seasonal_category: str = "Electrolytes"
    coupon_campaign: str | None = None
    benchmark_campaign: str | None = None
    spike_campaign: str | None = None
    spike_week: str | None = None
    base_year: int = 2024
    year: int = 2025
    peak_months: Sequence[int] = (6, 7, 8)
    base_months: Sequence[int] = (1, 2, 3)
    deal_events: Sequence[str] = ("Black Friday", "Cyber Monday")
    deal_months: Sequence[int] = (10, 11, 12)
    thresholds: dict = field(default_factory=dict)


MESSAGES = {
    "check_date_coverage": "Order dates start and end exactly at the expected bounds.",
    "check_unique_orders": "Every order row has its own non-null order id.",
    "check_unique_items": "Every order line row has its own non-null line id.",
    "check_item_orders": "Every order line belongs to a known order.",
    "check_order_customers": "Every order belongs to a known customer.",
    "check_order_reconciliation": "Order headers equal the sums of their lines.",
    "segment_ltv_lift": "The first segment's mean 90-day LTV exceeds the second's.",
    "segment_repeat_lift": "The first segment repeats more often than the second.",
    "event_cohort_quality": "Event-acquired customers repeat less than customers acquired outside events.",
    "refund_outliers": "The named SKU's refund rate exceeds the portfolio multiple.",
    "high_revenue_low_margin": "The named top-revenue SKU has a margin below the portfolio's.",
    "diminishing_returns": "The named campaign's CAC at high spend exceeds the moderate-band multiple.",
    "cheap_cac_poor_quality": "The cheap campaign has lower CAC and lower LTP:CAC than the premium one.",
    "premium_ltp": "The premium campaign's customers have the higher lifetime profit.",
    "seasonality_lift": "The product group's peak-month gross exceeds the base-month multiple.",
    "event_margin_compression": "Deep-discount event days have a lower margin than other fourth-quarter days.",
    "growth_with_margin_decline": "The named SKU grew revenue while its margin fell.",
    "coupon_economics": "The coupon campaign over-indexes on subscribers yet trails the benchmark's LTP.",
    "cac_spike": "The named week of the campaign, or any week if none is named, has a CAC far above its neighbours.",
    "check_acquisition_allocation": "Allocated acquisition cost matches campaign-day spend.",
}

CHECK_NAMES = tuple(MESSAGES)


def _verdict(df: DataFrame, subject: F.Column | None = None, one_is_enough: bool = False) -> DataFrame:
    """One row: true only if the check yields rows and every verdict (or at least one) is true."""
    if subject is not None:
        df = df.where(subject)
    if one_is_enough:
        return df.agg((F.count(F.when(F.col("passed"), F.lit(1))) > 0).alias("passed"))
    return df.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(False))
        .otherwise(F.count(F.when(F.col("passed"), F.lit(1))) == F.count(F.lit(1)))
        .alias("passed")
    )


def check_plans(tables: Tables, s: ValidationSubjects) -> dict[str, Callable[[], DataFrame]]:
    """Each check as a builder of its one-row verdict."""
    t = tables
    v1 = econ.order_item_economics(t.fact_order_items, t.fact_orders, t.fact_refunds, t.fact_amazon_fees, t.fact_cogs)
    v2 = econ.daily_business_metrics(v1, t.fact_ad_performance)
    v3 = econ.product_daily_metrics(v1, t.fact_ad_performance)
    v4 = econ.customer_value(v1, t.dim_customers, t.fact_customer_acquisition)
    v6 = acq.acquisition_campaign_metrics(v4)
    v8 = acq.campaign_weekly_metrics(t.fact_ad_performance, t.dim_campaigns)
    th = s.thresholds

    def campaign(col_value):
        return F.col("campaign_id") == F.lit(col_value)

    spike_subject = campaign(s.spike_campaign)
    if s.spike_week:
        spike_subject = spike_subject & (F.col("week_start") == F.lit(s.spike_week).cast("date"))
    products = t.dim_products.where(F.col("category") == s.seasonal_category).select("product_id")
    return {
        "check_date_coverage": lambda: _verdict(
            checks.check_date_coverage(t.fact_orders, "order_date", s.coverage_start, s.coverage_end)
        ),
        "check_unique_orders": lambda: _verdict(checks.check_unique_orders(t.fact_orders)),
        "check_unique_items": lambda: _verdict(checks.check_unique_items(t.fact_order_items)),
        "check_item_orders": lambda: _verdict(checks.check_item_orders(t.fact_order_items, t.fact_orders)),
        "check_order_customers": lambda: _verdict(checks.check_order_customers(t.fact_orders, t.dim_customers)),
        "check_order_reconciliation": lambda: _verdict(
            checks.check_order_reconciliation(t.fact_orders, t.fact_order_items)
        ),
        "segment_ltv_lift": lambda: _verdict(checks.segment_ltv_lift(v4, s.segment_a, s.segment_b)),
        "segment_repeat_lift": lambda: _verdict(checks.segment_repeat_lift(v4, s.segment_a, s.segment_b)),
        "event_cohort_quality": lambda: _verdict(checks.event_cohort_quality(v4, s.event_prefix)),
        "refund_outliers": lambda: _verdict(
            checks.refund_outliers(v1, s.refund_since, th.get("refund_factor", 2.0)),
            F.col("product_id") == F.lit(s.refund_product),
        ),
        "high_revenue_low_margin": lambda: _verdict(
            checks.high_revenue_low_margin(v3, th.get("top", 2)), F.col("product_id") == F.lit(s.hero_product)
        ),
        "diminishing_returns": lambda: _verdict(
            checks.diminishing_returns(
                v8,
                th.get("band_low", 4000),
                th.get("band_high", 6000),
                th.get("high", 8500),
                th.get("diminishing_factor", 1.3),
            ),
            campaign(s.spend_campaign),
        ),
        "cheap_cac_poor_quality": lambda: _verdict(
            checks.cheap_cac_poor_quality(v6, s.cheap_campaign, s.premium_campaign)
        ),
        "premium_ltp": lambda: _verdict(checks.premium_ltp(v6, s.cheap_campaign, s.premium_campaign)),
        "seasonality_lift": lambda: _verdict(
            checks.seasonality_lift(v3, products, s.peak_months, s.base_months, th.get("seasonality_factor", 1.45))
        ),
        "event_margin_compression": lambda: _verdict(
            checks.event_margin_compression(v2, checks.event_dates(t.dim_events, s.deal_events), s.deal_months)
        ),
        "growth_with_margin_decline": lambda: _verdict(
            checks.growth_with_margin_decline(v3, s.base_year, s.year), F.col("product_id") == F.lit(s.hero_product)
        ),
        "coupon_economics": lambda: _verdict(
            checks.coupon_economics(v4, s.benchmark_campaign, th.get("coupon_factor", 1.5)),
            campaign(s.coupon_campaign),
        ),
        "cac_spike": lambda: _verdict(
            checks.cac_spike(v8, th.get("radius_days", 21), th.get("spike_factor", 1.7)),
            spike_subject,
            one_is_enough=not s.spike_week,
        ),
        "check_acquisition_allocation": lambda: _verdict(
            checks.check_acquisition_allocation(t.fact_customer_acquisition, t.fact_ad_performance)
        ),
    }


_RESULT = StructType(
    [
        StructField("check_name", StringType()),
        StructField("passed", BooleanType()),
        StructField("message", StringType()),
    ]
)


def validation_verdicts(tables: Tables, subjects: ValidationSubjects) -> DataFrame:
    """All verdicts as one lazy DataFrame ``(check_name, passed, message)``."""
    parts = [
        build().select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("passed"), F.lit(False)).alias("passed"),
            F.lit(MESSAGES[name]).alias("message"),
        )
        for name, build in check_plans(tables, subjects).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_data_validation(spark: SparkSession, tables: Tables, subjects: ValidationSubjects) -> DataFrame:
    """Evaluate every check; a failing plan falls back to one check at a time.

    The result is the twenty verdict rows, evaluated once.
    """
    try:
        rows = [tuple(r) for r in validation_verdicts(tables, subjects).collect()]
    except PySparkException:
        rows = []
        for name, build in check_plans(tables, subjects).items():
            try:
                verdict = build().collect()
                rows.append((name, bool(verdict and verdict[0]["passed"]), MESSAGES[name]))
            except PySparkException as error:
                reason = (str(error).strip().splitlines() or [type(error).__name__])[0]
                rows.append((name, False, f"{MESSAGES[name]} Could not be decided: {reason}"))
    return spark.createDataFrame(rows, _RESULT)


def failed_checks(result: DataFrame) -> list[str]:
    return [r["check_name"] for r in result.where(~F.col("passed")).collect()]


def main(argv: list[str] | None = None) -> int:
    from marginflow.session import local_session

    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv:
        print("usage: python -m marginflow.plans.validation <tables_dir>", file=sys.stderr)
        return 2
    spark = local_session()
    tables = Tables(spark, argv[0])
    ids = [r[0] for r in tables.dim_campaigns.select("campaign_id").orderBy("campaign_id").limit(2).collect()]
    a = ids[0] if ids else None
    b = ids[-1] if ids else None
    subjects = ValidationSubjects(
        spend_campaign=a, cheap_campaign=a, premium_campaign=b, coupon_campaign=a, benchmark_campaign=b,
        spike_campaign=a,
    )
    result = run_data_validation(spark, tables, subjects)
    for row in result.collect():
        print(f"{'PASS' if row['passed'] else 'FAIL'}  {row['check_name']}: {row['message']}")
    failed = failed_checks(result)
    if failed:
        print("failed checks: " + ", ".join(failed), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
