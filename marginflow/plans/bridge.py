"""Why a product's margin changed between two years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import ratio

#: Cost measure and the name of its effect, in the order the rates are exchanged.
STEPS = (
    ("discounts", "discount_effect"),
    ("refunds", "refund_effect"),
    ("cogs", "cogs_effect"),
    ("amazon_fees", "fee_effect"),
    ("ad_spend", "ad_spend_effect"),
)


def _margin(rates: list[Column]) -> Column:
    """Contribution after ads over net revenue, from the five rates of gross revenue."""
    discounts, refunds, cogs, fees, ads = rates
    net = F.lit(1.0) - discounts - refunds
    return ratio(net - cogs - fees - ads, net)


def margin_bridge(product_daily: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Margin of each product in two years and what each cost contributed to the change.

    Costs are taken as rates of gross revenue.  Starting from the base year,
    its rates are exchanged for the other year's one at a time; each effect is
    the margin's change at that step, so the effects add up to the whole
    change.  Products without sales in one of the years have NULL effects.
    """
    sums = [F.sum(F.when(F.year("date_day") == y, F.col(c))).alias(f"{c}_{y}") for y in (base_year, year) for c in ("gross_revenue", *(s for s, _ in STEPS))]
    totals = product_daily.where(F.year("date_day").isin(base_year, year)).groupBy("product_id").agg(*sums)
    rates = {y: [ratio(F.col(f"{cost}_{y}"), F.col(f"gross_revenue_{y}")) for cost, _ in STEPS] for y in (base_year, year)}
    margins = [_margin(rates[year][:i] + rates[base_year][i:]) for i in range(len(STEPS) + 1)]
    staged = totals.select("product_id", *(m.alias(f"m{i}") for i, m in enumerate(margins)))
    complete = F.lit(True)
    for i in range(len(margins)):
        complete = complete & F.col(f"m{i}").isNotNull()
    effects = [F.when(complete, F.col(f"m{i + 1}") - F.col(f"m{i}")).alias(name) for i, (_, name) in enumerate(STEPS)]
    return staged.select(
        "product_id",
        F.col("m0").alias("margin_base"),
        F.col(f"m{len(STEPS)}").alias("margin_year"),
        F.when(complete, F.col(f"m{len(STEPS)}") - F.col("m0")).alias("margin_change"),
        *effects,
    )
