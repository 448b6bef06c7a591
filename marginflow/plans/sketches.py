"""Approximate dashboard aggregates for very large order tables.

Distinct customers per day use a HyperLogLog sketch per day: each task keeps
a fixed-size sketch instead of the set of customer ids, and daily sketches
can be merged into weekly or monthly counts without re-reading orders.  At
small cardinalities the sketch keeps exact hash lists, so small days are
counted exactly.  Order-value quantiles use Spark's mergeable quantile
summary, whose returned values are always observed order values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, so the daily counts stay well inside 5%.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def daily_customer_sketches(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of ordering customers per day.

    The sketch ignores NULL customers, so a day whose orders all lack one
    still gets a (empty) sketch.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("customers_sketch"))
    )


def approx_daily_customers(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct ordering customers per order date, in one aggregate."""
    return daily_customer_sketches(orders, lg_k).select(
        "order_date", F.hll_sketch_estimate("customers_sketch").cast("bigint").alias("customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of order value per month."""
    distinct_orders = orders.select("order_id", "order_date", "net_revenue_before_refunds").dropDuplicates(
        ["order_id"]
    )
    value = F.col("net_revenue_before_refunds").cast("double")
    monthly = distinct_orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return monthly.select(
        "month",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
