"""How late rows reach the warehouse.

Every delivered row (repeats included, since each is a delivery) is measured
by the days between its business date and the day it was loaded, and counted
in lag buckets per table.  The report sizes how long incremental jobs must
keep accepting late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import ratio

# Lag buckets in days after the business date: (label, lowest lag, highest lag).
LAG_BUCKETS = (
    ("same_day", None, 0),
    ("1_day", 1, 1),
    ("2_7_days", 2, 7),
    ("8_30_days", 8, 30),
    ("31_60_days", 31, 60),
    ("61_plus_days", 61, None),
)


def _bucket(lag: F.Column) -> F.Column:
    expr = None
    for label, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def late_load_report(orders: DataFrame, items: DataFrame, refunds: DataFrame, ads: DataFrame) -> DataFrame:
    """Rows per table and lag bucket, with share of the table and the largest lag.

    Order lines take their business date from their order; lines of unknown
    orders are counted under ``unknown_date``.
    """
    order_dates = orders.select("order_id", "order_date").dropDuplicates(["order_id"])
    measured = (
        orders.select(F.lit("fact_orders").alias("table_name"), F.col("order_date").alias("business_date"), "loaded_at")
        .unionByName(
            items.select("order_id", "loaded_at")
            .join(order_dates, "order_id", "left")
            .select(F.lit("fact_order_items").alias("table_name"), F.col("order_date").alias("business_date"), "loaded_at")
        )
        .unionByName(
            refunds.select(F.lit("fact_refunds").alias("table_name"), F.col("refund_date").alias("business_date"), "loaded_at")
        )
        .unionByName(
            ads.select(F.lit("fact_ad_performance").alias("table_name"), F.col("date_day").alias("business_date"), "loaded_at")
        )
    )
    lag = F.datediff(F.to_date("loaded_at"), F.col("business_date"))
    bucketed = measured.select(
        "table_name",
        F.when(F.col("business_date").isNull() | F.col("loaded_at").isNull(), F.lit("unknown_date"))
        .otherwise(_bucket(lag))
        .alias("lag_bucket"),
        lag.alias("lag_days"),
    )
    counts = bucketed.groupBy("table_name", "lag_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_days").cast("int").alias("max_lag_days")
    )
    per_table = Window.partitionBy("table_name")
    return counts.select("*", ratio(F.col("rows"), F.sum("rows").over(per_table)).alias("share"))


LATE_LOAD_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM fact_orders),
m AS (
    SELECT 'fact_orders' AS table_name, order_date AS business_date, loaded_at FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', o.order_date, i.loaded_at FROM fact_order_items i LEFT JOIN o ON o.order_id = i.order_id
    UNION ALL
    SELECT 'fact_refunds', refund_date, loaded_at FROM fact_refunds
    UNION ALL
    SELECT 'fact_ad_performance', date_day, loaded_at FROM fact_ad_performance),
b AS (
    SELECT table_name, (loaded_at::DATE - business_date)::INT AS lag_days,
        CASE WHEN business_date IS NULL OR loaded_at IS NULL THEN 'unknown_date'
             WHEN loaded_at::DATE - business_date <= 0 THEN 'same_day'
             WHEN loaded_at::DATE - business_date = 1 THEN '1_day'
             WHEN loaded_at::DATE - business_date <= 7 THEN '2_7_days'
             WHEN loaded_at::DATE - business_date <= 30 THEN '8_30_days'
             WHEN loaded_at::DATE - business_date <= 60 THEN '31_60_days'
             ELSE '61_plus_days' END AS lag_bucket
    FROM m),
c AS (SELECT table_name, lag_bucket, count(*)::BIGINT AS rows, max(lag_days)::INT AS max_lag_days FROM b GROUP BY ALL)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY table_name)::DOUBLE AS share FROM c
"""
