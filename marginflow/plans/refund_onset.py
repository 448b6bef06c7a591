"""Since when a product's refunds run high."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import date_lit, ratio


def _fit(refunded: Column, lines: Column) -> Column:
    """Log-likelihood of ``refunded`` out of ``lines`` at their own rate."""
    part = lambda k: F.when(k > 0, k * F.ln(k / lines)).otherwise(0.0)
    return part(refunded) + part(lines - refunded)


def date_refund_problems(
    items: DataFrame, orders: DataFrame, refunds: DataFrame, as_of: str = "2025-12-31", wait_days: int = 32, min_lines: int = 30
) -> DataFrame:
    """The order date from which on each product is returned more often than before.

    Every order date that leaves ``min_lines`` lines on both sides and a higher
    refunded share after it is compared; the one that splits the lines best
    wins, the earliest of equals.  Lines younger than ``wait_days`` are left
    out, as their refunds may still come.

    Lines are counted per product and day before anything is compared, so a
    product has one row for each day, however much it sells.
    """
    known = orders.where(F.col("order_date") <= F.date_sub(date_lit(as_of), wait_days)).select("order_id", "order_date").dropDuplicates(["order_id"])
    returned = refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(1))
    lines = items.select("order_item_id", "order_id", "product_id").dropDuplicates(["order_item_id"]).join(returned, "order_item_id", "left")
    daily = lines.join(known, "order_id").groupBy("product_id", "order_date").agg(F.count("*").alias("n"), F.count("refunded").alias("k"))

    product = Window.partitionBy("product_id")
    earlier = product.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.select(
        "product_id", "order_date", F.sum("n").over(product).alias("n"), F.sum("k").over(product).alias("k"),
        F.sum("n").over(earlier).alias("n0"), F.sum("k").over(earlier).alias("k0"),
    ).withColumns({"n1": F.col("n") - F.col("n0"), "k1": F.col("k") - F.col("k0")})
    before, since = ratio(F.col("k0"), F.col("n0")), ratio(F.col("k1"), F.col("n1"))
    score = _fit(F.col("k0"), F.col("n0")) + _fit(F.col("k1"), F.col("n1")) - _fit(F.col("k"), F.col("n"))
    days = counts.where((F.col("n0") >= min_lines) & (F.col("n1") >= min_lines) & (since > before)).select(
        "product_id", F.struct(F.col("order_date").alias("since"), before.alias("rate_before"), since.alias("rate_since"), score.alias("score")).alias("day")
    )
    best = F.max_by("day", F.struct(F.round("day.score", 9), -F.unix_date("day.since")))
    return days.groupBy("product_id").agg(best.alias("day")).select("product_id", "day.*")


REFUND_RATE_CHANGE_SQL = """
WITH lines AS (
    SELECT DISTINCT i.order_item_id, i.product_id, o.order_date, i.order_item_id IN (SELECT order_item_id FROM fact_refunds) AS refunded
    FROM fact_order_items i JOIN fact_orders o USING (order_id) WHERE o.order_date <= DATE '2025-12-31' - 32),
sides AS (
    SELECT d.product_id, d.order_date AS since, count(*) FILTER (l.order_date < d.order_date) AS n0, count(*) FILTER (l.order_date >= d.order_date) AS n1,
        count(*) FILTER (refunded AND l.order_date < d.order_date) AS k0, count(*) FILTER (refunded AND l.order_date >= d.order_date) AS k1
    FROM (SELECT DISTINCT product_id, order_date FROM lines) d JOIN lines l USING (product_id) GROUP BY ALL),
parts AS (
    SELECT product_id, since, k0 / n0 AS rate_before, k1 / n1 AS rate_since,
        unnest([k0, n0 - k0, k1, n1 - k1, k0 + k1, n0 + n1 - k0 - k1]) AS k, unnest([n0, n0, n1, n1, n0 + n1, n0 + n1]) AS n, unnest([1, 1, 1, 1, -1, -1]) AS sign
    FROM sides WHERE n0 >= 30 AND n1 >= 30 AND k1 * n0 > k0 * n1),
scores AS (
    SELECT product_id, since, rate_before, rate_since, sum(CASE WHEN k > 0 THEN sign * k * ln(k / n) ELSE 0 END) AS score FROM parts GROUP BY ALL)
SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, since) = 1
"""
