"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_affinity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of products that share baskets, with their lift over chance.

    A basket is a known order with at least two different products.  Every
    pair that occurs is returned, however rare.

    A bulk order counts each product once, so a basket is no longer than the
    catalogue.  Equal baskets are counted before they are taken apart: the
    pairs written grow with the different baskets, not with the orders.
    """
    per_order = items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = per_order.where(F.size("products") > 1).join(orders.select("order_id"), "order_id", "left_semi")
    equal = baskets.groupBy("products").agg(F.count("*").alias("times"))
    # Each product is also paired with itself, which counts its baskets.
    first = equal.select("times", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", "times", F.explode(F.expr("slice(products, at + 1, size(products))")).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.sum("times").alias("together"))
    alone = counts.where("product_a = product_b")
    total = equal.agg(F.sum("times")).scalar()
    found = (
        counts.where("product_a < product_b")
        .join(alone.select("product_a", F.col("together").alias("orders_a")), "product_a")
        .join(alone.select("product_b", F.col("together").alias("orders_b")), "product_b")
    )
    lift = F.col("together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", F.col("together").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


PRODUCT_PAIR_LIFT_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders)),
kept AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS width FROM lines QUALIFY width > 1),
alone AS (SELECT product_id, count(*) AS n FROM kept GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM kept)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM kept a JOIN kept b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN alone x ON x.product_id = a.product_id JOIN alone y ON y.product_id = b.product_id
GROUP BY ALL
"""
