"""Streaming aggregates over late, repeated deliveries.

``stream_daily_sales`` joins two feeds (lines and order headers) where either
side may arrive first and rows repeat, using streaming de-duplication and a
stream-stream join whose state holds the rows still waiting for their other
half.  Every line is completed exactly once, so the daily sums over the
completed lines equal the batch computation over the whole tables.

``stream_refund_ledger`` uses Spark's own streaming state: a de-duplication
on ``refund_id`` and a running aggregate per month and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from marginflow.functions.columns import MONEY, MONEY_SUM, money_sum
from marginflow.sources.sinks import replace_output
from marginflow.streaming.stores import BatchTable, path_exists
from marginflow.streaming.upserts import _run, read_stream

_PAIR_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_item_id", LongType()),
        StructField("quantity", LongType()),
        StructField("gross_revenue", MONEY),
        StructField("discounts", DecimalType(13, 2)),
        StructField("net_revenue_before_refunds", MONEY),
        StructField("order_date", DateType()),
    ]
)
_LEDGER_SCHEMA = StructType(
    [
        StructField("refund_month", DateType()),
        StructField("product_id", StringType()),
        StructField("refunds", LongType()),
        StructField("refund_amount", MONEY_SUM),
    ]
)


def stream_daily_sales(
    spark: SparkSession,
    lines_path: str,
    orders_path: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily lines, orders, units, gross, discounts and pre-refund net, kept current.

    Each feed is de-duplicated on its id in streaming state, and the two are
    joined with a stream-stream inner join on ``order_id``: Spark keeps the
    unmatched rows of both sides in its state store, so a line that arrives
    before its order waits for it, and each line is emitted exactly once,
    with its order date, in the batch where the later half arrives.  Each
    batch writes its completed lines to its own folder; the daily figures
    are then summed over all completed lines.
    """
    pairs_t = BatchTable(spark, f"{state_root}/completed_lines", _PAIR_SCHEMA)
    lines = (
        read_stream(spark, "fact_order_items", lines_path, f"{checkpoint}-landed", max_files_per_trigger)
        .where(F.col("order_item_id").isNotNull())
        .dropDuplicates(["order_item_id"])
        .select(
            "order_item_id",
            "order_id",
            F.col("quantity").cast("bigint").alias("quantity"),
            "gross_revenue",
            (F.col("discount_amount") + F.coalesce(F.col("coupon_amount"), F.lit(0).cast(MONEY))).alias(
                "discounts"
            ),
            "net_revenue_before_refunds",
        )
    )
    orders = (
        read_stream(spark, "fact_orders", orders_path, f"{checkpoint}-landed", max_files_per_trigger)
        .where(F.col("order_id").isNotNull())
        .dropDuplicates(["order_id"])
        .select("order_id", "order_date")
    )
    completed = lines.join(orders, "order_id", "inner")
    _run(completed, lambda batch, batch_id: pairs_t.write(batch, batch_id), checkpoint)
    per_order = pairs_t.read().groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("discounts").alias("discounts"),
        F.sum("net_revenue_before_refunds").alias("net_revenue_before_refunds"),
    )
    return per_order.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("discounts").alias("discounts"),
        money_sum("net_revenue_before_refunds").alias("net_revenue_before_refunds"),
    )


def stream_refund_ledger(
    spark: SparkSession,
    refunds_path: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly cash-basis refunds per product from the refund feed.

    Streaming de-duplication keeps each ``refund_id`` once in the state store
    (checkpointed with the query), and the aggregate per month and product is
    small, so each micro-batch rewrites the complete result.
    """
    refunds = read_stream(spark, "fact_refunds", refunds_path, f"{checkpoint}-landed", max_files_per_trigger)
    ledger = (
        refunds.where(F.col("refund_id").isNotNull())
        .dropDuplicates(["refund_id"])
        .groupBy(F.trunc("refund_date", "month").alias("refund_month"), "product_id")
        .agg(F.count(F.lit(1)).alias("refunds"), money_sum("refund_amount").alias("refund_amount"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_output(spark, result_path, lambda: batch.write.mode("overwrite").parquet(result_path))

    query = (
        ledger.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not path_exists(spark, result_path):
        return ledger.sparkSession.createDataFrame([], _LEDGER_SCHEMA)
    return spark.read.parquet(result_path).select(
        "refund_month", "product_id", F.col("refunds").cast("bigint"), "refund_amount"
    )

