"""Why customers return products and cancel subscriptions.

Reason text arrives with case, padding and separator variants of the same
code ("Changed mind ", "changed_mind").  Codes are folded to lower case with
surrounding blanks removed and runs of blanks, underscores or hyphens turned
into one underscore; free-text cancellation reasons are folded the same way
but keep their words, so "  Price went up " and "PRICE WENT UP" meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.columns import money_sum, ratio


def reason_code(col: Column) -> Column:
    """A reason folded to its code: lower case, trimmed, separators as ``_``."""
    return F.trim(F.regexp_replace(F.lower(col), r"[\s_\-]+", "_"), F.lit("_"))


def reason_text(col: Column) -> Column:
    """Free text folded for grouping: lower case, trimmed, single spaces."""
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))


def refund_reason_mix(refunds: DataFrame) -> DataFrame:
    """Refunds per cash-basis month, product and folded reason code.

    ``share`` is the reason's part of the product's refunds that month; it is
    computed with a window over the already aggregated (month, product,
    reason) rows.
    """
    distinct = refunds.select("refund_id", "refund_date", "product_id", "refund_reason", "refund_amount").dropDuplicates(
        ["refund_id"]
    )
    mix = distinct.groupBy(
        F.trunc("refund_date", "month").alias("refund_month"),
        "product_id",
        reason_code(F.col("refund_reason")).alias("reason_code"),
    ).agg(F.count(F.lit(1)).alias("refunds"), money_sum("refund_amount").alias("refund_amount"))
    per_product_month = Window.partitionBy("refund_month", "product_id")
    return mix.select(
        "*", ratio(F.col("refunds"), F.sum("refunds").over(per_product_month)).alias("share")
    )


def cancellation_reasons(subscriptions: DataFrame) -> DataFrame:
    """Cancelled subscriptions per cancellation month and folded reason text."""
    cancelled = subscriptions.where(F.col("cancellation_date").isNotNull())
    counts = cancelled.groupBy(
        F.trunc("cancellation_date", "month").alias("cancellation_month"),
        reason_text(F.col("cancellation_reason")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("cancellations"))
    per_month = Window.partitionBy("cancellation_month")
    return counts.select(
        "*", ratio(F.col("cancellations"), F.sum("cancellations").over(per_month)).alias("share")
    )


REFUND_REASON_MIX_SQL = r"""
WITH r AS (SELECT * FROM fact_refunds QUALIFY row_number() OVER (PARTITION BY refund_id) = 1),
m AS (
    SELECT date_trunc('month', refund_date)::DATE AS refund_month, product_id,
        trim(regexp_replace(lower(refund_reason), '[\s_\-]+', '_', 'g'), '_') AS reason_code,
        count(*)::BIGINT AS refunds, sum(refund_amount)::DECIMAL(22,2) AS refund_amount
    FROM r GROUP BY ALL)
SELECT *, refunds::DOUBLE / sum(refunds) OVER (PARTITION BY refund_month, product_id)::DOUBLE AS share FROM m
"""

CANCELLATION_REASONS_SQL = r"""
WITH c AS (
    SELECT date_trunc('month', cancellation_date)::DATE AS cancellation_month,
        trim(regexp_replace(lower(cancellation_reason), '\s+', ' ', 'g')) AS reason,
        count(*)::BIGINT AS cancellations
    FROM fact_subscriptions WHERE cancellation_date IS NOT NULL GROUP BY ALL)
SELECT *, cancellations::DOUBLE / sum(cancellations) OVER (PARTITION BY cancellation_month)::DOUBLE AS share FROM c
"""
