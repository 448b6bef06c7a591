"""Declared schemas of the twelve raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(12, 2)
_S, _D, _I, _L, _B, _T = (
    StringType(),
    DateType(),
    IntegerType(),
    LongType(),
    BooleanType(),
    TimestampNTZType(),
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "dim_products": _schema(
        ("product_id", _S), ("sku", _S), ("asin", _S), ("product_name", _S), ("category", _S),
        ("launch_date", _D), ("unit_cost", _MONEY), ("list_price", _MONEY),
    ),
    "dim_events": _schema(
        ("event_id", _S), ("start_date", _D), ("end_date", _D), ("event_type", _S),
        ("event_name", _S), ("description", _S),
    ),
    "dim_campaigns": _schema(
        ("campaign_id", _S), ("campaign_name", _S), ("channel", _S), ("campaign_type", _S),
        ("target_product_id", _S), ("start_date", _D), ("end_date", _D), ("objective", _S),
        ("planned_cac", _MONEY), ("audience_quality", _S),
    ),
    "dim_customers": _schema(
        ("customer_id", _L), ("first_order_date", _D), ("acquisition_channel", _S),
        ("acquisition_campaign_id", _S), ("first_product_id", _S), ("customer_type", _S),
        ("subscription_status", _S), ("acquisition_event", _S),
    ),
    "fact_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_date", _D), ("order_status", _S),
        ("gross_revenue", _MONEY), ("discounts", _MONEY), ("coupons", _MONEY),
        ("net_revenue_before_refunds", _MONEY), ("units", _I), ("new_vs_returning", _S),
        ("is_subscription_order", _B), ("sales_channel", _S), ("event_name", _S),
        ("loaded_at", _T),
    ),
    "fact_order_items": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _S), ("quantity", _I),
        ("unit_price", _MONEY), ("gross_revenue", _MONEY), ("discount_amount", _MONEY),
        ("coupon_amount", _MONEY), ("net_revenue_before_refunds", _MONEY), ("loaded_at", _T),
    ),
    "fact_refunds": _schema(
        ("refund_id", _L), ("order_item_id", _L), ("order_id", _L), ("customer_id", _L),
        ("product_id", _S), ("refund_date", _D), ("refund_amount", _MONEY),
        ("refund_reason", _S), ("loaded_at", _T),
    ),
    "fact_amazon_fees": _schema(
        ("fee_id", _L), ("order_item_id", _L), ("order_id", _L), ("product_id", _S),
        ("fee_date", _D), ("fee_type", _S), ("fee_amount", _MONEY),
    ),
    "fact_cogs": _schema(
        ("cogs_id", _L), ("order_item_id", _L), ("order_id", _L), ("product_id", _S),
        ("cogs_date", _D), ("quantity", _I), ("unit_cost", _MONEY), ("cogs_amount", _MONEY),
    ),
    "fact_subscriptions": _schema(
        ("subscription_id", _L), ("customer_id", _L), ("product_id", _S), ("start_date", _D),
        ("cancellation_date", _D), ("status_at_end", _S), ("initial_coupon_code", _S),
        ("billing_frequency_days", _I), ("cancellation_reason", _S),
    ),
    "fact_ad_performance": _schema(
        ("date_day", _D), ("campaign_id", _S), ("product_id", _S), ("ad_spend", _MONEY),
        ("impressions", _I), ("clicks", _I), ("attributed_orders", _I),
        ("attributed_sales", _MONEY), ("new_customers", _I), ("loaded_at", _T),
    ),
    "fact_customer_acquisition": _schema(
        ("customer_id", _L), ("acquisition_date", _D), ("campaign_id", _S), ("channel", _S),
        ("acquisition_cost", _MONEY), ("is_paid", _B),
    ),
}

#: Logs with their time of day, which come beside the raw tables.
LOG_SCHEMAS: dict[str, StructType] = {
    "fact_touchpoints": _schema(
        ("touch_id", _L), ("touched_at", _T), ("touch_type", _S), ("customer_id", _L),
        ("campaign_id", _S), ("order_id", _L),
    ),
    "fact_subscription_charges": _schema(
        ("charge_id", _L), ("subscription_id", _L), ("order_id", _L), ("charged_at", _T),
        ("amount", _MONEY), ("charge_status", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

DIMENSIONS = ("dim_products", "dim_events", "dim_campaigns", "dim_customers")
FACTS = tuple(t for t in RAW_TABLES if t.startswith("fact_"))

# The parent each fact table refers to: (child column, parent table, parent column).
FACT_PARENTS: dict[str, tuple[str, str, str]] = {
    "fact_orders": ("customer_id", "dim_customers", "customer_id"),
    "fact_order_items": ("order_id", "fact_orders", "order_id"),
    "fact_refunds": ("order_item_id", "fact_order_items", "order_item_id"),
    "fact_amazon_fees": ("order_item_id", "fact_order_items", "order_item_id"),
    "fact_cogs": ("order_item_id", "fact_order_items", "order_item_id"),
    "fact_subscriptions": ("customer_id", "dim_customers", "customer_id"),
    "fact_ad_performance": ("campaign_id", "dim_campaigns", "campaign_id"),
    "fact_customer_acquisition": ("customer_id", "dim_customers", "customer_id"),
}
