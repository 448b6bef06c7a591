"""Other groupings of the documented metrics add up to the default ones."""

from pyspark.sql import functions as F

from marginflow import jobs
from marginflow.operators import subscriptions as subs
from marginflow.plans import metrics
from marginflow.sources.tables import Tables, discover_tables, list_tables


def _sum(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_table_discovery_finds_every_dataset(spark, sf_small):
    names = list_tables(spark, sf_small)
    assert {"fact_orders", "dim_products", "conversations"} <= set(names)
    assert discover_tables(spark, sf_small)["fact_orders"].count() > 0


def test_subscription_rate_by_channel_counts_every_customer(spark, sf_mid):
    t = Tables(spark, sf_mid)
    by_cohort = subs.subscription_rate(t.dim_customers, t.fact_subscriptions)
    by_channel = subs.subscription_rate(t.dim_customers, t.fact_subscriptions, by=("acquisition_channel",))
    assert _sum(by_cohort, "customers") == _sum(by_channel, "customers") == t.dim_customers.count()
    assert _sum(by_cohort, "subscribers") == _sum(by_channel, "subscribers")


def test_subscription_revenue_by_product_adds_up(spark, sf_mid):
    v1 = jobs.v1_of(Tables(spark, sf_mid))
    assert _sum(subs.subscription_revenue(v1), "net_revenue") == _sum(
        subs.subscription_revenue(v1, by=("product_id",)), "net_revenue"
    )


def test_commerce_metrics_by_product_counts_orders_per_product(spark, sf_mid):
    v1 = jobs.v1_of(Tables(spark, sf_mid))
    got = metrics.commerce_metrics(v1, by=("product_id",))
    expected = v1.groupBy("product_id").agg(F.countDistinct("order_id").alias("n"))
    joined = got.join(expected, "product_id")
    assert joined.where(F.col("orders") != F.col("n")).count() == 0
    assert _sum(got, "net_revenue") == _sum(v1, "net_revenue")


def test_other_grains_match_duckdb(spark, sf_mid):
    from tests.compare import assert_same_rows

    t = Tables(spark, sf_mid)
    fees_sql = """
    SELECT date_trunc('week', fee_date)::DATE AS period_start, product_id, fee_type,
        count(*)::BIGINT AS fee_rows, sum(fee_amount)::DECIMAL(22,2) AS fee_amount
    FROM (SELECT DISTINCT fee_id, fee_date, product_id, fee_type, fee_amount FROM fact_amazon_fees) GROUP BY ALL"""
    assert_same_rows(metrics.fees_by_type(t.fact_amazon_fees, grain="week"), sf_mid, fees_sql)
    refunds_sql = """
    WITH r AS (SELECT DISTINCT refund_id, refund_date, refund_amount FROM fact_refunds)
    SELECT 'cash' AS basis, date_trunc('year', refund_date)::DATE AS period_start, count(*)::BIGINT AS refunds,
        sum(refund_amount)::DECIMAL(22,2) AS refund_amount FROM r GROUP BY ALL"""
    got = metrics.refunds_by_basis(t.fact_refunds, t.fact_orders, grain="year").where("basis = 'cash'")
    assert_same_rows(got, sf_mid, refunds_sql)
