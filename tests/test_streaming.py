"""Streaming merges and aggregates equal the batch result, whatever the batch
sizes, and a replayed batch after a crash adds nothing twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marginflow.sources.schemas import RAW_SCHEMAS
from marginflow.sources.ingest import write_parquet
from marginflow.streaming import sales, upserts
from tests.compare import assert_same_rows


def _forget_last_commit(checkpoint):
    """Simulate a crash after a batch wrote its output but before it committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="feeds-")
    out = {}
    for table in ("fact_order_items", "fact_orders", "fact_refunds", "fact_ad_performance"):
        df = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{odd_dir}/{table}.parquet")
        from pyspark.sql import Window

        ranked = df.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at")))
        folder = os.path.join(work, table)
        for p in range(1, 5):
            ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}_{p}")
            part_file = [f for f in os.listdir(f"{folder}_{p}") if f.endswith(".parquet")][0]
            os.makedirs(folder, exist_ok=True)
            os.rename(os.path.join(f"{folder}_{p}", part_file), os.path.join(folder, f"delivery-{p}.parquet"))
        out[table] = folder
    return out


def test_upsert_order_lines_one_row_per_line(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="upsert-")
    got = upserts.upsert_order_lines(
        spark, feeds["fact_order_items"], f"{work}/current", f"{work}/cp", max_files_per_trigger=1
    )
    sql = "SELECT DISTINCT * FROM fact_order_items"
    assert_same_rows(got, odd_dir, sql)


def test_upsert_order_lines_replay_after_crash(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="upsert-replay-")
    args = (spark, feeds["fact_order_items"], f"{work}/current", f"{work}/cp")
    upserts.upsert_order_lines(*args, max_files_per_trigger=1)
    _forget_last_commit(f"{work}/cp")
    got = upserts.upsert_order_lines(*args, max_files_per_trigger=1)
    assert_same_rows(got, odd_dir, "SELECT DISTINCT * FROM fact_order_items")


def test_merge_ad_restatements_keeps_latest(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="ads-")
    got = upserts.merge_ad_restatements(
        spark, feeds["fact_ad_performance"], f"{work}/current", f"{work}/cp", max_files_per_trigger=1
    )
    sql = """SELECT DISTINCT * FROM fact_ad_performance QUALIFY loaded_at = max(loaded_at)
             OVER (PARTITION BY date_day, campaign_id, product_id)"""
    assert_same_rows(got, odd_dir, sql)


DAILY_SALES_SQL = """
WITH l AS (SELECT * FROM fact_order_items QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1),
o AS (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
SELECT o.order_date, count(*)::BIGINT AS lines, count(DISTINCT o.order_id)::BIGINT AS orders,
    sum(l.quantity)::BIGINT AS units, sum(l.gross_revenue)::DECIMAL(22,2) AS gross_revenue,
    sum(l.discount_amount + coalesce(l.coupon_amount, 0))::DECIMAL(22,2) AS discounts,
    sum(l.net_revenue_before_refunds)::DECIMAL(22,2) AS net_revenue_before_refunds
FROM l JOIN o ON o.order_id = l.order_id GROUP BY o.order_date
"""


@pytest.mark.parametrize("batch_files", [1, 3])
def test_stream_daily_sales_equals_batch(spark, odd_dir, feeds, batch_files):
    work = tempfile.mkdtemp(prefix="daily-")
    got = sales.stream_daily_sales(
        spark, feeds["fact_order_items"], feeds["fact_orders"], f"{work}/state", f"{work}/cp", batch_files
    )
    assert_same_rows(got, odd_dir, DAILY_SALES_SQL)


def test_stream_daily_sales_replay_after_crash(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="daily-replay-")
    args = (spark, feeds["fact_order_items"], feeds["fact_orders"], f"{work}/state", f"{work}/cp", 1)
    sales.stream_daily_sales(*args)
    _forget_last_commit(f"{work}/cp")
    got = sales.stream_daily_sales(*args)
    assert_same_rows(got, odd_dir, DAILY_SALES_SQL)


REFUND_LEDGER_SQL = """
SELECT date_trunc('month', refund_date)::DATE AS refund_month, product_id, count(*)::BIGINT AS refunds,
    sum(refund_amount)::DECIMAL(22,2) AS refund_amount
FROM (SELECT * FROM fact_refunds QUALIFY row_number() OVER (PARTITION BY refund_id) = 1) GROUP BY ALL
"""


def test_stream_refund_ledger_equals_batch(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="refunds-")
    got = sales.stream_refund_ledger(spark, feeds["fact_refunds"], f"{work}/ledger", f"{work}/cp", 1)
    assert_same_rows(got, odd_dir, REFUND_LEDGER_SQL)
    # A restart with nothing new keeps the same result.
    again = sales.stream_refund_ledger(spark, feeds["fact_refunds"], f"{work}/ledger", f"{work}/cp", 1)
    assert_same_rows(again, odd_dir, REFUND_LEDGER_SQL)


def test_merge_ad_restatements_replay_after_crash(spark, odd_dir, feeds):
    work = tempfile.mkdtemp(prefix="ads-replay-")
    args = (spark, feeds["fact_ad_performance"], f"{work}/current", f"{work}/cp")
    upserts.merge_ad_restatements(*args, max_files_per_trigger=1)
    _forget_last_commit(f"{work}/cp")
    got = upserts.merge_ad_restatements(*args, max_files_per_trigger=1)
    sql = """SELECT DISTINCT * FROM fact_ad_performance QUALIFY loaded_at = max(loaded_at)
             OVER (PARTITION BY date_day, campaign_id, product_id)"""
    assert_same_rows(got, odd_dir, sql)


def test_a_file_delivered_again_under_its_name_is_read(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="again-")
    refunds = spark.read.schema(RAW_SCHEMAS["fact_refunds"]).parquet(f"{odd_dir}/fact_refunds.parquet")
    args = (spark, f"{work}/fact_refunds.parquet", f"{work}/ledger", f"{work}/cp")

    def deliver(rows, name):
        rows.coalesce(1).write.parquet(f"{work}/{name}")
        part = [f for f in os.listdir(f"{work}/{name}") if f.endswith(".parquet")][0]
        os.replace(f"{work}/{name}/{part}", f"{work}/fact_refunds.parquet")

    deliver(refunds.limit(20), "first")
    sales.stream_refund_ledger(*args).collect()
    deliver(refunds, "second")
    assert_same_rows(sales.stream_refund_ledger(*args), odd_dir, REFUND_LEDGER_SQL)


def test_tables_partitioned_by_month_are_read_whole(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="monthly-")
    given = spark.read.schema(RAW_SCHEMAS["fact_refunds"]).parquet(f"{odd_dir}/fact_refunds.parquet")
    write_parquet(given, f"{work}/refunds", month_of="refund_date")
    got = sales.stream_refund_ledger(spark, f"{work}/refunds", f"{work}/ledger", f"{work}/cp")
    expected = (
        "SELECT date_trunc('month', refund_date)::DATE AS refund_month, product_id, count(*) AS refunds, sum(refund_amount)::DECIMAL(22,2) AS refund_amount "
        "FROM (SELECT DISTINCT * FROM fact_refunds WHERE refund_id IS NOT NULL) GROUP BY ALL"
    )
    assert_same_rows(got, odd_dir, expected)


def test_columns_that_partition_a_table_are_restored(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="by-quantity-")
    given = spark.read.schema(RAW_SCHEMAS["fact_order_items"]).parquet(f"{odd_dir}/fact_order_items.parquet")
    given.write.partitionBy("quantity").parquet(f"{work}/lines")
    got = upserts.upsert_order_lines(spark, f"{work}/lines", f"{work}/current", f"{work}/cp")
    assert_same_rows(got, odd_dir, "SELECT DISTINCT * FROM fact_order_items")
