"""Typed ingestion, publishing and the dashboard snapshot."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marginflow.plans.dashboard import export_dashboard_snapshot
from marginflow.plans.publish import METRIC_VIEWS, publish_metric_layer
from marginflow.sources.ingest import IngestError, ingest_raw_tables, read_typed_csv
from marginflow.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marginflow.sources.tables import read_table


def test_ingest_round_trip_keeps_rows_and_schema(spark, sf_small):
    out = tempfile.mkdtemp(prefix="ingest-")
    summary = {r["table_name"]: r["row_count"] for r in ingest_raw_tables(spark, sf_small, out).collect()}
    assert set(summary) == set(RAW_TABLES)
    for table in RAW_TABLES:
        written = spark.read.parquet(f"{out}/{table}.parquet")
        source = read_table(spark, sf_small, table)
        assert written.schema.simpleString() == RAW_SCHEMAS[table].simpleString()
        assert summary[table] == source.count()
        assert written.exceptAll(source).count() == 0 and source.exceptAll(written).count() == 0
    # A rerun replaces the output with the same tables.
    again = {r["table_name"]: r["row_count"] for r in ingest_raw_tables(spark, sf_small, out).collect()}
    assert again == summary


def test_ingest_rejects_a_mistyped_table_by_name(spark, sf_small):
    src = tempfile.mkdtemp(prefix="bad-src-")
    for table in RAW_TABLES:
        df = read_table(spark, sf_small, table)
        if table == "fact_cogs":
            df = df.withColumn("quantity", F.col("quantity").cast("string"))
        df.write.parquet(f"{src}/{table}.parquet")
    with pytest.raises(IngestError, match="fact_cogs"):
        ingest_raw_tables(spark, src, tempfile.mkdtemp(prefix="bad-out-"))


def test_typed_csv_reads_empty_as_null_and_fails_on_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as fh:
        fh.write('E1,2024-01-01,2024-01-02,holiday,"New, Year",\n')
    row = read_typed_csv(spark, good, "dim_events").collect()[0]
    assert row["event_name"] == "New, Year" and row["description"] is None
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("E1,not-a-date,2024-01-02,holiday,x,y\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, "dim_events").collect()


def test_empty_table_keeps_its_schema(spark):
    out = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], RAW_SCHEMAS["fact_refunds"]).write.parquet(f"{out}/fact_refunds.parquet")
    assert spark.read.parquet(f"{out}/fact_refunds.parquet").schema == RAW_SCHEMAS["fact_refunds"]


def test_publish_is_repeatable(spark, sf_small):
    first = {r["view_name"]: r["row_count"] for r in publish_metric_layer(spark, sf_small).collect()}
    second = {r["view_name"]: r["row_count"] for r in publish_metric_layer(spark, sf_small).collect()}
    assert first == second and set(first) == set(METRIC_VIEWS)
    assert spark.sql("SELECT count(*) FROM raw_fact_orders").collect()[0][0] > 0
    assert spark.sql("SELECT count(*) FROM daily_business_metrics").collect()[0][0] == first["daily_business_metrics"]


def test_snapshot_is_one_json_document_with_explicit_nulls(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "dashboard.json")
    campaign = spark.read.parquet(f"{sf_small}/dim_campaigns.parquet").agg(F.min("campaign_id")).collect()[0][0]
    doc = export_dashboard_snapshot(spark, sf_small, out, campaign).collect()
    assert len(doc) == 1
    assert os.path.isfile(out)
    parsed = json.loads(open(out).read())
    assert set(parsed) == {"meta", "snapshot", "monthly", "products", "customerSegments", "channels",
                           "campaigns", "spendCurve", "cohorts", "events"}
    months = [m["month"] for m in parsed["monthly"]]
    assert months == sorted(months) and len(months[0]) == 10
    assert [p["rank"] for p in parsed["products"]] == list(range(1, len(parsed["products"]) + 1))
    assert all("yoy_revenue_growth" in p for p in parsed["products"])
    assert isinstance(parsed["snapshot"]["gross_revenue"], float)


def test_month_partitioned_write_prunes_folders(spark, sf_small):
    from marginflow.sources.ingest import write_parquet

    out = os.path.join(tempfile.mkdtemp(prefix="monthly-"), "fact_orders.parquet")
    orders = read_table(spark, sf_small, "fact_orders")
    write_parquet(orders, out, month_of="order_date")
    back = spark.read.parquet(out)
    assert back.count() == orders.count()
    one_month = back.where(F.col("month") == "2024-03-01")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert one_month.count() == orders.where(F.trunc("order_date", "month") == "2024-03-01").count()


def test_outputs_never_replace_a_folder_they_did_not_write(spark, sf_small):
    from marginflow.sources.ingest import write_parquet
    from marginflow.sources.sinks import ForeignOutputError

    folder = tempfile.mkdtemp(prefix="foreign-")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("someone else's file\n")
    orders = read_table(spark, sf_small, "fact_orders")
    with pytest.raises(ForeignOutputError):
        write_parquet(orders, folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))
    # Our own output is replaced on a rerun.
    ours = os.path.join(tempfile.mkdtemp(prefix="ours-"), "fact_orders.parquet")
    write_parquet(orders, ours)
    write_parquet(orders, ours)
    assert spark.read.parquet(ours).count() == orders.count()


def test_a_rerun_replaces_what_a_stopped_write_left(spark, sf_small):
    from marginflow.sources.sinks import replace_output

    out = os.path.join(tempfile.mkdtemp(prefix="stopped-"), "fact_orders.parquet")
    orders = read_table(spark, sf_small, "fact_orders")

    def stopped():
        orders.limit(5).write.mode("overwrite").parquet(out)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replace_output(spark, out, stopped)
    replace_output(spark, out, lambda: orders.write.mode("overwrite").parquet(out))
    assert spark.read.parquet(out).count() == orders.count()


def test_ingest_compares_the_schema_of_every_file(spark, sf_small):
    from marginflow.sources.ingest import read_typed_parquet

    path = os.path.join(tempfile.mkdtemp(prefix="two-files-"), "dim_customers.parquet")
    customers = read_table(spark, sf_small, "dim_customers")
    customers.coalesce(1).write.parquet(path)
    customers.limit(3).drop("customer_type", "acquisition_event").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(IngestError, match="dim_customers.*missing column"):
        read_typed_parquet(spark, path, "dim_customers")


def test_csv_money_with_too_many_decimals_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="money-"), "fact_amazon_fees.csv")
    for amount, fits in (("12.34", True), ("12.349", False)):
        with open(path, "w") as fh:
            fh.write(f"1,2,3,P0001,2024-01-01,referral_fee,{amount}\n")
        rows = read_typed_csv(spark, path, "fact_amazon_fees")
        if fits:
            assert str(rows.collect()[0]["fee_amount"]) == amount
        else:
            with pytest.raises(Exception, match="12.349"):
                rows.collect()
