"""Quarantine reasons and counts match an independent DuckDB statement."""

import tempfile

from marginflow.plans.quarantine import quarantine_raw_rows, tag_rows
from marginflow.sources.schemas import FACT_PARENTS, FACTS
from tests.compare import duckdb_rows


def _expected(tables_dir):
    parts = []
    for table in FACTS:
        col, parent, pcol = FACT_PARENTS[table]
        cols, _ = duckdb_rows(tables_dir, f"SELECT * FROM {table} LIMIT 0")
        key = cols[0]
        parts.append(f"""
        SELECT '{table}' AS table_name, reason FROM (
            SELECT CASE WHEN {key} IS NULL THEN 'null_key'
                        WHEN row_number() OVER (PARTITION BY {", ".join(cols)}) > 1 THEN 'duplicate'
                        WHEN {col} IS NULL OR {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
                        THEN 'orphan' ELSE 'clean' END AS reason
            FROM {table})""")
    union = " UNION ALL ".join(parts)
    sql = f"SELECT table_name, reason, count(*) FROM ({union}) WHERE reason <> 'clean' GROUP BY ALL"
    return sorted(duckdb_rows(tables_dir, sql)[1])


def test_quarantine_counts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="quarantine-")
    got = sorted(tuple(r) for r in quarantine_raw_rows(spark, odd_dir, out).collect())
    assert got == _expected(odd_dir)
    clean = spark.read.parquet(f"{out}/fact_orders").where("reason = 'clean'")
    assert clean.count() == clean.dropDuplicates(["order_id"]).count()


def test_copies_and_empty_tables(spark):
    parents = spark.createDataFrame([(1,)], "id long")
    rows = spark.range(25_000).selectExpr("7L as fee_id", "1L as parent")
    tagged = {r["reason"]: r["count"] for r in tag_rows(rows, parents, "parent", "id").groupBy("reason").count().collect()}
    assert tagged == {"clean": 1, "duplicate": 24_999}
    assert tag_rows(rows.limit(0), parents, "parent", "id").count() == 0
