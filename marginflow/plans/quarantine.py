"""Quarantine of raw fact rows: NULL keys, repeated copies and orphans.

A row is tagged with the first reason that applies: ``null_key`` (its id is
NULL), ``duplicate`` (an exact copy of another row; one copy of each set
stays), ``orphan`` (its parent is unknown), else it is clean.  One aggregate
per table counts the copies of each distinct row, combined before the
shuffle; since copies are identical, any of them can be the one that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marginflow.sources.schemas import FACT_PARENTS, FACTS
from marginflow.sources.sinks import replace_output
from marginflow.sources.tables import Tables

REASONS = ("null_key", "duplicate", "orphan")


#: Copies are written out again in lists of at most this length.
_COPIES = 10_000


def tag_rows(df: DataFrame, parents: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """``df`` with a ``reason`` column: a quarantine reason, or ``clean``."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known = parents.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    tagged = counted.join(known, F.col(child_col) == F.col("_parent"), "left").withColumn(
        "_first",
        F.when(F.col(cols[0]).isNull(), "null_key").when(F.col("_parent").isNull(), "orphan").otherwise("clean"),
    )
    lists = tagged.withColumn("_list", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {_COPIES})")))
    rows = lists.withColumn("_at", F.explode(F.expr(f"sequence(_list * {_COPIES}, least(_copies, (_list + 1) * {_COPIES}) - 1)")))
    reason = F.when((F.col("_at") > 0) & (F.col("_first") != "null_key"), "duplicate").otherwise(F.col("_first"))
    return rows.select(*cols, reason.alias("reason"))


_COUNTS = StructType(
    [StructField("table_name", StringType()), StructField("reason", StringType()), StructField("row_count", LongType())]
)


def quarantine_raw_rows(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write clean and quarantined rows of every fact table; count the quarantine.

    Each table is tagged once and written partitioned by ``reason``:
    ``<out>/<table>/reason=clean`` holds the clean rows, the other partitions
    the quarantined ones.  Counts are read back from the written output.
    """
    tables = Tables(spark, tables_dir)
    out_dir = out_dir.rstrip("/")
    results = []
    for table in FACTS:
        child_col, parent_table, parent_col = FACT_PARENTS[table]
        tagged = tag_rows(tables[table], tables[parent_table], child_col, parent_col)
        tagged = tagged.withColumn("table_name", F.lit(table))
        path = f"{out_dir}/{table}"
        replace_output(
            spark, path, lambda: tagged.write.mode("overwrite").partitionBy("reason").parquet(path)
        )
        # With the schema given, a table without rows reads back as well.
        written = spark.read.schema(tagged.schema).parquet(path)
        results.append(
            written.where(F.col("reason") != "clean")
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "reason", "row_count")
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
