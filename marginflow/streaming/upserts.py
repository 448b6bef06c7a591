"""Incremental merges of newly loaded rows into current tables.

Both jobs run a Structured Streaming query over the raw table's files with
``foreachBatch``; the query's checkpoint records progress, so a restart
resumes after the last committed batch and replays an unfinished one into
the same output folder.  A file delivered again under its old name is a new
delivery when its size or time has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions.dedupe import AD_KEY, latest_by
from marginflow.sources.schemas import RAW_SCHEMAS
from marginflow.streaming.stores import BatchTable, land_deliveries


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_stream(spark: SparkSession, table: str, path: str, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's deliveries as a stream, from the folder where they are landed."""
    landed = land_deliveries(spark, table, path, landing)
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def upsert_order_lines(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge delivered order lines into the current line table by ``order_item_id``.

    Copies of a line are identical, so a line is inserted the first time it
    is seen and later deliveries add nothing.  The set of lines already seen
    lives in the streaming de-duplication state, which Spark keeps
    partitioned by ``order_item_id`` and checkpoints with the query, so each
    batch does work in proportion to its own rows and writes only new lines.
    """
    schema = RAW_SCHEMAS["fact_order_items"]
    current = BatchTable(spark, target_root, schema)
    first_seen = (
        read_stream(spark, "fact_order_items", source_path, f"{checkpoint}-landed", max_files_per_trigger)
        .where(F.col("order_item_id").isNotNull())
        .dropDuplicates(["order_item_id"])
    )
    _run(first_seen, lambda batch, batch_id: current.write(batch, batch_id), checkpoint)
    return current.read()


def merge_ad_restatements(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep, per day, campaign and product, the ad row with the latest ``loaded_at``.

    A streaming aggregation holds the latest statement of every key in its
    state and, in update mode, emits only the keys a batch changed, with
    their current row.  Each batch writes those rows to its own folder; the
    current table takes, per key, the row of the latest batch that emitted
    it, which is the latest statement.
    """
    schema = RAW_SCHEMAS["fact_ad_performance"]
    others = [f.name for f in schema.fields if f.name not in AD_KEY]
    statements = BatchTable(spark, target_root, schema)
    latest = (
        read_stream(spark, "fact_ad_performance", source_path, f"{checkpoint}-landed", max_files_per_trigger)
        .groupBy(*AD_KEY)
        .agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("_row"))
        .select(*AD_KEY, *[F.col(f"_row.{c}").alias(c) for c in others])
    )
    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: statements.write(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return latest_by(statements.read(), AD_KEY, "loaded_at")
