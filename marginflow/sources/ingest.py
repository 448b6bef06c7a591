"""Typed ingestion of the raw tables.

Each table is read against its declared schema and written whole as ZSTD
Parquet, replacing earlier output.  A file whose columns or types differ from
the declaration, or a value that cannot be read as its type, stops the job
with an error that names the table: nothing is silently dropped or cast.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from marginflow.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marginflow.sources.sinks import replace_output
from marginflow.sources.tables import table_path


class IngestError(ValueError):
    """A raw table does not match its declared schema or holds unreadable values."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"{table}: {reason}")
        self.table = table


def _type_mismatches(table: str, found: StructType) -> list[str]:
    declared = RAW_SCHEMAS[table]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want == got:
        return []
    problems = []
    got_map = dict(got)
    for name, dtype in want:
        if name not in got_map:
            problems.append(f"missing column {name}")
        elif got_map[name] != dtype:
            problems.append(f"column {name} is {got_map[name]}, declared {dtype}")
    extra = [n for n, _ in got if n not in dict(want)]
    problems += [f"undeclared column {n}" for n in extra]
    if not problems:
        problems.append("columns are out of declared order")
    return problems


def read_typed_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A Parquet table, each of whose files must have the declared schema.

    Reading takes one file's schema for the whole table, and a column that
    another file lacks would turn into NULL; so every footer is compared,
    several at a time.
    """
    try:
        df = spark.read.parquet(path)
        files = df.inputFiles()
        with ThreadPoolExecutor(16) as pool:
            schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files)) or [df.schema]
    except Exception as exc:
        raise IngestError(table, f"cannot read {path}: {exc}") from exc
    for file, schema in zip(files or [path], schemas, strict=True):
        if problems := _type_mismatches(table, schema):
            raise IngestError(table, f"{file}: " + "; ".join(problems))
    return df


def read_typed_csv(spark: SparkSession, path: str, table: str, header: bool = False) -> DataFrame:
    """Headerless (by default) CSV read into the declared schema; empty fields are NULL.

    ``FAILFAST`` makes a malformed value fail the read instead of becoming NULL.
    Money is read with more decimals than it may have, and a value that does
    not fit its declared type fails the read instead of being rounded.
    """
    declared = RAW_SCHEMAS[table]
    money = {f.name: f.dataType for f in declared.fields if isinstance(f.dataType, DecimalType)}
    wide = StructType([StructField(f.name, DecimalType(38, 12) if f.name in money else f.dataType) for f in declared.fields])
    read = (
        spark.read.schema(wide)
        .option("header", str(header).lower())
        .option("nullValue", "")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false" if header else "true")
        .csv(path)
    )

    def exact(name: str) -> Column:
        if name not in money:
            return F.col(name)
        fitted = F.col(name).try_cast(money[name])
        wrong = F.col(name).isNotNull() & (fitted.isNull() | (fitted != F.col(name)))
        message = F.concat(F.lit(f"{table}.{name} does not fit {money[name].simpleString()}: "), F.col(name).cast("string"))
        return F.when(wrong, F.raise_error(message).cast(money[name])).otherwise(fitted).alias(name)

    return read.select(*(exact(f.name) for f in declared.fields))


def write_parquet(df: DataFrame, path: str, month_of: str | None = None) -> None:
    """Replace ``path`` with the table as ZSTD Parquet; an empty table keeps its schema.

    Only a missing path or an earlier output of this library is replaced.

    With ``month_of`` (a date column) the table is written partitioned by the
    first day of that month, so filters on the month prune whole folders.
    """
    writer = df
    if month_of is not None:
        writer = df.withColumn("month", F.trunc(F.col(month_of), "month"))
    out = writer.write.mode("overwrite").option("compression", "zstd")
    if month_of is not None:
        out = out.partitionBy("month")
    replace_output(df.sparkSession, path, lambda: out.parquet(path))


_SUMMARY = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def ingest_raw_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    source_format: str = "parquet",
    tables: Iterable[str] = RAW_TABLES,
) -> DataFrame:
    """Read, check and write each raw table; one ``(table_name, row_count)`` row per table.

    Row counts are taken from the written tables (Parquet footers), so they
    state what the output holds.  Writing replaces earlier output, which makes
    a rerun after a stop produce the same tables.
    """
    counts = []
    for table in tables:
        if source_format == "parquet":
            df = read_typed_parquet(spark, table_path(source_dir, table), table)
        elif source_format == "csv":
            df = read_typed_csv(spark, f"{source_dir.rstrip('/')}/{table}.csv", table)
        else:
            raise ValueError(f"unknown source format {source_format!r}")
        out = table_path(target_dir, table)
        try:
            write_parquet(df, out)
        except Exception as exc:
            raise IngestError(table, f"unreadable value: {exc}") from exc
        counts.append((table, spark.read.parquet(out).count()))
    return spark.createDataFrame(counts, _SUMMARY)
