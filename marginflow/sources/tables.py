"""Reading the raw tables.

Every table is one Parquet dataset named after the table inside a folder
(``<dir>/<table>.parquet``).  Reads are lazy and pass the declared schema, so
Spark neither infers types from file footers nor reads columns a query does
not use; filters on the result reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marginflow.sources.schemas import LOG_SCHEMAS, RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table; declared schema for the raw tables and logs, file schema otherwise."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name) or LOG_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables(Mapping):
    """Lazily opened raw tables of one folder, by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "tables_dir"):
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)


def list_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of every ``*.parquet`` dataset in a folder (file or folder datasets)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/*.parquet")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return sorted(st.getPath().getName()[: -len(".parquet")] for st in statuses)


def discover_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every ``*.parquet`` dataset of a folder as a table named after it."""
    return {name: read_table(spark, tables_dir, name) for name in list_tables(spark, tables_dir)}


def load_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Every named table (default: the twelve raw tables) as a DataFrame."""
    return {n: read_table(spark, tables_dir, n) for n in (names or RAW_SCHEMAS)}
