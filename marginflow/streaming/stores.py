"""Replay-safe storage for micro-batch outputs.

Structured Streaming records which input files belong to each micro-batch,
so after a stop the same batch id is replayed with the same rows.  Outputs
written from ``foreachBatch`` are made idempotent by giving every batch its
own folder, ``<root>/batch_id=<n>``, which a replay simply overwrites, and by
keeping the ids already seen in Spark's streaming state rather than in these
folders.  A table is then the union of its batch folders, read with
partition discovery.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from marginflow.sources.schemas import RAW_SCHEMAS
from marginflow.sources.sinks import MARKER, replace_output


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def _data_files(fs, path) -> list:
    """Files of a table, in the folders of its partitions as well."""
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        hidden = status.getPath().getName().startswith(("_", "."))
        if status.isDirectory() and not hidden:
            found += _data_files(fs, status.getPath())
        elif not hidden:
            found.append(status)
    return found


def land_deliveries(spark: SparkSession, table: str, path: str, landing: str) -> str:
    """Copy every new or changed file of a table into ``landing``; returns the stream's folder.

    A streaming source remembers files by name, and a replayed batch must see
    the rows it saw before, though a nightly export replaces its files.  So
    each version of a file, told by path, size and time, is landed once in a
    folder of its own, which never changes afterwards.
    """
    folder = f"{landing.rstrip('/')}/{table}"
    p, fs = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    for file in sorted(_data_files(fs, p), key=lambda f: (f.getModificationTime(), str(f.getPath()))):
        name = str(file.getPath())
        version = hashlib.sha256(f"{name} {file.getLen()} {file.getModificationTime()}".encode()).hexdigest()[:24]
        landed = f"{folder}/{version}"
        if not path_exists(spark, f"{landed}/{MARKER}"):
            # Below the table's folder, columns that it is partitioned by come from the file's path.
            base = path if fs.getFileStatus(p).isDirectory() else str(p.getParent())
            rows = spark.read.schema(RAW_SCHEMAS[table]).option("basePath", base).parquet(name)
            replace_output(spark, landed, lambda rows=rows, landed=landed: rows.write.mode("overwrite").parquet(landed))
    return folder


class BatchTable:
    """A table stored as one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._read_schema = StructType([*schema.fields, StructField("batch_id", LongType(), True)])

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch_id={batch_id}"
        rows = df.select(*[f.name for f in self.schema.fields])
        replace_output(self.spark, path, lambda: rows.write.mode("overwrite").parquet(path))

    def _all(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self._read_schema)
        return self.spark.read.schema(self._read_schema).parquet(self.root)

    def read(self) -> DataFrame:
        return self._all().drop("batch_id")
