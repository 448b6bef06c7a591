"""Replacing outputs safely.

Jobs replace their earlier output on a rerun.  A folder is replaced only when
it is missing or carries the marker file this library leaves in every output
it writes, so a path that holds anything else is never deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_MARGINFLOW_OUTPUT"


class ForeignOutputError(RuntimeError):
    """The output path holds data this library did not write."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _pending(path: str) -> str:
    """The note, beside an output, that this library is writing it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name.replace('=', '-')}.pending"


def replace_output(spark: SparkSession, path: str, write: Callable[[], None]) -> None:
    """Run ``write`` (an overwrite of ``path``) only if ``path`` is ours or absent.

    Ownership is noted beside the folder before anything is written, so a
    rerun after a stop recognises the half-written output as its own.  The
    finished output carries the marker itself and the note goes.
    """
    p, fs, jvm = _fs(spark, path)
    marker, pending = jvm.org.apache.hadoop.fs.Path(p, MARKER), jvm.org.apache.hadoop.fs.Path(_pending(path))
    if fs.exists(p) and not fs.exists(pending):
        if not fs.getFileStatus(p).isDirectory():
            raise ForeignOutputError(f"refusing to replace the file {path}")
        if not fs.exists(marker) and len(fs.listStatus(p)) > 0:
            raise ForeignOutputError(f"refusing to replace {path}: it was not written by marginflow")
    fs.create(pending, True).close()
    write()
    fs.create(marker, True).close()
    fs.delete(pending, False)


def write_text_file(document: DataFrame, path: str) -> None:
    """Write a one-row text DataFrame as a single file at ``path``.

    Spark writes its part file into a folder beside it, whose content is then
    streamed into the file.  Only a missing file or an earlier one of ours,
    known by its folder of parts, is replaced.
    """
    spark = document.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    parts = f"{parent}/_{name}.parts"
    p, fs, jvm = _fs(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(parts)
    if fs.exists(p) and not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, MARKER)) and not fs.exists(jvm.org.apache.hadoop.fs.Path(_pending(parts))):
        raise ForeignOutputError(f"refusing to replace {path}: it was not written by marginflow")
    replace_output(spark, parts, lambda: document.coalesce(1).write.mode("overwrite").text(parts))
    written = jvm.org.apache.hadoop.fs.Path(f"{parent}/_{name}.new")
    out = fs.create(written, True)
    for status in fs.listStatus(folder):
        if status.getPath().getName().startswith("part-"):
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(fs.open(status.getPath()), out, 65536, False)
    out.close()
    # Readers never see half a document: the finished file takes the old one's place at once.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(written, p, options)
