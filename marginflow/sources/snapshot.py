"""The dashboard snapshot: one JSON document holding the report marts.

Every mart is already aggregated (months, products, segments, channels,
campaigns, weeks, cohorts, events), so each becomes one small JSON array.
The arrays are built on the executors with ``collect_list`` of row structs,
ordered by each mart's own order key, and joined into one document by a
string aggregate; no mart passes through the Spark driver.  NULL values are
written as explicit ``null`` and dates as ``yyyy-mm-dd``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.sources.sinks import write_text_file

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}

SNAPSHOT_KEYS = (
    "meta",
    "snapshot",
    "monthly",
    "products",
    "customerSegments",
    "channels",
    "campaigns",
    "spendCurve",
    "cohorts",
    "events",
)


def _as_double(df: DataFrame) -> DataFrame:
    """Money and counts as JSON numbers: decimals become doubles."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name)
            if f.dataType.typeName() == "decimal"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def json_array(df: DataFrame, order_by: list[str]) -> DataFrame:
    """One row holding the rows of ``df`` as a JSON array, in ``order_by`` order."""
    df = _as_double(df)
    cols = df.columns
    keyed = df.select(F.struct(*[F.col(c) for c in order_by]).alias("_k"), F.struct(*cols).alias("_r"))
    return keyed.agg(
        F.to_json(
            F.transform(F.array_sort(F.collect_list(F.struct("_k", "_r"))), lambda x: x["_r"]),
            _JSON_OPTIONS,
        ).alias("value")
    ).select(F.coalesce(F.col("value"), F.lit("[]")).alias("value"))


def json_object(df: DataFrame) -> DataFrame:
    """One row holding the single row of ``df`` as a JSON object (null if none)."""
    df = _as_double(df)
    return df.agg(F.to_json(F.first(F.struct(*df.columns)), _JSON_OPTIONS).alias("value")).select(
        F.coalesce(F.col("value"), F.lit("null")).alias("value")
    )


def build_snapshot(
    parts: Mapping[str, DataFrame],
    meta: DataFrame,
) -> DataFrame:
    """Assemble ``{"meta": ..., "snapshot": ..., ...}`` from one-row JSON parts.

    ``parts`` maps each snapshot key to a one-row DataFrame with a ``value``
    column of JSON text; ``meta`` is a one-row DataFrame of generation details.
    """
    pieces = [json_object(meta).select(F.lit("meta").alias("key"), "value")]
    for key, part in parts.items():
        pieces.append(part.select(F.lit(key).alias("key"), "value"))
    union = pieces[0]
    for p in pieces[1:]:
        union = union.unionByName(p)
    entries = F.sort_array(F.collect_list(F.struct("key", "value")))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), e["value"])), ","
    )
    return union.agg(F.concat(F.lit("{"), body, F.lit("}")).alias("document"))


def write_snapshot(document: DataFrame, path: str) -> None:
    """Write the one-row document as a single JSON text file, replacing earlier output."""
    write_text_file(document, path)
