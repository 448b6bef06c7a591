"""Joins of tables that grow with the business."""

from __future__ import annotations

from pyspark.sql import DataFrame


def never_sent(df: DataFrame) -> DataFrame:
    """``df`` for a join that moves both sides by key instead of sending one whole to every task.

    Spark judges a side that it has not measured yet by its columns on disk.
    Ids and dates are packed so well there that millions of customers pass
    for a small table, which the driver then gathers and unpacks.
    """
    return df.hint("merge")
