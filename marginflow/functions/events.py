"""Point-in-interval lookup of business events.

Events are inclusive date intervals that may overlap; on a day held by several
events the lowest ``event_id`` wins.  Instead of a range join (which Spark runs
as a nested loop) the intervals are expanded to one row per day and reduced to
the winning event per day.  The result has at most one row per calendar day,
so its size is bounded by the calendar, not by the fact tables, and it is safe
to broadcast into an equi-join on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_days(events: DataFrame) -> DataFrame:
    """``(event_day, event_id, event_name, event_type)``, one row per day."""
    valid = events.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )
    days = valid.select(
        F.explode(F.sequence("start_date", "end_date")).alias("event_day"),
        "event_id",
        "event_name",
        "event_type",
    )
    winner = days.groupBy("event_day").agg(
        F.min_by(F.struct("event_id", "event_name", "event_type"), F.col("event_id")).alias(
            "_e"
        )
    )
    return winner.select(
        "event_day",
        F.col("_e.event_id").alias("event_id"),
        F.col("_e.event_name").alias("event_name"),
        F.col("_e.event_type").alias("event_type"),
    )


def tag_with_event(
    df: DataFrame, date_col: str, events: DataFrame, columns=("event_id", "event_name", "event_type")
) -> DataFrame:
    """Left-join the winning event of ``date_col``'s day onto every row."""
    lookup = event_days(events).select(
        F.col("event_day").alias("_event_day"), *[F.col(c) for c in columns]
    )
    return df.join(
        F.broadcast(lookup), F.col(date_col) == F.col("_event_day"), "left"
    ).drop("_event_day")
