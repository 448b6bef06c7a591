"""De-duplication rules of the raw tables.

Fact rows arrive with exact repeats: rows that share their id are copies and
count once.  Advertising rows are also restated: for each day, campaign and
product only the latest ``loaded_at`` row is current.

Both are written as hash aggregates, which Spark combines map-side before the
shuffle, so a key with many copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AD_KEY = ("date_day", "campaign_id", "product_id")


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; valid where rows sharing the key are identical."""
    return df.dropDuplicates(list(keys))


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """For each key, the row with the greatest ``order_col``.

    ``max_by`` over a struct keeps the aggregation partial (map-side combined),
    unlike a ``row_number`` window that sorts every row of a key in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def current_ads(ads: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Advertising rows as currently stated: latest ``loaded_at`` per key, once."""
    if columns is not None:
        keep = list(dict.fromkeys([*AD_KEY, *columns, "loaded_at"]))
        ads = ads.select(*keep)
    return latest_by(ads, AD_KEY, "loaded_at")


#: Order ids sent to every task at most; more are joined by shuffle.
SENT_ORDERS = 5_000_000


def of_orders(orders: DataFrame, *facts: DataFrame) -> list[DataFrame]:
    """Rows of ``facts`` that belong to the given orders, by ``order_id``.

    A few orders, such as one month's, are counted first and then sent to the
    scans of the facts, so only matching rows are ever shuffled.
    """
    ids = orders.select("order_id")
    if ids.limit(SENT_ORDERS + 1).count() <= SENT_ORDERS:
        ids = F.broadcast(ids)
    return [fact.join(ids, "order_id", "left_semi") for fact in facts]
