"""Connected components of a link table, computed by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a checkpoint in the shared folder."""
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` (any order, repeats, self-links and
    nulls allowed; a null links nothing).  Returns ``node`` and ``component``,
    one row per node that has a link to another node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both steps
    are aggregates and equi-joins, so no component is gathered in one task,
    and the number of rows never exceeds that of the distinct links.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = saved(pairs.distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # A pair (a, b) has b < a: give a to the smallest neighbour of b ...
        handed = pairs.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()
        # ... then link all smaller neighbours of a to the smallest of them.
        least = handed.groupBy("a").agg(F.min("b").alias("low"))
        pairs = saved(
            handed.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
            .select("p.*")
            .where("a <> b")
            .distinct()
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
