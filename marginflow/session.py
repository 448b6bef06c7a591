"""Spark session settings for the metric jobs.

On a cluster the session comes from the platform; :func:`tune` only switches
on the adaptive features the jobs rely on.  :func:`local_session` builds a
single-machine session for development and tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS = {
    # Re-plan at stage boundaries from measured sizes: broadcast a join side
    # only once its real size is known to be small, coalesce tiny partitions
    # and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that costs an extra exchange
    # afterwards: the roll-ups after the joins combine map-side, so the extra
    # exchange is small, while an unsplit hot key would stall one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the ids seen; keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Business dates carry no time of day; pin the zone so timestamps such as
    # loaded_at never shift between machines.
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "marginflow",
    extra: dict | None = None,
) -> SparkSession:
    """A ``local[cores]`` session with the UI off and adaptive execution on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need reliable intermediate storage (streaming checkpoints,
    written outputs of the jobs module) write below it.  On a cluster it must
    be set: a machine-local folder would not survive a lost executor.  Only a
    local session without one gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running this job"
            )
        root = tempfile.mkdtemp(prefix="marginflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
