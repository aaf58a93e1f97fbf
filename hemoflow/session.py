"""Spark session helpers.

``build_session`` gives a session with the settings the library relies on
(adaptive execution, UTC session time zone, no web UI).  ``work_dir`` names
the shared folder where jobs write tables that cut lineage or must survive
executor loss; it is the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # let Spark remove checkpoint files of datasets that are no longer used
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "hemoflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediate and output tables.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode (one machine, so a local folder is shared by
    every task), a fresh temporary folder is created and set.  On a cluster an
    unset value is an error: a machine-local folder would not survive the loss
    of the executor that wrote it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hemoflow-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def sizing_conf(input_bytes: int, total_cores: int,
                target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partitioning settings for a dataset of ``input_bytes`` on a cluster
    with ``total_cores`` task slots.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` of the largest table (and at least two per
    core), and adaptive execution merges the small ones afterwards, so a
    partition fits in executor memory at any scale; input splits are sized
    to the same target.  At 100 TB on 1,000 executors of 8 cores this gives
    about 400,000 initial shuffle partitions and 256 MB input splits.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
