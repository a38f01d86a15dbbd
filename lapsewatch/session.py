"""Spark session settings and the shared work folder.

Jobs that write tables (outbox, next document state, stream deltas) write
under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  Without the setting, a cluster
session must have its table warehouse on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# decisions, partition coalescing, skew-join splitting) and UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "lapsewatch",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session.

    Looks at the SparkContext's checkpoint directory first, then at the
    ``spark.checkpoint.dir`` setting.  When neither is set, the session's
    table warehouse (``spark.sql.warehouse.dir``, shared storage on a
    cluster) holds a ``lapsewatch-checkpoints`` folder, which is also
    registered as the checkpoint directory so later calls agree.  On a cluster,
    a warehouse on the driver's own disk is refused: executors can't reach it.
    """
    directory = None
    try:
        directory = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        directory = None
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        on_cluster = not spark.sparkContext.master.startswith("local")
        if on_cluster and (warehouse.startswith(("file:", "/")) or ":" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        directory = f"{warehouse}/lapsewatch-checkpoints"
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir() or directory
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lapsewatch/{job}/{uuid.uuid4().hex}"
