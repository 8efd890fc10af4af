"""Session helpers: building a session, and the shared folder jobs write into.

Jobs that write tables (sinks, streaming checkpoints, lineage cuts) write below the
folder named by the session's ``spark.checkpoint.dir``. On a cluster that folder is a
shared file system, so every executor and a restarted driver can read what was written.
The folder is read from the session; nothing here picks a machine-local default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs assume.

    Adaptive execution re-plans joins and partition counts at run time and splits skewed
    join partitions; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get(CHECKPOINT_CONF, None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "set spark.checkpoint.dir to a folder on a shared file system; jobs write their "
            "tables, stream checkpoints and lineage cuts below it")
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/quarry/{name}-{uuid.uuid4().hex}"
