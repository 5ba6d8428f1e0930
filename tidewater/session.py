"""Session helpers: a configured builder and the shared work folder.

Jobs that write intermediate or published data need a location every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; only a local session without one gets a fresh
private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and shuffles at run time (broadcasts
    only sides measured small, splits skewed partitions, coalesces tiny
    ones).  Times are kept without a zone, so the session zone is UTC.
    Streaming state lives in RocksDB, which spills to local disk and
    checkpoints incrementally, because exact distinct counts keep every
    (group, value) pair as state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Checkpointed data is deleted once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide scratch folder, from ``spark.checkpoint.dir``.

    When the setting is unset and the session is local, a new private
    folder is made and registered as the checkpoint folder.  On a cluster
    an unset setting is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused location under the shared folder for one run."""
    base = shared_dir(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in base:
        return f"{base}/{name}"
    path = os.path.join(base.removeprefix("file:"), name)
    return path
