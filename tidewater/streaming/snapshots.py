"""Per-batch result folders and reading the latest complete one."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.sources.fs import hadoop_fs, is_complete, remove_own

KEPT_SNAPSHOTS = 3
_BATCH = re.compile(r"^batch=(\d+)$")


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def snapshot_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each complete-mode result as a snapshot.

    The result of batch ``n`` goes to ``folder/batch=n``, replacing any
    earlier attempt of that batch.  Of the snapshots that this writer made,
    the newest ``KEPT_SNAPSHOTS`` stay, so a reader of the latest one is not
    cut off while the next is written.
    """
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_folder(folder, batch_id)
        batch.write.mode("overwrite").parquet(path)
        made.append(path)
        while len(made) > KEPT_SNAPSHOTS:
            remove_own(batch.sparkSession, made.pop(0))
    return write


def latest_batch(spark: SparkSession, folder: str) -> int | None:
    """The number of the newest committed snapshot in ``folder``, if there is any."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return None
    found = (_BATCH.match(status.getPath().getName()) for status in fs.listStatus(jpath))
    numbers = sorted((int(m.group(1)) for m in found if m), reverse=True)
    return next((n for n in numbers if is_complete(spark, batch_folder(folder, n))), None)


def latest_snapshot(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest committed snapshot in ``folder``; empty when there is none."""
    newest = latest_batch(spark, folder)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(folder, newest))
