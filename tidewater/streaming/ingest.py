"""Continuous ingest of landed CSV files as they arrive.

Each micro-batch takes the newly landed files, checks their records
exactly as the batch ingest does, and appends the valid rows to the
destination table and the rejected records to the quarantine.  The file
source records in the checkpoint which files each batch took, so every
file is ingested once across stops and restarts, and a replayed batch
rewrites only its own ``batch=<id>`` folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.ingest import checked_once, ingested_schema
from tidewater.plans.landing import rejected_rows, valid_rows
from tidewater.sources.fs import refuse_overlap
from tidewater.sources.landing import BLOCK_LINES, landed_kind
from tidewater.streaming.snapshots import batch_folder
from tidewater.streaming.sources import landed_file_stream, numbered_batch

LOG_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("valid_records", T.LongType()), T.StructField("rejected_records", T.LongType())])


def sized_by_data(ingest: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``ingest`` for ``foreachBatch``, with shuffles sized by their data.

    Spark turns this off in a stream's own session, because state needs fixed
    partitions.  An ingest keeps no state, and a small batch would otherwise
    run as many tasks, and write as many files, as a large one.
    """
    def run(files: DataFrame, batch_id: int) -> None:
        conf, key = files.sparkSession.conf, "spark.sql.adaptive.enabled"
        before = conf.get(key)
        conf.set(key, "true")
        try:
            ingest(files, batch_id)
        finally:
            conf.set(key, before)
    return run


def start_landed_ingest(spark: SparkSession, kind: str, landing_folder: str, destination: str,
                        quarantine: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True,
                        block_lines: int = BLOCK_LINES) -> StreamingQuery:
    """Start ingesting the ``kind`` files landing in ``landing_folder``.

    With ``available_now`` the query takes every file present, in batches
    of limited size or of ``files_per_batch``, and stops; otherwise it keeps running and
    picks up new files as they land.
    """
    refuse_overlap(spark, landing_folder, destination, quarantine, checkpoint)

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        lines = numbered_batch(files, landing_folder)
        with checked_once(files.sparkSession, lines, kind, block_lines) as checked:
            valid_rows(checked, kind).write.mode("overwrite").parquet(
                batch_folder(destination, batch_id))
            rejected_rows(checked).write.mode("overwrite").parquet(
                batch_folder(quarantine, batch_id))

    writer = (landed_file_stream(spark, landing_folder, files_per_batch).writeStream
              .foreachBatch(sized_by_data(ingest_batch)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def start_folder_ingest(spark: SparkSession, landing_folder: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        block_lines: int = BLOCK_LINES) -> StreamingQuery:
    """Start ingesting the sales and event files that land in one folder, and log each file.

    Valid records go to ``output/sales`` and ``output/events``, rejected ones
    to ``output/rejected/<kind>``.  ``output/log`` gets a row per file, also
    for one without records.  A file outside both kinds' folders is logged
    without a kind.
    """
    refuse_overlap(spark, landing_folder, output, checkpoint)

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        lines = numbered_batch(files, landing_folder).persist()
        seen = lines.select("file_path").distinct()
        counts = []
        try:
            for kind in ("sales", "events"):
                with checked_once(files.sparkSession, lines, kind, block_lines) as checked:
                    valid_rows(checked, kind).write.mode("overwrite").parquet(batch_folder(f"{output}/{kind}", batch_id))
                    rejected_rows(checked).write.mode("overwrite").parquet(
                        batch_folder(f"{output}/rejected/{kind}", batch_id))
                for part, column in ((f"{output}/{kind}", "valid_records"), (f"{output}/rejected/{kind}", "rejected_records")):
                    counts.append(files.sparkSession.read.parquet(batch_folder(part, batch_id)).select(
                        "file_path", F.lit(column).alias("column")))
            per_file = reduce(DataFrame.union, counts).groupBy("file_path").agg(
                *(F.count_if(F.col("column") == c).alias(c) for c in ("valid_records", "rejected_records")))
            kind = F.nullif(landed_kind("file_path"), F.lit(""))
            (seen.join(per_file, "file_path", "left").select("file_path", kind.alias("kind"), *(
                F.coalesce(c, F.lit(0)).alias(c) for c in ("valid_records", "rejected_records")))
             .write.mode("overwrite").parquet(batch_folder(f"{output}/log", batch_id)))
        finally:
            lines.unpersist()

    writer = (landed_file_stream(spark, landing_folder, files_per_batch).writeStream
              .foreachBatch(sized_by_data(ingest_batch)).option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def ingest_log(spark: SparkSession, output: str) -> DataFrame:
    """One row per file that ``start_folder_ingest`` has taken so far."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{output}/log").select(*LOG_SCHEMA.fieldNames())


def ingested_table(spark: SparkSession, kind: str, destination: str) -> DataFrame:
    """Everything ingested so far into ``destination``."""
    schema = ingested_schema(kind)
    return spark.read.schema(schema).parquet(destination).select(*schema.fieldNames())
