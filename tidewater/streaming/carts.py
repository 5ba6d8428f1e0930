"""Visitors who left their cart, kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import visits
from tidewater.schemas import EVENTS_SCHEMA
from tidewater.streaming.snapshots import batch_folder


def start_cart_watch(events: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every cart visit and order of the stream ``events`` below ``output``.

    Each batch writes its own folder, and a repeated batch replaces it.  The
    checkpoint remembers which files were read.
    """
    def keep(batch: DataFrame, number: int) -> None:
        visits.cart_steps(batch).write.mode("overwrite").parquet(batch_folder(output, number))

    writer = events.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def unfinished_orders(spark: SparkSession, output: str) -> DataFrame:
    """Cart visits without an order within 30 minutes, as far as the stream has come.

    A visit reported before is gone from the result once a late order finishes it.
    """
    steps = visits.cart_steps(spark.createDataFrame([], EVENTS_SCHEMA)).schema
    return visits.unfinished_orders(spark.read.schema(steps).parquet(f"{output.rstrip('/')}/batch=*"))
