"""Arrival-order measures: how far behind the stream's clock a row arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: each row's file and position, its arrival order."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def latest_before(ordered: DataFrame, value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``latest_before``: the largest ``value`` among all earlier rows.

    Rows are ordered by ``(_file, _row)``.  The running maximum is taken
    inside blocks of ``block_rows`` rows of one file, so no task holds more
    than a block; the per-block maxima (``block_rows`` times fewer rows
    than the input) are then scanned in order for the carry from earlier
    blocks and joined back.
    """
    blocked = ordered.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_within", F.max(value).over(in_block))
    blocks = blocked.groupBy("_file", "_block").agg(F.max(value).alias("_block_max"))
    # One row per block: a single ordered scan of the block maxima.
    prior = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("_file", "_block", F.max("_block_max").over(prior).alias("_carry"))
    joined = blocked.join(carry, ["_file", "_block"])
    return joined.withColumn("latest_before", F.greatest("_within", "_carry")).drop(
        "_block", "_within", "_carry")
