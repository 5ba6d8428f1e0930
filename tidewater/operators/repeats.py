"""Measuring exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.spread import spread


def repeat_profile(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``distinct_rows`` and ``repeated_rows``.

    Two rows are the same when every column is equal, nulls equal to
    nulls.  Rows are first counted per distinct row, then the counts are
    summed.  Few rows have copies, so they are shuffled as they are: counting
    them before as well would hold nearly every row of a file's split in memory.
    """
    per_row = spread(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
