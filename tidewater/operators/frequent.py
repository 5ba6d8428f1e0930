"""Values that make up a large share of a table's rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A summary holds up to a million values, which bounds the share from below.
LEAST_SHARE = 0.00002
#: The tasks' summaries are merged in this many groups, each value in one of them.
BUCKETS = 64


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """``(column, row_count)`` of every value found in at least ``share`` of all rows.

    The first pass keeps a summary of fixed size per task and hash bucket
    instead of shuffling every value.  Its counts are never too low, and too
    high by less than a quarter of ``share``, so no such value is missed and
    fewer than ``2 / share`` values are left.  The second pass counts those
    exactly.  Nulls count as rows, but not as a value.
    """
    if not LEAST_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {LEAST_SHARE} and 1, not be {share}")
    most, tracked = math.ceil(2 / share), math.ceil(16 / share)
    known = df.where(F.col(column).isNotNull()).select(column)
    least = share * df.agg(F.count("*")).scalar()
    bucket = F.pmod(F.xxhash64(column), F.lit(BUCKETS))
    found = known.groupBy(bucket).agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    candidates = found.select(F.inline("top")).where(F.col("count") >= least).select(F.col("item").alias(column))
    counts = known.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.where(F.col("row_count") >= least)
