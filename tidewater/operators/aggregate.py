"""Grouped and global aggregation.

All measures are Spark built-ins, so aggregation runs as a partial
(map-side) hash aggregate, one shuffle on the group key, and a final
aggregate.  Exact distinct counts use Spark's distinct rewrite: rows are
expanded per distinct column and pre-aggregated on (key, value) before
the shuffle, so a key holding a large share of the rows is spread over
tasks by its values rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows() -> Column:
    """Rows in the group, repeats and rows with nulls included."""
    return F.count(F.lit(1))


def sum_long(c: str | Column) -> Column:
    """Sum of non-null values as bigint; null when the group has none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("bigint")


def distinct_count(c: str | Column) -> Column:
    """Exact number of distinct non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(col)


def approx_distinct(c: str | Column, rsd: float = 0.02) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values.

    ``rsd`` is the relative standard deviation of the estimate; 0.02 keeps
    10% error more than five standard deviations away while each group's
    sketch stays a few kilobytes.  Small counts are close to exact.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.approx_count_distinct(col, rsd)


def aggregate(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    """Group ``df`` by ``keys`` and compute named measures per group.

    Keys compare exactly and a null key forms its own group.  With no keys
    the result is a single row, even for an empty input.
    """
    exprs = [m.alias(name) for name, m in measures.items()]
    if keys:
        return df.groupBy(*keys).agg(*exprs)
    return df.agg(*exprs)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(rows().alias(name))
