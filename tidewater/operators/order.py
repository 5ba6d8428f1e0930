"""Sorting and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending sort on ``keys``, nulls first.

    Spark range-partitions on the keys and sorts each range, so the sort
    scales out; it is meant to be the last step of a plan.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    With an order this is planned as a top-k: each task keeps its best
    ``n`` rows and only those reach the final merge.
    """
    if order_by:
        df = sort_by(df, order_by)
    return df.limit(n)
