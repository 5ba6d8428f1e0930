"""Shuffling rows into partitions whose size is bounded by their number of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows for which a further partition is worth its cost, as long as there are fewer than ``PARTITIONS``.
SMALL = 50_000
PARTITIONS = 200
#: Most rows of a partition, on average; larger tables get more partitions than ``PARTITIONS``.
LARGE = 2_000_000


def partitions_for(rows: int) -> int:
    """The number of partitions for a shuffle of ``rows`` rows."""
    return max(1, min(PARTITIONS, math.ceil(rows / SMALL)), math.ceil(rows / LARGE))


def spread(df: DataFrame, *columns: str, rows: int | None = None) -> DataFrame:
    """``df`` shuffled by ``columns``, so that later steps on groups of them need no other shuffle.

    Partitions sized by compressed bytes may hold very many short rows, whose
    sorting and grouping take far more memory than the bytes suggest.  These
    are sized by ``rows``, which are counted unless given.
    """
    return df.repartition(partitions_for(df.count() if rows is None else rows), *columns)
