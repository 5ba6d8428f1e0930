"""Laying one-row aggregates out as (metric, value) text rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_metrics(parts: Sequence[tuple[DataFrame, Sequence[tuple[str, Column]]]],
               order_col: str | None = None) -> DataFrame:
    """Unpivot one-row frames into rows of string ``metric`` and ``value``.

    ``parts`` pairs each one-row frame with ``(metric name, text column)``
    items to take from it.  The frames are unpivoted separately and
    unioned, so no join and no driver round trip is needed.  With
    ``order_col`` set the result carries that column, numbering the
    metrics in the order given, for the caller to sort on.
    """
    frames = []
    position = 0
    for frame, items in parts:
        names = [name for name, _ in items]
        texts = frame.select(*[col.alias(name) for name, col in items])
        long = texts.unpivot([], names, "metric", "value")
        if order_col:
            order = F.lit(None).cast("int")
            for offset, name in enumerate(names):
                order = F.when(F.col("metric") == name, F.lit(position + offset)).otherwise(order)
            long = long.withColumn(order_col, order)
        position += len(names)
        frames.append(long)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
