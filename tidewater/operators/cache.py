"""Computing a frame once for several consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the block's actions and release it on exit.

    Blocks lost with an executor are recomputed from the plan, so the
    cache is an optimisation and never a source of truth.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
