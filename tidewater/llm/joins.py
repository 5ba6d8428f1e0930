"""Joining a large table to one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir

BROADCAST_BYTES = 16 << 20


def measured(frame: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``frame``, computed and stored once, with a broadcast hint only if its rows are within ``max_bytes``.

    A larger one is joined by shuffling both sides.
    """
    shared_dir(frame.sparkSession)
    stored = frame.checkpoint()
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored
