"""Rendering numbers as text so unlike metrics can share one column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_text(c: Column | str) -> Column:
    """Render an integer or decimal value as plain text; null stays null.

    Decimals print in plain notation with their scale (``80591.50``),
    never in exponent form, unlike doubles.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def money_text(c: Column | str, scale: int = 2) -> Column:
    """Render a money value with exactly ``scale`` decimals, e.g. ``1234.50``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal(38,{scale})").cast("string")
