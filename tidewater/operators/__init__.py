"""DataFrame-level operators the reports are composed of."""

from tidewater.operators.aggregate import (
    aggregate,
    approx_distinct,
    distinct_count,
    row_count,
    rows,
    sum_long,
)
from tidewater.operators.order import preview, sort_by
from tidewater.operators.cache import cached
from tidewater.operators.metrics import to_metrics
from tidewater.operators.repeats import repeat_profile
from tidewater.operators.spread import spread

__all__ = [
    "aggregate",
    "approx_distinct",
    "distinct_count",
    "row_count",
    "rows",
    "sum_long",
    "preview",
    "sort_by",
    "spread",
    "cached",
    "to_metrics",
    "repeat_profile",
]
