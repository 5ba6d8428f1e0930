"""Exact money arithmetic on Spark columns.

Quantities are integers and prices ``DECIMAL(18,6)``, so a line's revenue
is an exact decimal and so is any sum of them.  Rounding to cents is
half away from zero (Spark's ``round`` on decimals), applied once, after
summing.  Doubles appear only at the edge, when a report column is
declared as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times unit price as an exact decimal; null if either is null.

    The price is cast to ``DECIMAL(18,6)`` first, so integral or double
    inputs are handled exactly and without ANSI overflow on integers.
    """
    return _col(quantity).cast("decimal(10,0)") * _col(price).cast(MONEY)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` places."""
    return F.round(_col(c), scale)


def revenue_sum(quantity: Column | str = "quantity", price: Column | str = "price",
                scale: int = 2) -> Column:
    """Aggregate measure: exact sum of line revenue, rounded once to cents.

    Rows where quantity or price is null add nothing; a group with no such
    row gets null.
    """
    return round_money(F.sum(line_revenue(quantity, price)), scale)


def to_double(c: Column | str) -> Column:
    """Cast an exact value to double for a report column declared double."""
    return _col(c).cast("double")
