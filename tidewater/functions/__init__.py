"""Column-level helpers: money arithmetic, metric text and run stamps."""

from tidewater.functions.money import line_revenue, revenue_sum, round_money, to_double
from tidewater.functions.text import metric_text, money_text

__all__ = [
    "line_revenue",
    "revenue_sum",
    "round_money",
    "to_double",
    "metric_text",
    "money_text",
]
