"""tidewater: Spark jobs for sales and web-activity reporting.

The library turns raw sale lines and user events into daily sales,
engagement and headline-metric reports, ingests landed CSV drops into
typed tables, and keeps the reports current over streams.  Every job is
a composition of Spark DataFrame operations; the caller owns the
SparkSession and passes in every location.
"""

__all__ = [
    "functions",
    "operators",
    "sources",
    "plans",
    "streaming",
    "jobs",
]
