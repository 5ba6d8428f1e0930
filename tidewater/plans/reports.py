"""The three reports of the job and their totals.

* Daily sales: quantity, revenue and transactions per (date, region).
* Device analysis: events, unique users and unique sessions per
  (device_type, event_type).
* Summary: five headline metrics as text rows.

Keys compare exactly (case and outer spaces matter) and a null key is a
group of its own.  Nothing is deduplicated or validated between the scan
and the aggregation, so repeated rows and negative quantities count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import metric_text, money_text, revenue_sum, run_timestamp, to_double
from tidewater.operators import aggregate, distinct_count, rows, sort_by, sum_long, to_metrics

DAILY_KEYS = ("date", "region")
DEVICE_KEYS = ("device_type", "event_type")


def daily_sales_exact(sales: DataFrame) -> DataFrame:
    """Daily sales per (date, region) with revenue kept as an exact decimal.

    ``total_revenue`` is the exact sum of quantity times price over rows
    where both are set, rounded half away from zero to cents once per
    group; null when no row has both.
    """
    return aggregate(
        sales, DAILY_KEYS,
        total_quantity=sum_long("quantity"),
        total_revenue=revenue_sum("quantity", "price"),
        transaction_count=rows(),
    )


def publish_daily(daily: DataFrame) -> DataFrame:
    """Declared report columns: revenue as double."""
    return daily.withColumn("total_revenue", to_double("total_revenue"))


def daily_sales(sales: DataFrame) -> DataFrame:
    """The daily sales report, sorted by date then region, nulls first."""
    return sort_by(publish_daily(daily_sales_exact(sales)), DAILY_KEYS)


def device_analysis_unsorted(events: DataFrame) -> DataFrame:
    """Events, distinct non-null users and sessions per (device_type, event_type)."""
    return aggregate(
        events, DEVICE_KEYS,
        event_count=rows(),
        unique_users=distinct_count("user_id"),
        unique_sessions=distinct_count("session_id"),
    )


def device_analysis(events: DataFrame) -> DataFrame:
    """The device analysis report, sorted by device then event type."""
    return sort_by(device_analysis_unsorted(events), DEVICE_KEYS)


def sales_totals(daily: DataFrame) -> DataFrame:
    """One row of grand totals over the daily report.

    ``grand_total_revenue`` adds the per-group rounded revenues, so it can
    differ from rounding the raw total.  ``total_daily_records`` counts
    (date, region) groups, not sale lines.
    """
    return daily.agg(
        sum_long("total_quantity").alias("grand_total_quantity"),
        F.sum("total_revenue").alias("grand_total_revenue"),
        rows().alias("total_daily_records"),
    )


def publish_sales_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumn("grand_total_revenue", to_double("grand_total_revenue"))


def event_totals(device: DataFrame) -> DataFrame:
    """One row of totals over the device analysis.

    ``total_unique_users`` sums the per-group distinct user counts, so a
    user active on several devices or event types counts once per group:
    it is not a distinct count of users.
    """
    return device.agg(
        sum_long("event_count").alias("grand_total_events"),
        sum_long("unique_users").alias("total_unique_users"),
    )


def summary(daily: DataFrame, device: DataFrame, at: int | None = None,
            order_col: str | None = None) -> DataFrame:
    """The five headline metrics as (metric, value) text rows, in order.

    ``daily`` must be the exact daily aggregate (``daily_sales_exact``) so
    revenue prints with exactly two decimals.  Sums over nothing are null.
    ``at`` pins the processing timestamp; by default it is the run time.
    With ``order_col`` the frame keeps a position column and is unsorted;
    otherwise it is sorted in metric order.
    """
    s = sales_totals(daily)
    e = event_totals(device)
    parts = [
        (s, [("total_sales_quantity", metric_text("grand_total_quantity")),
             ("total_sales_revenue", money_text("grand_total_revenue"))]),
        (e, [("total_user_events", metric_text("grand_total_events")),
             ("total_unique_users", metric_text("total_unique_users")),
             ("processing_timestamp", run_timestamp(at))]),
    ]
    out = to_metrics(parts, order_col=order_col or "_position")
    if order_col:
        return out
    return out.orderBy("_position").select("metric", "value")


# Reference SQL for the reports and totals, for checking the plans
# against an independent engine over the same tables.
DAILY_SALES_SQL = """
SELECT date, region,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS transaction_count
FROM sales_records
GROUP BY date, region
ORDER BY date NULLS FIRST, region NULLS FIRST
"""

DEVICE_ANALYSIS_SQL = """
SELECT device_type, event_type,
       COUNT(*) AS event_count,
       COUNT(DISTINCT user_id) AS unique_users,
       COUNT(DISTINCT session_id) AS unique_sessions
FROM user_events
GROUP BY device_type, event_type
ORDER BY device_type NULLS FIRST, event_type NULLS FIRST
"""

SALES_TOTALS_SQL = """
WITH daily AS (
  SELECT date, region, SUM(quantity) AS q, ROUND(SUM(quantity * price), 2) AS r
  FROM sales_records GROUP BY date, region
)
SELECT CAST(SUM(q) AS BIGINT) AS grand_total_quantity,
       CAST(SUM(r) AS DOUBLE) AS grand_total_revenue,
       COUNT(*) AS total_daily_records
FROM daily
"""

EVENT_TOTALS_SQL = """
WITH device AS (
  SELECT device_type, event_type, COUNT(*) AS n, COUNT(DISTINCT user_id) AS u
  FROM user_events GROUP BY device_type, event_type
)
SELECT CAST(SUM(n) AS BIGINT) AS grand_total_events,
       CAST(SUM(u) AS BIGINT) AS total_unique_users
FROM device
"""

SUMMARY_TOTALS_SQL = """
WITH daily AS (
  SELECT SUM(quantity) AS q, ROUND(SUM(quantity * price), 2) AS r
  FROM sales_records GROUP BY date, region
), device AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT user_id) AS u
  FROM user_events GROUP BY device_type, event_type
)
SELECT 'total_sales_quantity' AS metric, CAST(CAST(SUM(q) AS BIGINT) AS VARCHAR) AS value FROM daily
UNION ALL SELECT 'total_sales_revenue', CAST(CAST(SUM(r) AS DECIMAL(38, 2)) AS VARCHAR) FROM daily
UNION ALL SELECT 'total_user_events', CAST(CAST(SUM(n) AS BIGINT) AS VARCHAR) FROM device
UNION ALL SELECT 'total_unique_users', CAST(CAST(SUM(u) AS BIGINT) AS VARCHAR) FROM device
"""

REPORT_PREVIEW_SQL = """
SELECT date, region,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS transaction_count
FROM sales_records
GROUP BY date, region
ORDER BY date NULLS FIRST, region NULLS FIRST
LIMIT 20
"""

REPORT_TABLE_ROWS_SQL = """
SELECT 'daily_sales_summary' AS table_name, COUNT(*) AS row_count
FROM (SELECT DISTINCT date, region FROM sales_records)
UNION ALL
SELECT 'device_analysis', COUNT(*) FROM (SELECT DISTINCT device_type, event_type FROM user_events)
UNION ALL
SELECT 'summary_report', CAST(5 AS BIGINT)
"""

REPORT_FOLDER_ROWS_SQL = """
SELECT 'daily_sales_summary' AS report, CAST(1 AS BIGINT) AS data_files, COUNT(*) AS row_count
FROM (SELECT DISTINCT date, region FROM sales_records)
UNION ALL
SELECT 'device_analysis', CAST(1 AS BIGINT), COUNT(*)
FROM (SELECT DISTINCT device_type, event_type FROM user_events)
UNION ALL
SELECT 'summary_report', CAST(1 AS BIGINT), CAST(5 AS BIGINT)
"""
