"""Declared schemas of the job's tables.

Money is an exact ``DECIMAL(18,6)``; sums of it stay exact until they are
rounded to cents, so totals do not depend on how the data is partitioned.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

SALES_COLUMNS = ("date", "region", "product", "quantity", "price", "sales_rep")
EVENT_COLUMNS = ("user_id", "event_type", "timestamp", "page", "session_id", "device_type")

SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("price", MONEY, True),
    T.StructField("sales_rep", T.StringType(), True),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("page", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("device_type", T.StringType(), True),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("total_quantity", T.LongType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("transaction_count", T.LongType(), True),
])

DEVICE_ANALYSIS_SCHEMA = T.StructType([
    T.StructField("device_type", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
    T.StructField("unique_users", T.LongType(), True),
    T.StructField("unique_sessions", T.LongType(), True),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Names of the summary metrics, in the order the summary lists them.
SUMMARY_METRICS = (
    "total_sales_quantity",
    "total_sales_revenue",
    "total_user_events",
    "total_unique_users",
    "processing_timestamp",
)

# Folder names of the three published reports.
DAILY_SALES_FOLDER = "daily_sales_summary"
DEVICE_ANALYSIS_FOLDER = "device_analysis"
SUMMARY_FOLDER = "summary_report"
REPORT_FOLDERS = (DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, SUMMARY_FOLDER)
