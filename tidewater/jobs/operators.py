"""Jobs exercising single operators of the reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import line_revenue, metric_text, money_text, round_money, to_double
from tidewater.operators import cached, preview, row_count
from tidewater.plans import reports as R
from tidewater.plans.files import ingest, manifest
from tidewater.plans.pipeline import write_device
from tidewater.schemas import DEVICE_ANALYSIS_SCHEMA, EVENTS_SCHEMA, SALES_SCHEMA
from tidewater.session import new_work_dir
from tidewater.sources.csv import read_csv, read_report, write_csv
from tidewater.sources.tables import sales_records, user_events


def csv_scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales staged as headered CSV and read back with inferred types."""
    folder = new_work_dir(spark, "sales-scan")
    write_csv(sales_records(spark, data_dir), folder, single_file=False)
    return read_csv(spark, folder)


def csv_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events staged as headered CSV, read with inferred types, times without zone."""
    folder = new_work_dir(spark, "events-scan")
    write_csv(user_events(spark, data_dir), folder, single_file=False)
    scanned = read_csv(spark, folder)
    return scanned.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device analysis written twice to one folder; the second replaces the first."""
    folder = new_work_dir(spark, "sink")
    device = R.device_analysis_unsorted(user_events(spark, data_dir))
    write_device(device, folder)
    write_device(device, folder)
    return read_report(spark, folder, DEVICE_ANALYSIS_SCHEMA)


def line_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line's revenue, quantity times price."""
    return sales_records(spark, data_dir).select(
        "date", "region", to_double(line_revenue()).alias("revenue"))


def rounded_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 7.5% fee on each unit price, rounded half away from zero to cents."""
    fee = round_money(F.col("price") * F.lit(0.075).cast("decimal(4,3)"))
    return sales_records(spark, data_dir).select("date", "region", to_double(fee).alias("fee"))


def metric_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity and revenue rendered as text."""
    daily = R.daily_sales_exact(sales_records(spark, data_dir))
    return daily.select("date", "region", metric_text("total_quantity").alias("quantity"),
                        money_text("total_revenue").alias("revenue"))


def sales_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(sales_records(spark, data_dir))


def daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publish_daily(R.daily_sales_exact(sales_records(spark, data_dir))).select(
        "date", "region", "total_quantity")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publish_daily(R.daily_sales_exact(sales_records(spark, data_dir))).select(
        "date", "region", "total_revenue")


def device_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_analysis_unsorted(user_events(spark, data_dir)).select(
        "device_type", "event_type", "event_count")


def device_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_analysis_unsorted(user_events(spark, data_dir)).select(
        "device_type", "event_type", "unique_users", "unique_sessions")


def daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the daily report in its order."""
    daily = R.publish_daily(R.daily_sales_exact(sales_records(spark, data_dir)))
    return preview(daily, 5, R.DAILY_KEYS)


def cached_device_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device analysis computed once for its report file and its totals file."""
    base = new_work_dir(spark, "cached")
    with cached(R.device_analysis_unsorted(user_events(spark, data_dir))) as device:
        write_device(device, f"{base}/device_analysis")
        write_csv(R.event_totals(device), f"{base}/event_totals")
    return read_report(spark, f"{base}/device_analysis", DEVICE_ANALYSIS_SCHEMA)


def ingest_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed as CSV files, ingested twice into one Parquet destination."""
    base = new_work_dir(spark, "ingest")
    write_csv(user_events(spark, data_dir), f"{base}/src", single_file=False)
    ingest(spark, f"{base}/src", f"{base}/dst", EVENTS_SCHEMA)
    return ingest(spark, f"{base}/src", f"{base}/dst", EVENTS_SCHEMA)


def sales_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales written as one CSV folder per region, then listed with sizes and rows."""
    base = new_work_dir(spark, "manifest")
    (sales_records(spark, data_dir).write.mode("overwrite").partitionBy("region")
     .options(header="true", escape='"').csv(base))
    no_region = T.StructType([f for f in SALES_SCHEMA.fields if f.name != "region"])
    return manifest(spark, base, no_region)
