"""Report jobs: the three published reports, their run, totals and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import preview, sort_by
from tidewater.operators import cached
from tidewater.plans import reports as R
from tidewater.plans import rollups
from tidewater.plans.manifest import output_manifest as list_outputs
from tidewater.plans.pipeline import DAILY_WRITTEN_SCHEMA, run_reports, write_daily, write_device, write_summary
from tidewater.plans.warehouse import publish, table_row_counts
from tidewater.schemas import (
    DAILY_SALES_FOLDER,
    DAILY_SALES_SCHEMA,
    DEVICE_ANALYSIS_FOLDER,
    DEVICE_ANALYSIS_SCHEMA,
    SUMMARY_FOLDER,
    SUMMARY_SCHEMA,
)
from tidewater.session import new_work_dir
from tidewater.sources.csv import read_report, write_csv
from tidewater.sources.tables import sales_records, table_path, user_events


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily sales report as one sorted CSV file; return it as written."""
    folder = f"{new_work_dir(spark, 'daily')}/{DAILY_SALES_FOLDER}"
    write_daily(R.daily_sales_exact(sales_records(spark, data_dir)), folder)
    return sort_by(read_report(spark, folder, DAILY_SALES_SCHEMA), R.DAILY_KEYS)


def device_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device analysis as one sorted CSV file; return it as written."""
    folder = f"{new_work_dir(spark, 'device')}/{DEVICE_ANALYSIS_FOLDER}"
    write_device(R.device_analysis_unsorted(user_events(spark, data_dir)), folder)
    return sort_by(read_report(spark, folder, DEVICE_ANALYSIS_SCHEMA), R.DEVICE_KEYS)


def summary_report(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """Publish the five summary metrics as one CSV file; return them as written.

    ``run_at`` (epoch seconds) pins the processing timestamp; by default it
    is the time of the run.
    """
    folder = f"{new_work_dir(spark, 'summary')}/{SUMMARY_FOLDER}"
    daily = R.daily_sales_exact(sales_records(spark, data_dir))
    device = R.device_analysis_unsorted(user_events(spark, data_dir))
    write_summary(R.summary(daily, device, run_at, order_col="_position"), folder)
    return read_report(spark, folder, SUMMARY_SCHEMA)


def report_run(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """The job's entry point: all three reports into a new output root; returns the summary."""
    out = new_work_dir(spark, "reports")
    result = run_reports(spark, table_path(data_dir, "sales_records"),
                         table_path(data_dir, "user_events"), out, at=run_at)
    return result[SUMMARY_FOLDER]


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report, then read its CSV part files back as declared."""
    folder = f"{new_work_dir(spark, 'readback')}/{DAILY_SALES_FOLDER}"
    write_daily(R.daily_sales_exact(sales_records(spark, data_dir)), folder)
    return read_report(spark, folder, DAILY_SALES_SCHEMA)


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the daily sales report in its order."""
    daily = R.publish_daily(R.daily_sales_exact(sales_records(spark, data_dir)))
    return preview(daily, 20, R.DAILY_KEYS)


def device_analysis_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the device analysis in its order."""
    return preview(R.device_analysis_unsorted(user_events(spark, data_dir)), 20, R.DEVICE_KEYS)


def sales_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the daily sales report."""
    return R.publish_sales_totals(R.sales_totals(R.daily_sales_exact(sales_records(spark, data_dir))))


def event_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the device analysis."""
    return R.event_totals(R.device_analysis_unsorted(user_events(spark, data_dir)))


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from each input."""
    return rollups.loaded_row_counts(sales_records(spark, data_dir), user_events(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str, run_at: int | None = None) -> str:
    """Publish the three reports as named tables; return the folder that holds their files."""
    base = new_work_dir(spark, "warehouse")
    with (cached(R.daily_sales_exact(sales_records(spark, data_dir))) as daily,
          cached(R.device_analysis_unsorted(user_events(spark, data_dir))) as device):
        publish(R.publish_daily(daily), DAILY_SALES_FOLDER, f"{base}/{DAILY_SALES_FOLDER}")
        publish(device, DEVICE_ANALYSIS_FOLDER, f"{base}/{DEVICE_ANALYSIS_FOLDER}")
        publish(R.summary(daily, device, run_at), SUMMARY_FOLDER, f"{base}/{SUMMARY_FOLDER}")
    return base


def warehouse_report_tables(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """Publish the three reports as named tables; rows a query of each name returns."""
    publish_reports(spark, data_dir, run_at)
    return table_row_counts(spark, [DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, SUMMARY_FOLDER])


def region_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily sales table, then total quantity per region from it by name."""
    base = new_work_dir(spark, "warehouse")
    daily = R.publish_daily(R.daily_sales_exact(sales_records(spark, data_dir)))
    publish(daily, DAILY_SALES_FOLDER, f"{base}/{DAILY_SALES_FOLDER}")
    return spark.sql(
        f"SELECT region, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity "
        f"FROM {DAILY_SALES_FOLDER} GROUP BY region")


def output_manifest(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """Run the reports, then list each report folder's data files and rows."""
    out = new_work_dir(spark, "reports")
    run_reports(spark, table_path(data_dir, "sales_records"), table_path(data_dir, "user_events"),
                out, at=run_at)
    return list_outputs(spark, out, {DAILY_SALES_FOLDER: DAILY_WRITTEN_SCHEMA,
                                     DEVICE_ANALYSIS_FOLDER: DEVICE_ANALYSIS_SCHEMA,
                                     SUMMARY_FOLDER: SUMMARY_SCHEMA})


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales report, computed and sorted, not published."""
    return R.daily_sales(sales_records(spark, data_dir))


def device_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device analysis, computed and sorted, not published."""
    return R.device_analysis(user_events(spark, data_dir))


def summary_metrics(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """The five summary rows, computed as one lazy plan, not published."""
    daily = R.daily_sales_exact(sales_records(spark, data_dir))
    device = R.device_analysis_unsorted(user_events(spark, data_dir))
    return R.summary(daily, device, run_at)


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summed summary metrics, without the run stamp."""
    return summary_metrics(spark, data_dir).where(F.col("metric") != "processing_timestamp")


def report_pipeline(spark: SparkSession, data_dir: str, run_at: int | None = None) -> DataFrame:
    """The report run over CSV inputs: both tables are landed as headered CSV
    files, then read back with their declared schemas and reported on."""
    base = new_work_dir(spark, "csv-pipeline")
    write_csv(sales_records(spark, data_dir), f"{base}/input/sales_records", single_file=False)
    write_csv(user_events(spark, data_dir), f"{base}/input/user_events", single_file=False)
    result = run_reports(spark, f"{base}/input/sales_records", f"{base}/input/user_events",
                         f"{base}/output", at=run_at, input_format="csv")
    return result[SUMMARY_FOLDER]


def _first_rows(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table as delivered, in the order of its files and rows."""
    rows = spark.read.parquet(path)
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    return rows.select("*", *place).where(F.col("_row") < n).orderBy("_file", "_row").limit(n).drop("_file", "_row")


def sales_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five sale lines as delivered."""
    return _first_rows(spark, table_path(data_dir, "sales_records"))


def events_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five events as delivered."""
    return _first_rows(spark, table_path(data_dir, "user_events"))
