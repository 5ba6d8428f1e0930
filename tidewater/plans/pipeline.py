"""The report run: read both inputs, publish three CSV reports.

``run_reports`` writes ``daily_sales_summary``, ``device_analysis`` and
``summary_report`` under an output root, one sorted headered CSV file
each, replacing earlier outputs, and stops at the first error (no later
report is written).

With a ``run_id`` the reports go under a folder for that run and the run
can be resumed: a report counts as complete only when its folder holds
Spark's ``_SUCCESS`` marker, written after every file is in place.  A
resumed run reads complete reports back and computes and writes only
the missing ones, so a stop after any step followed by a restart leaves
the same folders as a clean run.  The run's time is kept with the run id, so
a resumed run stamps the time of the first start.  A run id must stand for
fixed inputs.
"""

from __future__ import annotations

import time
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import cached
from tidewater.plans.reports import (
    DAILY_KEYS,
    DEVICE_KEYS,
    daily_sales_exact,
    device_analysis_unsorted,
    summary,
)
from tidewater.schemas import (
    DAILY_SALES_FOLDER,
    DAILY_SALES_SCHEMA,
    DEVICE_ANALYSIS_FOLDER,
    DEVICE_ANALYSIS_SCHEMA,
    EVENTS_SCHEMA,
    SALES_SCHEMA,
    SUMMARY_FOLDER,
    SUMMARY_SCHEMA,
)
from tidewater.sources.csv import read_report, write_csv
from tidewater.sources.fs import is_complete, remembered
from tidewater.sources.tables import read_table

# The daily report as written: revenue is plain two-decimal text, read
# back exactly for the summary.
DAILY_WRITTEN_SCHEMA = T.StructType([
    f if f.name != "total_revenue" else T.StructField("total_revenue", T.DecimalType(38, 2), True)
    for f in DAILY_SALES_SCHEMA.fields
])


def write_daily(daily: DataFrame, folder: str) -> None:
    """Publish the exact daily aggregate as one sorted headered CSV file."""
    write_csv(daily, folder, order_by=DAILY_KEYS)


def write_device(device: DataFrame, folder: str) -> None:
    write_csv(device, folder, order_by=DEVICE_KEYS)


def write_summary(summary_rows: DataFrame, folder: str) -> None:
    """``summary_rows`` carries ``_position``; rows are written in that order."""
    write_csv(summary_rows, folder, order_by=("_position",), drop=("_position",))


def run_reports(spark: SparkSession, sales: str | DataFrame, events: str | DataFrame, output_dir: str,
                at: int | None = None, run_id: str | None = None, resume: bool = False,
                input_format: str = "parquet",
                multi_line: bool = True) -> dict[str, DataFrame]:
    """Run the three reports and return them as read back from the output.

    Inputs are paths, read with their declared schemas, or frames with these
    columns; each is scanned once.  Each
    aggregate is computed once and kept cached for its two consumers,
    its report file and the summary.  For CSV inputs ``multi_line`` is
    passed to ``read_csv``.  Returns a dict with keys
    ``daily_sales_summary``, ``device_analysis`` and ``summary_report``.
    """
    root = output_dir.rstrip("/")
    if run_id is not None:
        root = f"{root}/run={run_id}"
        started = int(time.time()) if at is None else at
        at = int(remembered(spark, f"{root}/started_at", str(started), again=resume))
    folders = {name: f"{root}/{name}" for name in
               (DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, SUMMARY_FOLDER)}

    def done(name: str) -> bool:
        return resume and is_complete(spark, folders[name])

    def load(table: str | DataFrame, schema: T.StructType) -> DataFrame:
        return table if isinstance(table, DataFrame) else read_table(spark, table, schema, input_format, multi_line)

    with ExitStack() as stack:
        if done(DAILY_SALES_FOLDER):
            daily = read_report(spark, folders[DAILY_SALES_FOLDER], DAILY_WRITTEN_SCHEMA)
        else:
            daily = stack.enter_context(cached(daily_sales_exact(load(sales, SALES_SCHEMA))))
            write_daily(daily, folders[DAILY_SALES_FOLDER])
        if done(DEVICE_ANALYSIS_FOLDER):
            device = read_report(spark, folders[DEVICE_ANALYSIS_FOLDER], DEVICE_ANALYSIS_SCHEMA)
        else:
            device = stack.enter_context(cached(device_analysis_unsorted(load(events, EVENTS_SCHEMA))))
            write_device(device, folders[DEVICE_ANALYSIS_FOLDER])
        if not done(SUMMARY_FOLDER):
            write_summary(summary(daily, device, at, order_col="_position"), folders[SUMMARY_FOLDER])

    return {
        DAILY_SALES_FOLDER: read_report(spark, folders[DAILY_SALES_FOLDER], DAILY_SALES_SCHEMA),
        DEVICE_ANALYSIS_FOLDER: read_report(spark, folders[DEVICE_ANALYSIS_FOLDER],
                                            DEVICE_ANALYSIS_SCHEMA),
        SUMMARY_FOLDER: read_report(spark, folders[SUMMARY_FOLDER], SUMMARY_SCHEMA),
    }
