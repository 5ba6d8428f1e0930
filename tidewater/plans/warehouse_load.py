"""Loading landed files into the SQL warehouse, with the reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.cache import cached
from tidewater.plans import reports as R
from tidewater.plans.ingest import checked_once, require_files
from tidewater.plans.landing import rejected_rows, valid_rows
from tidewater.plans.warehouse import publish
from tidewater.schemas import DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, SUMMARY_FOLDER
from tidewater.sources.fs import refuse_overlap

SALES_TABLE, EVENTS_TABLE, REJECTED_TABLE = "sales_data", "user_events", "rejected_records"
TABLES = [SALES_TABLE, EVENTS_TABLE, REJECTED_TABLE, DAILY_SALES_FOLDER, DEVICE_ANALYSIS_FOLDER, SUMMARY_FOLDER]


def load_warehouse(spark: SparkSession, lines: DataFrame, location: str, landing_area: str | None = None,
                   at: int | None = None) -> list[str]:
    """Create or replace the six ``TABLES`` from landed ``lines``; return their names.

    Valid records go to one table per kind, all others to one of rejected
    records, and the three reports are built from the tables.  The files of
    the tables lie under ``location``.  ``landing_area`` is the folder that
    the lines were read from, if any; it must hold files of both kinds and
    lie apart from ``location``.
    """
    if landing_area is not None:
        refuse_overlap(spark, landing_area, location)
        for kind in ("sales", "events"):
            require_files(lines, kind, landing_area)
    put = lambda rows, name: publish(rows, name, f"{location.rstrip('/')}/{name}")
    with checked_once(spark, lines, "sales") as sales, checked_once(spark, lines, "events") as events:
        sales_table = put(valid_rows(sales, "sales"), SALES_TABLE)
        events_table = put(valid_rows(events, "events"), EVENTS_TABLE)
        put(rejected_rows(sales).unionByName(rejected_rows(events)), REJECTED_TABLE)
    with (cached(R.daily_sales_exact(sales_table)) as daily,
          cached(R.device_analysis_unsorted(events_table)) as device):
        put(R.publish_daily(daily), DAILY_SALES_FOLDER)
        put(device, DEVICE_ANALYSIS_FOLDER)
        put(R.summary(daily, device, at), SUMMARY_FOLDER)
    return TABLES
