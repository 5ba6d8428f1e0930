"""Jobs for further cuts of the sales and event inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.arrival import with_arrival_order
from tidewater.plans import reports as R
from tidewater.plans import audiences, rollups, trends, visits
from tidewater.plans.cleaning import clean_sales
from tidewater.plans.importance import page_importance as importance
from tidewater.plans.page_sets import frequent_page_sets as page_sets
from tidewater.plans.prices import price_quantiles as quartiles
from tidewater.plans.prices import store_price_summaries
from tidewater.plans.repair import repair_events
from tidewater.plans.unusual import unusual_sales_days as unusual_days
from tidewater.session import new_work_dir
from tidewater.sources.tables import sales_records, user_events


def region_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.region_sales_totals(R.daily_sales_exact(sales_records(spark, data_dir)))


def date_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.date_sales_totals(R.daily_sales_exact(sales_records(spark, data_dir)))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.product_daily_sales(sales_records(spark, data_dir))


def rep_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rep_sales_totals(sales_records(spark, data_dir))


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.product_sales_totals(sales_records(spark, data_dir))


def sale_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.sale_line_revenue(sales_records(spark, data_dir))


def page_event_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.page_event_analysis(user_events(spark, data_dir))


def daily_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_device_activity(user_events(spark, data_dir))


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.user_activity_counts(user_events(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.session_event_counts(user_events(spark, data_dir))


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.event_type_totals(user_events(spark, data_dir))


def device_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.device_user_counts(user_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_active_users(user_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_active_users_approx(user_events(spark, data_dir))


def device_analysis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.device_analysis_approx(user_events(spark, data_dir))


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.distinct_users_approx(user_events(spark, data_dir))


def page_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.page_unique_users_approx(user_events(spark, data_dir))


def distinct_users_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    events = user_events(spark, data_dir)
    return rollups.distinct_users_overall(events, R.device_analysis_unsorted(events))


def repeated_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.repeated_input_rows(sales_records(spark, data_dir), user_events(spark, data_dir))


def event_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per lateness bucket, in the table's arrival (row) order."""
    return rollups.event_arrival_lateness(with_arrival_order(user_events(spark, data_dir)))


def sales_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per lateness bucket, in the table's arrival (row) order."""
    return rollups.sales_arrival_lateness(with_arrival_order(sales_records(spark, data_dir)))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.region_name_variants(sales_records(spark, data_dir))


def rep_home_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rep_home_regions(sales_records(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.session_durations(user_events(spark, data_dir))


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_products_per_day(sales_records(spark, data_dir))


def region_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per region next to the week before."""
    return trends.region_weekly_trend(R.daily_sales_exact(sales_records(spark, data_dir)))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type the sessions that view, then click, then order."""
    return trends.session_funnel(user_events(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in each week, how many are active again later."""
    return trends.weekly_user_retention(user_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page to another within a session."""
    return trends.page_transitions(user_events(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the page of the user's latest click before it."""
    return visits.order_attribution(user_events(spark, data_dir))


def inferred_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits rebuilt from the pauses between each user's events."""
    return visits.inferred_sessions(user_events(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str, first_day: datetime.date | None = None,
                    last_day: datetime.date | None = None) -> DataFrame:
    """Store the daily price summaries, then answer a period from them."""
    folder = f"{new_work_dir(spark, 'prices')}/price_summaries"
    store_price_summaries(sales_records(spark, data_dir), folder)
    return quartiles(spark, folder, first_day, last_day)


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sales table and return it as written."""
    folder = f"{new_work_dir(spark, 'clean')}/sales_records"
    clean_sales(sales_records(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table with missing users and sessions filled in, and return it as written."""
    folder = f"{new_work_dir(spark, 'repair')}/user_events"
    repair_events(user_events(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by the visits that lead to them, directly and through other pages."""
    return importance(user_events(spark, data_dir))


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report with subtotals per date, per region and overall."""
    return rollups.report_subtotals(R.daily_sales_exact(sales_records(spark, data_dir)))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least a thousandth of all events."""
    return audiences.heavy_users(user_events(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str, first_day: datetime.date | None = None,
                     last_day: datetime.date | None = None) -> DataFrame:
    """Store the daily audiences, then compare the device types' users of a period."""
    folder = f"{new_work_dir(spark, 'audiences')}/audiences"
    audiences.store_audiences(user_events(spark, data_dir), folder)
    return audiences.audience_overlap(spark, folder, first_day, last_day)


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of pages that many sessions visited together."""
    return page_sets(user_events(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's revenue is far from its usual one."""
    return unusual_days(R.daily_sales_exact(sales_records(spark, data_dir)))
