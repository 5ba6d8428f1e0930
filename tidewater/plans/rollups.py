"""Further cuts of the sales and event inputs.

Roll-ups of the daily report (per region, per date, grand totals) are
computed from the daily aggregate, which has one row per (date, region)
and so is far smaller than the input.  Other cuts aggregate the input
directly with the same measures as the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    line_revenue,
    revenue_sum,
    round_money,
    to_double,
    wall_clock_instant,
)
from tidewater.operators.arrival import BLOCK_ROWS as ARRIVAL_BLOCK_ROWS
from tidewater.operators.arrival import latest_before
from tidewater.operators import (
    aggregate,
    approx_distinct,
    distinct_count,
    repeat_profile,
    row_count,
    rows,
    spread,
    sum_long,
)


def _sales_measures() -> dict:
    return dict(
        total_quantity=sum_long("quantity"),
        total_revenue=to_double(revenue_sum("quantity", "price")),
        transaction_count=rows(),
    )


def report_subtotals(daily: DataFrame) -> DataFrame:
    """The daily report with its subtotals per date, per region and overall, in one pass.

    ``level`` tells which rows are subtotals, because a null date or region is
    also a group of its own.  ``daily`` is the exact daily aggregate, so
    subtotals add up the rounded revenues that the report shows.
    """
    level = F.element_at(F.array(*map(F.lit, ("date and region", "date", "region", "overall"))), F.grouping_id().cast("int") + 1)
    totals = daily.cube("date", "region").agg(
        level.alias("level"), sum_long("total_quantity").alias("total_quantity"),
        to_double(F.sum("total_revenue")).alias("total_revenue"), sum_long("transaction_count").alias("transaction_count"))
    return totals.select("level", "date", "region", "total_quantity", "total_revenue", "transaction_count")


def region_sales_totals(daily: DataFrame) -> DataFrame:
    """Per region: quantity, summed rounded daily revenue, sale days, transactions.

    ``daily`` is the exact daily aggregate.  Each of its rows is one
    distinct date of the region (a null date included), so counting them
    gives the days with sales.
    """
    return aggregate(
        daily, ["region"],
        total_quantity=sum_long("total_quantity"),
        total_revenue=to_double(F.sum("total_revenue")),
        sale_days=rows(),
        transaction_count=sum_long("transaction_count"),
    )


def date_sales_totals(daily: DataFrame) -> DataFrame:
    """Per date across regions: quantity, summed rounded revenue, regions, transactions."""
    return aggregate(
        daily, ["date"],
        total_quantity=sum_long("total_quantity"),
        total_revenue=to_double(F.sum("total_revenue")),
        region_count=rows(),
        transaction_count=sum_long("transaction_count"),
    )


def region_quantity(daily: DataFrame) -> DataFrame:
    """Per region: the sum of the daily report's quantities."""
    return aggregate(daily, ["region"], total_quantity=sum_long("total_quantity"))


def product_daily_sales(sales: DataFrame) -> DataFrame:
    """Per (date, product): quantity, rounded revenue, transactions."""
    return aggregate(sales, ["date", "product"], **_sales_measures())


def rep_sales_totals(sales: DataFrame) -> DataFrame:
    """Per (region, sales_rep) over the whole input, revenue rounded once per pair."""
    return aggregate(sales, ["region", "sales_rep"], **_sales_measures())


def product_sales_totals(sales: DataFrame) -> DataFrame:
    """Per product over the whole period, revenue rounded once per product."""
    return aggregate(sales, ["product"], **_sales_measures())


def sale_line_revenue(sales: DataFrame) -> DataFrame:
    """Every sale line with its revenue, exact and rounded to cents, as doubles."""
    exact = line_revenue("quantity", "price")
    return sales.select(
        "date", "region", "product", "quantity", "price",
        to_double(exact).alias("revenue"),
        to_double(round_money(exact)).alias("rounded_revenue"),
    )


def _event_measures(*distincts: tuple[str, str]) -> dict:
    out = {"event_count": rows()}
    for name, column in distincts:
        out[name] = distinct_count(column)
    return out


def event_date(ts: str = "timestamp"):
    """Calendar date of a zone-less timestamp, as written."""
    return F.to_date(F.col(ts))


def page_event_analysis(events: DataFrame) -> DataFrame:
    """Per (page, event_type): events, distinct users, distinct sessions.

    Few users or sessions come back to a page, so the pairs are shuffled as
    they are and counted afterwards, users and sessions apart.  Memory then
    follows the size of a shuffle partition, not that of a file's split.
    """
    keys, total = ["page", "event_type"], events.count()

    def visitors(column: str) -> DataFrame:
        return spread(events.select(*keys, column), *keys, column, rows=total).groupBy(*keys, column).agg(rows().alias("n"))

    none = F.lit(0).cast("bigint")
    users = visitors("user_id").groupBy(*keys).agg(
        F.sum("n").alias("event_count"), F.count("user_id").alias("unique_users"), none.alias("unique_sessions"))
    sessions = visitors("session_id").groupBy(*keys).agg(
        none.alias("event_count"), none.alias("unique_users"), F.count("session_id").alias("unique_sessions"))
    return users.union(sessions).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("event_count", "unique_users", "unique_sessions")))


def daily_device_activity(events: DataFrame) -> DataFrame:
    """Per (event date, device_type): events, distinct users, distinct sessions."""
    dated = events.withColumn("event_date", event_date())
    return aggregate(dated, ["event_date", "device_type"],
                     **_event_measures(("unique_users", "user_id"), ("unique_sessions", "session_id")))


def user_activity_counts(events: DataFrame) -> DataFrame:
    """Per user (null for anonymous events): events, sessions, device types."""
    return aggregate(events, ["user_id"],
                     **_event_measures(("session_count", "session_id"), ("device_count", "device_type")))


def session_event_counts(events: DataFrame) -> DataFrame:
    """Per session (null as one row): events, distinct users, device types."""
    return aggregate(events, ["session_id"],
                     **_event_measures(("unique_users", "user_id"), ("device_count", "device_type")))


def event_type_totals(events: DataFrame) -> DataFrame:
    """Per event type over all devices: events, truly distinct users and sessions."""
    return aggregate(events, ["event_type"],
                     **_event_measures(("unique_users", "user_id"), ("unique_sessions", "session_id")))


def device_user_counts(events: DataFrame) -> DataFrame:
    """Per device type over all event types: events, distinct users and sessions."""
    return aggregate(events, ["device_type"],
                     **_event_measures(("unique_users", "user_id"), ("unique_sessions", "session_id")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per event date: distinct active users and events."""
    dated = events.withColumn("event_date", event_date())
    return aggregate(dated, ["event_date"], active_users=distinct_count("user_id"), event_count=rows())


def daily_active_users_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per event date: exact events and an estimate of distinct active users."""
    dated = events.withColumn("event_date", event_date())
    return aggregate(dated, ["event_date"], event_count=rows(),
                     approx_active_users=approx_distinct("user_id", rsd))


def device_analysis_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Device analysis with estimated unique users and sessions.

    One pass with a fixed-size sketch per group and no distinct rewrite:
    no row expansion and no shuffle of (key, value) pairs.
    """
    return aggregate(events, ["device_type", "event_type"], event_count=rows(),
                     unique_users=approx_distinct("user_id", rsd),
                     unique_sessions=approx_distinct("session_id", rsd))


def distinct_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact events and estimated distinct users and sessions."""
    return events.agg(rows().alias("event_count"),
                      approx_distinct("user_id", rsd).alias("approx_users"),
                      approx_distinct("session_id", rsd).alias("approx_sessions"))


def page_unique_users_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per page: exact events and estimated distinct users."""
    return aggregate(events, ["page"], event_count=rows(),
                     approx_users=approx_distinct("user_id", rsd))


def distinct_users_overall(events: DataFrame, device: DataFrame) -> DataFrame:
    """One row: true distinct users and sessions, and the per-group user sum.

    ``device`` is the device analysis of ``events``.  The two one-row
    aggregates are stacked and folded with ``max`` (each column is set in
    only one of them), which avoids a join.
    """
    overall = events.agg(
        distinct_count("user_id").alias("distinct_users"),
        distinct_count("session_id").alias("distinct_sessions"),
        F.lit(None).cast("bigint").alias("summed_group_users"),
    )
    grouped = device.agg(
        F.lit(None).cast("bigint").alias("distinct_users"),
        F.lit(None).cast("bigint").alias("distinct_sessions"),
        sum_long("unique_users").alias("summed_group_users"),
    )
    both = overall.unionByName(grouped)
    return both.agg(*[F.max(c).alias(c) for c in ("distinct_users", "distinct_sessions",
                                                  "summed_group_users")])


def loaded_row_counts(sales: DataFrame, events: DataFrame) -> DataFrame:
    """One row per input with the number of rows read."""
    return (row_count(sales).select(F.lit("sales_records").alias("input_name"), "row_count")
            .unionByName(row_count(events).select(F.lit("user_events").alias("input_name"),
                                                  "row_count")))


def repeated_input_rows(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Per input: rows, distinct rows and exact repeats."""
    cols = ["input_name", "row_count", "distinct_rows", "repeated_rows"]
    return (repeat_profile(sales).withColumn("input_name", F.lit("sales_records")).select(*cols)
            .unionByName(repeat_profile(events).withColumn("input_name", F.lit("user_events"))
                         .select(*cols)))


# Reference SQL for the cuts above, for checking them against an
# independent engine over the same tables.
_DAILY = """daily AS (
  SELECT date, region, SUM(quantity) AS q, ROUND(SUM(quantity * price), 2) AS r, COUNT(*) AS n
  FROM sales_records GROUP BY date, region
)"""

REPORT_SUBTOTALS_SQL = f"""
WITH {_DAILY}
SELECT CASE GROUPING(date, region) WHEN 0 THEN 'date and region' WHEN 1 THEN 'date' WHEN 2 THEN 'region' ELSE 'overall' END AS level,
       date, region, CAST(SUM(q) AS BIGINT) AS total_quantity, CAST(SUM(r) AS DOUBLE) AS total_revenue,
       CAST(SUM(n) AS BIGINT) AS transaction_count
FROM daily GROUP BY CUBE (date, region)
"""

REGION_SALES_TOTALS_SQL = f"""
WITH {_DAILY}
SELECT region, CAST(SUM(q) AS BIGINT) AS total_quantity, CAST(SUM(r) AS DOUBLE) AS total_revenue,
       COUNT(*) AS sale_days, CAST(SUM(n) AS BIGINT) AS transaction_count
FROM daily GROUP BY region
"""

DATE_SALES_TOTALS_SQL = f"""
WITH {_DAILY}
SELECT date, CAST(SUM(q) AS BIGINT) AS total_quantity, CAST(SUM(r) AS DOUBLE) AS total_revenue,
       COUNT(*) AS region_count, CAST(SUM(n) AS BIGINT) AS transaction_count
FROM daily GROUP BY date
"""

REGION_QUANTITY_TOTALS_SQL = """
SELECT region, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM sales_records GROUP BY region
"""


def _sales_cut_sql(*keys: str) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k}, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS transaction_count
FROM sales_records GROUP BY {k}
"""


PRODUCT_DAILY_SALES_SQL = _sales_cut_sql("date", "product")
REP_SALES_TOTALS_SQL = _sales_cut_sql("region", "sales_rep")
PRODUCT_SALES_TOTALS_SQL = _sales_cut_sql("product")

SALE_LINE_REVENUE_SQL = """
SELECT date, region, product, quantity, price,
       CAST(quantity * price AS DOUBLE) AS revenue,
       CAST(ROUND(quantity * price, 2) AS DOUBLE) AS rounded_revenue
FROM sales_records
"""


def _event_cut_sql(keys: str, select_keys: str, d1: tuple[str, str], d2: tuple[str, str]) -> str:
    return f"""
SELECT {select_keys}, COUNT(*) AS event_count,
       COUNT(DISTINCT {d1[1]}) AS {d1[0]}, COUNT(DISTINCT {d2[1]}) AS {d2[0]}
FROM user_events GROUP BY {keys}
"""


PAGE_EVENT_ANALYSIS_SQL = _event_cut_sql("page, event_type", "page, event_type",
                                         ("unique_users", "user_id"), ("unique_sessions", "session_id"))
DAILY_DEVICE_ACTIVITY_SQL = _event_cut_sql(
    "CAST(timestamp AS DATE), device_type", "CAST(timestamp AS DATE) AS event_date, device_type",
    ("unique_users", "user_id"), ("unique_sessions", "session_id"))
USER_ACTIVITY_COUNTS_SQL = _event_cut_sql("user_id", "user_id",
                                          ("session_count", "session_id"), ("device_count", "device_type"))
SESSION_EVENT_COUNTS_SQL = _event_cut_sql("session_id", "session_id",
                                          ("unique_users", "user_id"), ("device_count", "device_type"))
EVENT_TYPE_TOTALS_SQL = _event_cut_sql("event_type", "event_type",
                                       ("unique_users", "user_id"), ("unique_sessions", "session_id"))
DEVICE_USER_COUNTS_SQL = _event_cut_sql("device_type", "device_type",
                                        ("unique_users", "user_id"), ("unique_sessions", "session_id"))

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timestamp AS DATE) AS event_date, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS event_count
FROM user_events GROUP BY CAST(timestamp AS DATE)
"""

DISTINCT_USERS_OVERALL_SQL = """
SELECT (SELECT COUNT(DISTINCT user_id) FROM user_events) AS distinct_users,
       (SELECT COUNT(DISTINCT session_id) FROM user_events) AS distinct_sessions,
       (SELECT CAST(SUM(u) AS BIGINT) FROM (
          SELECT COUNT(DISTINCT user_id) AS u FROM user_events GROUP BY device_type, event_type))
         AS summed_group_users
"""

LOADED_ROW_COUNTS_SQL = """
SELECT 'sales_records' AS input_name, COUNT(*) AS row_count FROM sales_records
UNION ALL SELECT 'user_events', COUNT(*) FROM user_events
"""

REPEATED_INPUT_ROWS_SQL = """
SELECT 'sales_records' AS input_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_records)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_records)) AS repeated_rows
FROM sales_records
UNION ALL
SELECT 'user_events', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_events)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_events))
FROM user_events
"""

SALES_ROWS_SQL = "SELECT date, region, product, quantity, price, sales_rep FROM sales_records"
EVENT_ROWS_SQL = "SELECT user_id, event_type, timestamp, page, session_id, device_type FROM user_events"

LINE_REVENUE_SQL = """
SELECT date, region, CAST(quantity * price AS DOUBLE) AS revenue FROM sales_records
"""

ROUNDED_FEE_SQL = """
SELECT date, region, CAST(ROUND(price * 0.075, 2) AS DOUBLE) AS fee FROM sales_records
"""

METRIC_STRINGS_SQL = """
SELECT date, region, CAST(CAST(SUM(quantity) AS BIGINT) AS VARCHAR) AS quantity,
       CAST(CAST(ROUND(SUM(quantity * price), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS revenue
FROM sales_records GROUP BY date, region
"""

SALES_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM sales_records"

DAILY_QUANTITY_SQL = """
SELECT date, region, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM sales_records GROUP BY date, region
"""

DAILY_REVENUE_SQL = """
SELECT date, region, CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS total_revenue
FROM sales_records GROUP BY date, region
"""

DEVICE_EVENT_COUNTS_SQL = """
SELECT device_type, event_type, COUNT(*) AS event_count FROM user_events GROUP BY device_type, event_type
"""

DEVICE_DISTINCT_COUNTS_SQL = """
SELECT device_type, event_type, COUNT(DISTINCT user_id) AS unique_users,
       COUNT(DISTINCT session_id) AS unique_sessions
FROM user_events GROUP BY device_type, event_type
"""

DAILY_PREVIEW_SQL = """
SELECT date, region,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(quantity * price), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS transaction_count
FROM sales_records
GROUP BY date, region
ORDER BY date NULLS FIRST, region NULLS FIRST
LIMIT 5
"""

SCANNED_SALES_SQL = """
SELECT date, region, product, quantity, CAST(price AS DOUBLE) AS price, sales_rep FROM sales_records
"""


def event_arrival_lateness(events: DataFrame, block_rows: int | None = None) -> DataFrame:
    """How late events arrive, in buckets, to size a stream's lateness allowance.

    ``events`` must carry its arrival order (see ``with_arrival_order``).
    An event is late by how far its time lies behind the latest event time
    that arrived before it.  Buckets: ``in_order`` (not behind), ``minutes``
    (under an hour), ``hours`` (under a day), ``days``.  One row per bucket
    with events, their count and the largest lateness in whole seconds.
    """
    timed = events.select("_file", "_row",
                          F.unix_micros(wall_clock_instant("timestamp")).alias("t"))
    marked = latest_before(timed, "t", block_rows or ARRIVAL_BLOCK_ROWS)
    behind = F.coalesce(F.greatest(F.col("latest_before") - F.col("t"), F.lit(0)), F.lit(0))
    seconds = F.floor(behind / 1_000_000).cast("bigint")
    bucket = (F.when(behind == 0, "in_order")
              .when(seconds < 3600, "minutes")
              .when(seconds < 86400, "hours")
              .otherwise("days"))
    return (marked.select(bucket.alias("lateness_bucket"), seconds.alias("s"))
            .groupBy("lateness_bucket")
            .agg(rows().alias("event_count"), F.max("s").alias("max_lateness_seconds")))


def sales_arrival_lateness(sales: DataFrame, block_rows: int | None = None) -> DataFrame:
    """How many days behind the feed's latest earlier sale date sale lines arrive.

    ``sales`` must carry its arrival order (see ``with_arrival_order``).
    Buckets: ``in_order`` (not behind), ``1_7_days``, ``8_30_days``,
    ``over_30_days``, and ``no_date`` for lines without a date (they do
    not move the feed's clock).  One row per bucket with lines, their
    count and the largest lateness in days.
    """
    dated = sales.select("_file", "_row", F.unix_date(F.col("date")).alias("d"))
    marked = latest_before(dated, "d", block_rows or ARRIVAL_BLOCK_ROWS)
    behind = F.coalesce(F.greatest(F.col("latest_before") - F.col("d"), F.lit(0)), F.lit(0))
    bucket = (F.when(F.col("d").isNull(), "no_date")
              .when(behind == 0, "in_order")
              .when(behind <= 7, "1_7_days")
              .when(behind <= 30, "8_30_days")
              .otherwise("over_30_days"))
    days = F.when(F.col("d").isNotNull(), behind).cast("bigint")
    return (marked.select(bucket.alias("lateness_bucket"), days.alias("b"))
            .groupBy("lateness_bucket")
            .agg(rows().alias("row_count"), F.max("b").alias("max_lateness_days")))


def region_name_variants(sales: DataFrame) -> DataFrame:
    """Raw region spellings per region name once case and outer spaces are ignored.

    The reports keep spellings apart, so ``'Lindmoor '`` and ``'lindmoor'``
    are separate groups; this lists every spelling with its rows so a
    team can see how much each variant carries.  Null stays null.
    """
    return (sales.groupBy("region").agg(rows().alias("row_count"))
            .select(F.lower(F.trim("region")).alias("region_name"), "region", "row_count"))


def rep_home_regions(sales: DataFrame) -> DataFrame:
    """Each sales rep's home region: where the rep has the most sale lines.

    Ties go to the region that sorts first (nulls first).  ``home_share``
    is the home region's share of the rep's lines.  Lines are counted per
    (rep, region) first, so each rep's ranking sees only a handful of rows.
    """
    pairs = sales.groupBy("sales_rep", "region").agg(rows().alias("lines"))
    by_rep = Window.partitionBy("sales_rep")
    ranked = Window.partitionBy("sales_rep").orderBy(F.col("lines").desc(),
                                                     F.col("region").asc_nulls_first())
    rep_region = pairs.select(
        "*", F.sum("lines").over(by_rep).alias("rep_lines"),
        F.count(F.lit(1)).over(by_rep).alias("region_count"),
        F.row_number().over(ranked).alias("_rank"))
    return rep_region.where(F.col("_rank") == 1).select(
        "sales_rep", F.col("region").alias("home_region"), F.col("lines").alias("home_lines"),
        F.col("rep_lines").cast("bigint").alias("rep_lines"), "region_count",
        (F.col("lines") / F.col("rep_lines")).alias("home_share"))


REGION_NAME_VARIANTS_SQL = """
SELECT lower(trim(region)) AS region_name, region, COUNT(*) AS row_count
FROM sales_records GROUP BY region
"""

REP_HOME_REGIONS_SQL = """
WITH pairs AS (
  SELECT sales_rep, region, COUNT(*) AS lines FROM sales_records GROUP BY sales_rep, region
), ranked AS (
  SELECT *, SUM(lines) OVER (PARTITION BY sales_rep) AS rep_lines,
         COUNT(*) OVER (PARTITION BY sales_rep) AS region_count,
         ROW_NUMBER() OVER (PARTITION BY sales_rep ORDER BY lines DESC, region ASC NULLS FIRST) AS rk
  FROM pairs
)
SELECT sales_rep, region AS home_region, lines AS home_lines, CAST(rep_lines AS BIGINT) AS rep_lines,
       region_count, CAST(lines AS DOUBLE) / rep_lines AS home_share
FROM ranked WHERE rk = 1
"""


def session_durations(events: DataFrame) -> DataFrame:
    """Every session's first and last event time, length in seconds, and events.

    Null ``session_id`` is one row (events without a session).  Times are
    zone-less, so the length is the difference of the written times.
    """
    seconds = (F.unix_micros(wall_clock_instant("last_event"))
               - F.unix_micros(wall_clock_instant("first_event"))) / F.lit(1_000_000)
    per_session = aggregate(events, ["session_id"],
                            first_event=F.min("timestamp"), last_event=F.max("timestamp"),
                            event_count=rows())
    return per_session.select("session_id", "first_event", "last_event",
                              seconds.cast("double").alias("duration_seconds"), "event_count")


def top_products_per_day(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue on each sale date.

    Revenue is each (date, product)'s exact total rounded to cents; ties go
    to the product that sorts first, and products without revenue rank
    last.  Sales are aggregated per (date, product) first, so each date's
    ranking sees one row per product.
    """
    daily = aggregate(sales, ["date", "product"],
                      revenue=revenue_sum("quantity", "price"), transaction_count=rows())
    ranked = Window.partitionBy("date").orderBy(F.col("revenue").desc_nulls_last(),
                                                F.col("product").asc_nulls_first())
    top = daily.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return top.select("date", "rank", "product", to_double("revenue").alias("revenue"),
                      "transaction_count")


SESSION_DURATIONS_SQL = """
SELECT session_id, MIN(timestamp) AS first_event, MAX(timestamp) AS last_event,
       CAST(epoch_us(MAX(timestamp)) - epoch_us(MIN(timestamp)) AS DOUBLE) / 1000000
         AS duration_seconds,
       COUNT(*) AS event_count
FROM user_events GROUP BY session_id
"""

TOP_PRODUCTS_PER_DAY_SQL = """
WITH daily AS (
  SELECT date, product, ROUND(SUM(quantity * price), 2) AS revenue, COUNT(*) AS transaction_count
  FROM sales_records GROUP BY date, product
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date
                               ORDER BY revenue DESC NULLS LAST, product ASC NULLS FIRST) AS rank
  FROM daily
)
SELECT date, rank, product, CAST(revenue AS DOUBLE) AS revenue, transaction_count
FROM ranked WHERE rank <= 5
"""
