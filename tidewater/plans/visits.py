"""What visitors do over time: visits without session ids, what leads to orders, carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import wall_clock_instant
from tidewater.operators.earlier import latest_earlier, wall_clock_hour
from tidewater.operators.spread import spread

PAUSE = "INTERVAL 30 MINUTES"
_HOUR_MICROS = 3_600_000_000


def order_attribution(events: DataFrame) -> DataFrame:
    """Every order event with the user's latest click on a page strictly before it.

    Of several clicks at that time, the first page in code-point order counts.
    """
    kind = F.lower(F.trim("event_type"))
    orders = events.where(kind == "order").select("user_id", "timestamp", "session_id", "device_type")
    clicks = (events.where((kind == "click") & F.col("user_id").isNotNull() & F.col("page").isNotNull())
              .groupBy("user_id", "timestamp").agg(F.min("page").alias("page")).withColumn("is_click", F.lit(True)))
    # At the same time, orders stand before clicks and so do not see them.
    both = orders.where(F.col("user_id").isNotNull()).withColumn("is_click", F.lit(False)).unionByName(
        clicks, allowMissingColumns=True)
    click = F.when(F.col("is_click"), F.struct("timestamp", "page"))
    known = latest_earlier(both, ["user_id"], wall_clock_hour("timestamp"), ["timestamp", "is_click"], click, "click")
    unknown = orders.where(F.col("user_id").isNull()).withColumn("click", F.lit(None).cast(known.schema["click"].dataType))
    return known.where(~F.col("is_click")).select(*unknown.columns).union(unknown).select(
        "user_id", F.col("timestamp").alias("order_time"), "session_id", "device_type",
        F.col("click.timestamp").alias("click_time"), F.col("click.page").alias("click_page"))


def inferred_sessions(events: DataFrame) -> DataFrame:
    """Each user's events as visits, which end where more than 30 minutes pass without an event.

    Events are shuffled once, by user and hour, and cut at the pauses within
    the hour.  One row an hour then tells whether the hour's first part goes
    on with a visit from before, so a user who never pauses is spread over
    many tasks.
    """
    timed = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "timestamp", wall_clock_hour("timestamp").alias("hour"))
    hourly = spread(timed, "user_id", "hour", rows=events.count())
    in_hour = Window.partitionBy("user_id", "hour").orderBy("timestamp")
    paused = lambda time, before: F.expr(f"{before} IS NULL OR {time} > {before} + {PAUSE}")
    parts = (hourly.withColumn("previous", F.lag("timestamp").over(in_hour))
             .withColumn("part", F.max(F.when(paused("timestamp", "previous"), F.col("timestamp"))).over(in_hour))
             .groupBy("user_id", "hour", "part", "session_id").agg(F.max("timestamp").alias("end"), F.count("*").alias("n")))

    of_user = Window.partitionBy("user_id").orderBy("hour")
    hours = (parts.groupBy("user_id", "hour").agg(F.min("part").alias("first"), F.max("part").alias("last"), F.max("end").alias("end"))
             .withColumn("previous", F.lag("end").over(of_user)).withColumn("starts", paused("first", "previous")))
    begun = F.when(F.col("starts") | (F.col("last") > F.col("first")), F.col("last"))
    running = F.last(begun, ignorenulls=True).over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("user_id", "hour", "first", F.when(~F.col("starts"), running).alias("running"))
    start = F.when(F.col("part") == F.col("first"), F.coalesce("running", "part")).otherwise(F.col("part"))
    return parts.join(hours, ["user_id", "hour"]).groupBy("user_id", start.alias("visit_start")).agg(
        F.max("end").alias("visit_end"), F.sum("n").alias("event_count"),
        F.sum(F.when(F.col("session_id").isNull(), F.col("n")).otherwise(0)).alias("unlabelled_events"),
        F.count_distinct("session_id").alias("labelled_sessions"))


def cart_steps(events: DataFrame) -> DataFrame:
    """Known users' distinct cart visits and orders ``(user_id, timestamp, is_visit)``."""
    known = events.where(F.col("user_id").isNotNull())
    visits = known.where("page = 'cart'").select("user_id", "timestamp", F.lit(True).alias("is_visit"))
    orders = known.where(F.lower(F.trim("event_type")) == "order").select("user_id", "timestamp", F.lit(False).alias("is_visit"))
    return visits.union(orders).distinct()


def unfinished_orders(steps: DataFrame) -> DataFrame:
    """Cart visits that no order of the user follows within 30 minutes, from ``cart_steps``."""
    # Backwards in time, the latest earlier order is the next one.  Orders at the time of the visit count.
    back = steps.distinct().withColumn("back", -F.unix_micros(wall_clock_instant("timestamp")))
    order = F.when(~F.col("is_visit"), F.col("timestamp"))
    found = latest_earlier(back, ["user_id"], F.floor(F.col("back") / _HOUR_MICROS), ["back", "is_visit"], order, "next_order")
    unfinished = f"is_visit AND (next_order IS NULL OR next_order > timestamp + {PAUSE})"
    return found.where(unfinished).select("user_id", F.col("timestamp").alias("cart_time"))


# The same results in SQL, for checking the plans against an independent engine.
ORDER_ATTRIBUTION_SQL = """
WITH clicks AS (
  SELECT user_id AS u, timestamp AS t, MIN(page) AS p FROM user_events
  WHERE lower(trim(event_type, ' ')) = 'click' AND user_id IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2
), orders AS (SELECT * FROM user_events WHERE lower(trim(event_type, ' ')) = 'order')
SELECT o.user_id, o.timestamp AS order_time, o.session_id, o.device_type, c.t AS click_time, c.p AS click_page
FROM orders o ASOF LEFT JOIN clicks c ON o.user_id = c.u AND o.timestamp > c.t
"""

INFERRED_SESSIONS_SQL = """
WITH e AS (
  SELECT *, LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS p FROM user_events WHERE user_id IS NOT NULL
), v AS (
  SELECT *, SUM(CASE WHEN p IS NULL OR timestamp > p + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS k FROM e
)
SELECT user_id, MIN(timestamp) AS visit_start, MAX(timestamp) AS visit_end, COUNT(*) AS event_count,
       COUNT(*) - COUNT(session_id) AS unlabelled_events, COUNT(DISTINCT session_id) AS labelled_sessions
FROM v GROUP BY user_id, k
"""

UNFINISHED_ORDERS_SQL = """
SELECT DISTINCT c.user_id, c.timestamp AS cart_time FROM user_events c
WHERE c.page = 'cart' AND c.user_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM user_events o WHERE o.user_id = c.user_id AND lower(trim(o.event_type, ' ')) = 'order'
    AND o.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 30 MINUTE)
"""
