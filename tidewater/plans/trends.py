"""How sales, sessions and users develop: weekly trends, funnels, retention and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import to_double
from tidewater.operators import spread


def region_weekly_trend(daily: DataFrame) -> DataFrame:
    """Per week and region the revenue, that of the week before, and the change.

    ``daily`` is the exact daily aggregate.  Weeks start on Monday.  A week
    without a row of the region is a gap, and is not bridged.
    """
    weeks = (daily.groupBy(F.trunc("date", "week").alias("week_start"), "region")
             .agg(F.sum("total_revenue").alias("revenue")))
    earlier = Window.partitionBy("region").orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    weeks = weeks.withColumn("previous", F.when(follows, F.lag("revenue").over(earlier)))
    return weeks.select("week_start", "region", to_double("revenue").alias("total_revenue"),
                        to_double("previous").alias("previous_revenue"),
                        to_double(F.col("revenue") - F.col("previous")).alias("revenue_change"))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per device type the sessions that view, then click, then order.

    Repeated events are dropped first; what is left of a session is small.
    Events without a session only tell which device types there are.
    """
    kind = F.lower(F.trim("event_type"))
    steps = events.where(F.col("session_id").isNotNull()).select(
        "device_type", "session_id", F.when(kind.isin("view", "click", "order"), kind).alias("kind"),
        F.col("timestamp").alias("at")).distinct()
    session = Window.partitionBy("device_type", "session_id")
    first = lambda name, after=None: F.min(F.when(
        (F.col("kind") == name) & (F.lit(True) if after is None else F.col("at") >= F.col(after)), F.col("at"))).over(session)
    steps = (steps.withColumn("viewed", first("view")).withColumn("clicked", first("click", "viewed"))
             .withColumn("ordered", first("order", "clicked")))
    reached = ("viewed", "clicked", "ordered")
    sessions = steps.select("device_type", "session_id", *(F.col(c).isNotNull().alias(c) for c in reached)).distinct()
    devices = events.select("device_type", F.lit(None).cast("string").alias("session_id"), *(F.lit(False).alias(c) for c in reached)).distinct()
    return sessions.union(devices).groupBy("device_type").agg(
        F.count("session_id").alias("sessions"), *(F.count_if(c).alias(c) for c in reached))


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks later, the users active again."""
    active = (events.where(F.col("user_id").isNotNull())
              .select("user_id", F.trunc(F.to_date("timestamp"), "week").alias("week")).distinct())
    active = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = active.groupBy("cohort_week", later).agg(F.count("*").alias("active_users"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", everyone.alias("cohort_users"), "active_users")


def page_moves(events: DataFrame) -> DataFrame:
    """Every move from one page to another within a session.

    A session's path is its distinct (time, page) pairs in order.  Each day
    of a session is put in order by itself, and the days are then linked by
    their first and last pages, so a session that never ends is not sorted
    in one task.  Events are shuffled once, by session and day.
    """
    steps = events.where(F.col("session_id").isNotNull() & F.col("page").isNotNull()).select(
        "session_id", F.to_date("timestamp").alias("day"), F.struct("timestamp", "page").alias("step"))
    steps = spread(steps, "session_id", "day", rows=events.count()).distinct()
    before = F.lag("step.page").over(Window.partitionBy("session_id", "day").orderBy("step"))
    within = steps.select("session_id", before.alias("from_page"), F.col("step.page").alias("to_page"))
    days = steps.groupBy("session_id", "day").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    day_before = F.lag("last.page").over(Window.partitionBy("session_id").orderBy("day"))
    between = days.select("session_id", day_before.alias("from_page"), F.col("first.page").alias("to_page"))
    return within.union(between).where("from_page <> to_page")


def page_transitions(events: DataFrame) -> DataFrame:
    """Per pair of pages the moves from one to the other within a session, and the sessions with one."""
    return (page_moves(events).groupBy("from_page", "to_page", "session_id").agg(F.count("*").alias("moves"))
            .groupBy("from_page", "to_page").agg(F.sum("moves").alias("move_count"), F.count("*").alias("session_count")))


# The same results in SQL, for checking the plans against an independent engine.
REGION_WEEKLY_TREND_SQL = """
WITH daily AS (
  SELECT date, region, ROUND(SUM(quantity * price), 2) AS r FROM sales_records GROUP BY date, region
), weekly AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS w, region, SUM(r) AS r FROM daily GROUP BY 1, 2
)
SELECT a.w AS week_start, a.region, CAST(a.r AS DOUBLE) AS total_revenue, CAST(b.r AS DOUBLE) AS previous_revenue,
       CAST(a.r - b.r AS DOUBLE) AS revenue_change
FROM weekly a LEFT JOIN weekly b ON b.region IS NOT DISTINCT FROM a.region AND b.w = a.w - 7
"""

SESSION_FUNNEL_SQL = """
WITH e AS (
  SELECT device_type AS d, session_id AS s, lower(trim(event_type)) AS k, timestamp AS t FROM user_events
), v AS (SELECT d, s, MIN(t) AS t FROM e WHERE k = 'view' AND s IS NOT NULL GROUP BY d, s),
c AS (SELECT e.d, e.s, MIN(e.t) AS t FROM e JOIN v ON e.s = v.s AND e.d IS NOT DISTINCT FROM v.d
      WHERE e.k = 'click' AND e.t >= v.t GROUP BY e.d, e.s),
o AS (SELECT DISTINCT e.d, e.s FROM e JOIN c ON e.s = c.s AND e.d IS NOT DISTINCT FROM c.d WHERE e.k = 'order' AND e.t >= c.t)
SELECT d AS device_type, COUNT(DISTINCT s) AS sessions,
       (SELECT COUNT(*) FROM v WHERE v.d IS NOT DISTINCT FROM e.d) AS viewed,
       (SELECT COUNT(*) FROM c WHERE c.d IS NOT DISTINCT FROM e.d) AS clicked,
       (SELECT COUNT(*) FROM o WHERE o.d IS NOT DISTINCT FROM e.d) AS ordered
FROM e GROUP BY d
"""

WEEKLY_USER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id AS u, CAST(date_trunc('week', timestamp) AS DATE) AS w FROM user_events WHERE user_id IS NOT NULL
), f AS (SELECT u, MIN(w) AS c FROM a GROUP BY u)
SELECT c AS cohort_week, CAST((w - c) // 7 AS INT) AS weeks_later,
       (SELECT COUNT(*) FROM f g WHERE g.c = f.c) AS cohort_users, COUNT(*) AS active_users
FROM a JOIN f USING (u) GROUP BY c, w
"""

PAGE_TRANSITIONS_SQL = """
WITH steps AS (
  SELECT DISTINCT session_id AS s, timestamp AS t, page AS p FROM user_events WHERE session_id IS NOT NULL AND page IS NOT NULL
), moves AS (SELECT s, LAG(p) OVER (PARTITION BY s ORDER BY t, p) AS a, p AS b FROM steps)
SELECT a AS from_page, b AS to_page, COUNT(*) AS move_count, COUNT(DISTINCT s) AS session_count
FROM moves WHERE a <> b GROUP BY a, b
"""

DEVICE_PREVIEW_SQL = """
SELECT device_type, event_type, COUNT(*) AS event_count, COUNT(DISTINCT user_id) AS unique_users,
       COUNT(DISTINCT session_id) AS unique_sessions
FROM user_events GROUP BY device_type, event_type
ORDER BY device_type NULLS FIRST, event_type NULLS FIRST LIMIT 20
"""
