"""Who uses the site: very active users, and audiences that device types share."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.frequent import frequent_values

DEVICE_TYPES = ("desktop", "mobile", "smart_tv", "tablet")
#: A summary keeps up to 2 ** 14 users (128 kB); below that it is exact, above it is off by about 1%.
SUMMARY_BITS = 14


def heavy_users(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Users with at least ``share`` of all events, such as monitoring accounts and robots."""
    return frequent_values(events, "user_id", share).withColumnRenamed("row_count", "event_count")


def store_audiences(events: DataFrame, folder: str, bits: int = SUMMARY_BITS) -> None:
    """Write one mergeable summary of the users per day and device type, replacing earlier ones."""
    device = F.lower(F.trim("device_type")).alias("device_type")
    (events.where(F.col("user_id").isNotNull()).groupBy(F.to_date("timestamp").alias("event_date"), device)
     .agg(F.theta_sketch_agg("user_id", bits).alias("users")).write.mode("overwrite").parquet(folder))


def audience_overlap(spark: SparkSession, folder: str, first_day: datetime.date | None = None,
                     last_day: datetime.date | None = None, devices: Sequence[str] = DEVICE_TYPES,
                     bits: int = SUMMARY_BITS) -> DataFrame:
    """For each two device types, the users of the period on each and on both, from the summaries in ``folder``.

    Both days belong to the period.  The error of ``both_users`` follows the
    size of the larger audience, not its own.
    """
    days = spark.read.parquet(folder)
    if first_day is not None:
        days = days.where(F.col("event_date") >= F.lit(first_day))
    if last_day is not None:
        days = days.where(F.col("event_date") <= F.lit(last_day))
    merged = days.agg(*(F.theta_union_agg(F.when(F.col("device_type") == d, F.col("users")), bits).alias(d) for d in devices))
    users = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))
    pairs = [F.struct(F.lit(a).alias("first_device"), F.lit(b).alias("second_device"), users(F.col(a)).alias("first_users"),
                      users(F.col(b)).alias("second_users"), users(F.theta_intersection(a, b)).alias("both_users"))
             for a, b in combinations(devices, 2)]
    return merged.select(F.inline(F.array(*pairs)))


# The default result in SQL, for checking the plan against an independent engine.
HEAVY_USERS_SQL = """
SELECT user_id, COUNT(*) AS event_count FROM user_events WHERE user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM user_events)
"""
