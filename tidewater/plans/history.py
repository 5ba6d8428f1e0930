"""A history of every user that new events are folded into without reading earlier events.

The history is a table cut into buckets by user.  New events are added up per
user, which makes them small, and only those sums are sent to the buckets: the
history itself, which grows with all users ever seen, is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.warehouse import publish

#: Suits up to some hundred million users; a bucket should stay below about 1 GB.
BUCKETS = 64


def user_history(events: DataFrame) -> DataFrame:
    """Each known user's first and latest event with its page, and the number of events.

    Of several pages at that time, the first counts for the first event and the
    last for the latest one, in code-point order with a missing page first.
    """
    moment = F.struct("timestamp", "page")
    ends = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(moment).alias("first"), F.max(moment).alias("latest"), F.count("*").alias("event_count"))
    return _flat(ends)


def _flat(ends: DataFrame) -> DataFrame:
    return ends.select("user_id", *(F.col(f"{end}.{field}").alias(f"{end}_{name}") for end in ("first", "latest")
                                    for field, name in (("timestamp", "time"), ("page", "page"))), "event_count")


def start_history(events: DataFrame, name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Publish the history of ``events`` as table ``name`` with its files in ``path``; return it."""
    return publish(user_history(events).repartition(buckets, "user_id"), name, path, bucket_by="user_id", buckets=buckets)


def merged_history(history: DataFrame, events: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``history`` with ``events`` added, whether they are later or earlier than those it holds."""
    new = user_history(events).repartition(buckets, "user_id")
    old_end = lambda side, end: F.when(F.col(f"{side}.user_id").isNotNull(), F.struct(
        F.col(f"{side}.{end}_time").alias("timestamp"), F.col(f"{side}.{end}_page").alias("page")))
    both = history.alias("old").join(new.alias("new"), F.col("old.user_id") == F.col("new.user_id"), "full")
    count = lambda side: F.coalesce(F.col(f"{side}.event_count"), F.lit(0))
    return _flat(both.select(
        F.coalesce("old.user_id", "new.user_id").alias("user_id"),
        F.least(old_end("old", "first"), old_end("new", "first")).alias("first"),
        F.greatest(old_end("old", "latest"), old_end("new", "latest")).alias("latest"),
        (count("old") + count("new")).alias("event_count")))


def fold_in_events(spark: SparkSession, name: str, events: DataFrame, new_name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Publish table ``name`` with ``events`` added as ``new_name``, with its files in ``path``; return it.

    The earlier table stays as it was, so an update that stops halfway can be
    done over from it.  If ``name`` has another number of buckets, or none
    because it was reopened from its files, the result is the same, but its
    rows are shuffled once.
    """
    if new_name == name:
        raise ValueError(f"the new history needs another name than {name!r}")
    return publish(merged_history(spark.table(name), events, buckets), new_name, path, bucket_by="user_id", buckets=buckets)


# The history of all events in SQL, for checking the plan against an independent engine.
USER_HISTORY_SQL = """
SELECT user_id, MIN(timestamp) AS first_time, (ARRAY_AGG(page ORDER BY timestamp, page NULLS FIRST))[1] AS first_page,
       MAX(timestamp) AS latest_time, (ARRAY_AGG(page ORDER BY timestamp DESC, page DESC NULLS LAST))[1] AS latest_page,
       COUNT(*) AS event_count
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
"""
