"""Filling in users and sessions that events lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.earlier import running_sums, wall_clock_hour


def repair_events(events: DataFrame) -> DataFrame:
    """Every event, with a missing user or session filled in where only one is possible.

    A missing user is that of the event's session, if the session names one
    user only.  A missing session is the one that the user had under way at the
    event's time, if there was exactly one.  A session is under way from a
    user's first event in it to the last.  ``repaired`` says which was filled.
    """
    columns = [*events.columns, "repaired"]
    no_user, no_session = F.col("user_id").isNull(), F.col("session_id").isNull()
    untouched = events.where(no_user == no_session).withColumn("repaired", F.lit(None).cast("string"))

    owners = (events.where(~no_user & ~no_session).groupBy("session_id")
              .agg(F.min("user_id").alias("owner"), F.max("user_id").alias("_other"))
              .where("owner = _other").drop("_other"))
    with_session = events.where(no_user & ~no_session).join(owners, "session_id", "left").withColumns({
        "user_id": F.col("owner"), "repaired": F.when(F.col("owner").isNotNull(), "user")}).select(*columns)

    with_user = events.where(~no_user & no_session)
    found = only_session_at(with_user.select("user_id", "timestamp"), _sessions(untouched.unionByName(with_session)))
    with_user = with_user.drop("session_id").join(found, ["user_id", "timestamp"], "left").withColumn(
        "repaired", F.when(~no_session, "session")).select(*columns)
    return untouched.unionByName(with_session).unionByName(with_user)


def _sessions(events: DataFrame) -> DataFrame:
    """Each user's sessions with their first and last time, and a short code that is nearly unique."""
    known = events.where("user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL")
    return known.groupBy("user_id", "session_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).withColumn(
        "code", F.xxhash64("session_id").bitwiseAND(F.lit(0xFFFFFFFF)))


def only_session_at(moments: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(user_id, timestamp, session_id)`` of the moments at which a user had exactly one session under way.

    Sessions are counted as they open and close, so no moment is paired with
    all sessions of its user.  Where one is open, the sum of the codes of the
    open sessions is its own code.  Of sessions that share a code, only one
    was open then.
    """
    opens = F.struct(F.col("first").alias("timestamp"), F.lit(0).alias("turn"), F.lit(1).alias("open"), F.col("code").alias("code"))
    closes = F.struct(F.col("last").alias("timestamp"), F.lit(2).alias("turn"), F.lit(-1).alias("open"), (-F.col("code")).alias("code"))
    changes = sessions.select("user_id", F.inline(F.array(opens, closes)))
    asked = moments.distinct().select("user_id", "timestamp", F.lit(1).alias("turn"), F.lit(0).alias("open"), F.lit(0).alias("code"))
    counted = running_sums(changes.unionByName(asked), ["user_id"], wall_clock_hour("timestamp"), ["timestamp", "turn"], ["open", "code"])
    alone = counted.where("turn = 1 AND open = 1").select("user_id", "timestamp", "code")
    return (alone.join(sessions, ["user_id", "code"]).where("timestamp BETWEEN first AND last")
            .select("user_id", "timestamp", "session_id"))


# The same result in SQL, for checking the plan against an independent engine.
REPAIRED_EVENTS_SQL = """
WITH owners AS (
  SELECT session_id AS s, MIN(user_id) AS u FROM user_events WHERE session_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT user_id) = 1
), filled AS (
  SELECT COALESCE(user_id, u) AS user_id, event_type, timestamp, page, session_id, device_type, user_id IS NULL AND u IS NOT NULL AS new_user
  FROM user_events LEFT JOIN owners ON s = session_id
), spans AS (
  SELECT user_id AS u, session_id AS s, MIN(timestamp) AS a, MAX(timestamp) AS b FROM filled
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2
), open AS (
  SELECT user_id AS u, timestamp AS t, MIN(s) AS s
  FROM (SELECT DISTINCT user_id, timestamp FROM filled WHERE session_id IS NULL) m JOIN spans ON u = user_id AND timestamp BETWEEN a AND b
  GROUP BY 1, 2 HAVING COUNT(*) = 1
)
SELECT user_id, event_type, timestamp, page, COALESCE(session_id, s) AS session_id, device_type,
       CASE WHEN new_user THEN 'user' WHEN s IS NOT NULL THEN 'session' END AS repaired
FROM filled LEFT JOIN open ON session_id IS NULL AND u = user_id AND t = timestamp
"""
