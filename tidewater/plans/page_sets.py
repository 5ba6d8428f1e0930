"""Pages that are often visited together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def frequent_page_sets(events: DataFrame, share: float = 0.02) -> DataFrame:
    """Every set of two or more pages that at least ``share`` of all sessions visited.

    ``lift`` is how many times more sessions did so than if each page were
    visited independently of the others.  Rare pages are left out before a
    session's pages are gathered: no set with one can be frequent, and what is
    gathered stays small however long a session is.
    """
    shared_dir(events.sparkSession)
    visited = events.where(F.col("session_id").isNotNull()).select("session_id", "page").distinct().checkpoint()
    sessions = visited.select("session_id").distinct().count()
    pages = (visited.where(F.col("page").isNotNull()).groupBy("page").agg(F.count("*").alias("visitors"))
             .where(F.col("visitors") >= share * sessions).checkpoint())
    frequent = pages.select("page", F.col("page").alias("frequent_page"))
    # Sessions without a frequent page stay, with no pages: the share is one of all sessions.
    baskets = visited.join(frequent, "page", "left").groupBy("session_id").agg(F.collect_set("frequent_page").alias("pages"))
    found = FPGrowth(itemsCol="pages", minSupport=share).fit(baskets).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("pages"), F.col("freq").alias("session_count"))
    by_chance = F.exp(F.sum(F.log(F.col("visitors") / sessions))) * sessions
    return (sets.select("*", F.explode("pages").alias("page")).join(pages, "page").groupBy("pages", "session_count")
            .agg((F.col("session_count") / by_chance).alias("lift")))
