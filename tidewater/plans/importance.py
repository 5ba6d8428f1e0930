"""Ranking pages by the visits that lead to them, directly and through other pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.trends import page_moves

FOLLOW = 0.85


def page_importance(events: DataFrame, follow: float = FOLLOW, precision: float = 1e-10) -> DataFrame:
    """Each page's share of the steps of an endless walk over all pages.

    A step follows one of the visitors' moves from the current page with the
    chance ``follow``, and otherwise goes to any page.  From a page that no
    move leaves, it always goes to any page.  Shares are computed again from
    those before until none changes by more than ``precision`` of itself.
    """
    moves = page_moves(events).groupBy("from_page", "to_page").agg(F.count("*").alias("move_count"))
    pages = events.where("session_id IS NOT NULL AND page IS NOT NULL").select("page").distinct()
    # A link from each page to itself, which nobody takes, keeps pages that no move leads to.
    links = moves.union(pages.select("page", "page", F.lit(0)))
    leaving = F.sum("move_count").over(Window.partitionBy("from_page"))
    chance = F.when(F.col("move_count") > 0, follow * F.col("move_count") / leaving).otherwise(0.0)
    links = links.select("from_page", "to_page", chance.alias("chance")).checkpoint()
    itself = F.col("from_page") == F.col("to_page")

    shares = links.where(itself).select(F.col("from_page").alias("page"), F.lit(0.0).alias("led"))
    count = shares.count()
    anywhere, change = 1 / max(count, 1), 1.0
    while count and change > precision:
        arriving = F.col("chance") * (F.col("led") + anywhere)
        shares = (links.join(shares, F.col("from_page") == F.col("page")).groupBy(F.col("to_page").alias("page"))
                  .agg(F.sum(arriving).alias("led"), F.max(F.when(itself, F.col("led"))).alias("before"))).checkpoint()
        relative = F.abs(F.col("led") - F.col("before")) / (F.col("led") + (1 - follow) / count)
        led, change = shares.agg(F.sum("led"), F.max(relative)).first()
        shares, anywhere = shares.drop("before"), (1 - led) / count
    return shares.select("page", (F.col("led") + anywhere).alias("importance"))
