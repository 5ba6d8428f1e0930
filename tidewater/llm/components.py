"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one."""
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = links.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    # Every step has such a join; broadcasting them would pile up in Spark's driver.
    joined = both.join(least.hint("merge"), "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.where("b < a").select(F.inline(F.array(pair("b", "least"), pair("a", "least"))))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; root is its smallest reachable node.

    Nodes are linked to ever smaller neighbours until each component is a
    star.  Every step is joins and group minima, so neither a large
    component nor a node with very many links meets in one task.  Steps are
    cut by reliable checkpoints.  Links of a node to itself and repeated
    links do no harm; nodes without a link to another are not returned.
    """
    shared_dir(links.sparkSession)
    state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        # A star reads its links twice, so each is stored before the next one is made.
        links = _star(_star(links, True).checkpoint(), False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
