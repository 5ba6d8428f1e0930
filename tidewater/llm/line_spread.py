"""Removing lines that many sites share.

A line on many different sites is boilerplate: a menu, a notice, a footer.
The distinct sites of each line are estimated with HyperLogLog sketches,
which stay small however often a line occurs and merge on the way to the
shuffle.  Where an estimate is too close to the threshold to decide, sites
are counted exactly.

Defined results: null texts stay null.  Blank lines are never removed.
Documents without a site do not count as a site, but lose boilerplate like
the rest.  Repeated rows count once per site and stay repeated.  Only the
text changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joins import measured
from tidewater.llm.text import packed

MIN_SITES = 10
SKETCH_BITS = 12
#: Six standard errors of a sketch with 4,096 registers.
DOUBT = 0.1


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes, in the column ``line``, of all lines on ``min_sites`` sites or more."""
    lines = (docs.select(F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(_lines("text"))).alias("line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select("site", F.xxhash64("line").alias("line")))
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    likely = measured(sites.where(F.col("sites") >= min(min_sites - 1, min_sites * (1 - DOUBT))))
    sure = F.col("sites") > max(min_sites + 1, min_sites * (1 + DOUBT))
    exact = (lines.join(likely.where(~sure), "line", "left_semi").groupBy("line")
             .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return likely.where(sure).select("line").union(exact.select("line"))


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``(row, n_lines, n_removed)`` for every document; ``row`` holds its columns, with the text cleaned."""
    shared = measured(shared_lines(docs, site, min_sites))
    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")]
    found = (docs.select(*key, F.explode(F.transform(_lines("text"), lambda x: F.xxhash64(x))).alias("line"))
             .join(shared, "line").groupBy("id", "hash").agg(F.collect_set("line").alias("shared")))
    found = found.select(F.col("id").alias("found_id"), F.col("hash").alias("found_hash"), "shared")
    rows = docs.select(packed(docs), *key).join(
        found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("found_hash")), "left")
    lines = _lines("row.text")
    kept = F.when(F.col("shared").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("shared", F.xxhash64(x))))
    clean = F.col("row").withField("text", F.array_join("kept", "\n"))
    return rows.select("row", kept.alias("kept"), F.coalesce(F.size(lines), F.lit(0)).alias("n")).select(
        F.when(F.col("kept").isNull(), F.col("row")).otherwise(clean).alias("row"),
        F.greatest("n", F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.col("n") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"))
