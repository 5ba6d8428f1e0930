"""Cutting a corpus into shards that all hold the same mixture of sources.

Documents are shuffled within their source by a seeded hash.  A document's
rank over the size of its source tells how far into the source it lies.
Sorted by that fraction, every stretch of the corpus has the sources in
their true proportions, so equal cuts give equal mixtures.  Shard sizes
differ by one document at most.

No source is ranked in one task: hashes are spread evenly, so they are cut
into narrow ranges, each range is ranked by itself, and the counts of the
earlier ranges are added.  The fractions are ranked the same way.  Where
each range of fractions begins follows from the sources' sizes alone.

Defined results: null texts count as empty; documents without a source form
one.  Repeated rows are placed each, next to each other.  Shards are
empty where documents are fewer than shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.joins import measured
from tidewater.llm.text import packed

SHARDS = 16
SEED = 23
RANGE_ROWS = 1_000_000


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, source: str = "source",
               range_rows: int = RANGE_ROWS) -> DataFrame:
    """``(row, shard, slot)`` for every document: its columns, its shard, and its place there from 0."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Enough ranges to keep all tasks busy; their number does not change any place.
    n = max(4 * partitions, docs.count() // range_rows + 1)
    no_id = [F.when(F.col("doc_id").isNull(), F.col("text"))] if "text" in docs.columns else []
    # Rows that repeat an id are told apart, so that a task that runs again ranks them alike.
    tie = F.xxhash64("text") if "text" in docs.columns else F.lit(0).cast("long")
    rows = docs.select(packed(docs), F.col(source).alias("source"),
                       F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", *no_id), 11).alias("hash"), tie.alias("tie"))
    rows = rows.withColumn("range", F.floor(F.col("hash") * F.lit(2.0**-53) * n))

    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = measured(rows.groupBy("source", "range").agg(F.count("*").alias("rows")).select(
        F.col("source").alias("counted"), F.col("range").alias("counted_range"),
        F.sum("rows").over(of_source).alias("size"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))

    # Rank r of a source of s documents lies in range (2r - 1) n / 2s of the fractions, rounded down.
    every_range = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    starts = measured(
        counts.select("counted", "size").distinct().withColumn("start_range", every_range)
        .groupBy("start_range").agg(F.sum(F.expr(f"(2 * start_range * size + {n} - 1) div {2 * n}")).alias("start"),
                                    F.sum("size").alias("total")))

    in_source = Window.partitionBy("source", "range").orderBy("hash", "row.doc_id", "tie")
    ranked = (rows.join(counts, F.col("source").eqNullSafe(F.col("counted")) & (F.col("range") == F.col("counted_range")))
              .withColumn("rank", F.col("before") + F.row_number().over(in_source))
              .select("row", "source", ((2 * F.col("rank") - 1) / F.col("size")).alias("fraction"),
                      F.expr(f"((2 * rank - 1) * {n}) div (2 * size)").alias("range")))
    in_range = Window.partitionBy("range").orderBy("fraction", "source")
    return (ranked.withColumn("number", F.row_number().over(in_range) - 1)
            .join(starts, F.col("range") == F.col("start_range"))
            .withColumn("place", F.col("start") + F.col("number"))
            .withColumn("shard", F.expr(f"(place * {shards}) div total"))
            .select("row", F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot")))
