"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a share of the words in proportion to its weight, but
never more than ``max_repeats`` times what it holds; the excess goes to the
other sources by weight.  The share over the source's size is the
repetition rate of its documents.  Each is taken floor(rate) times, plus
once more with a probability equal to the fraction, drawn from a seeded
hash of its id.  The draw needs no state and is the same in every run.

Defined results: null and empty texts have no words; they are repeated like
the rest of their source.  A source without words is not taken.  Documents
without a source form one, which comes last.  A document without an id
draws by its text.  Rows that repeat an id are drawn alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.joins import measured
from tidewater.llm.text import packed

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def seeded_unit(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code point order take the weights in turn.  Those that reach
    their bound first are found by sorting: a source is full if the words
    suffice to raise all sources to its level.  The windows here run over
    one row per source, not over documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    number = F.row_number().over(by_name) - 1
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double"))
    bound = F.col("source_size").cast("double") * max_repeats
    levelled = weighted.withColumn("bound", bound).withColumn("level", F.col("bound") / F.col("weight"))
    earlier = everything.orderBy("level", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    spent, used = (F.coalesce(F.sum(c).over(earlier), F.lit(0.0)) for c in ("bound", "weight"))
    full = levelled.withColumn("total", total).withColumn(
        "full", spent + F.col("level") * (F.sum("weight").over(everything) - used) <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("bound")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("bound")).otherwise(F.least("bound", left * F.col("weight") / open_weight))
    return full.select("source", "source_size", target.alias("target"))


def repetitions(docs: DataFrame, size: Column | None = None, source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every document; ``row`` holds its columns."""
    size = word_count("text") if size is None else size
    targets = measured(source_targets(docs.select(F.col(source).alias("source"), size.alias("size")), weights, max_repeats))
    no_id = F.when(F.col("doc_id").isNull(), F.col("text"))
    sized = docs.select(packed(docs), size.alias("size"), F.col(source).alias("mixed"),
                        seeded_unit(seed, F.col("doc_id"), no_id).alias("draw"))
    joined = sized.join(targets, F.col("mixed").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.least(
        F.lit(float(max_repeats)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as its source's rate says, unchanged."""
    copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return repetitions(docs, **options).select("row", F.explode(copies)).select("row.*")
