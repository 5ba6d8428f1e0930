"""From raw documents to the shards of a training corpus.

``STAGES`` are applied in order, each to all documents that the stage before
it kept.  Every result is written as Parquet and read again, so a lost
executor never repeats an earlier stage.  A stage's result is deleted once the
next one is written: the shared folder holds two at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontaminate, host_quality, mixing, sharding, simhash
from tidewater.session import new_work_dir
from tidewater.sources.fs import remove_own


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return host_quality.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that the sources meet their target shares."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return sharding.interleave(docs).select("row.*", "shard", "slot")


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", deduplicate),
    ("benchmark_decontamination", remove_benchmarks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the sharded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work, earlier = new_work_dir(spark, "corpus"), None
    for name, stage in STAGES:
        written = f"{work}/{name}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
        if earlier:
            remove_own(spark, earlier)
        earlier = written
    return docs
