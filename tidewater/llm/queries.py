"""The training-data jobs over a folder of tables.

Each function takes a session and a folder with ``documents.parquet`` and
the like, applies one operator to the whole table, and returns a digest of
its result per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_pairs, collocations, decontaminate, domain_scores, host_quality, line_spread, mixing, sharding, simhash, token_counts,
    token_files,
)
from tidewater.session import new_work_dir

MAX_TOKENS = 512
END_OF_DOCUMENT = 2
PHRASES = 2000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to text labelled as good than to the corpus; lower is closer."""
    good = _table(spark, folder, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return domain_scores.score(_table(spark, folder, "documents"), good)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the sources meet their target shares."""
    mixed = mixing.repetitions(_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.size("words").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the corpus' token files, and their checksum, as read back."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), tokenizer, END_OF_DOCUMENT, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them many sources share, and the checksum of what is left."""
    return line_spread.remove_shared_lines(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_removed", F.crc32("row.text").alias("text_crc32"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures, its own verdict, and the final one with its host's."""
    judged = host_quality.judge(_table(spark, folder, "documents"), with_text=False)
    return judged.select("row.doc_id", "m.*", F.col("failed").alias("base_failed"), "kept", "host_rate")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is too long for a context of 512 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, "counts", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "counts.*", (F.col("counts.n_tokens") > MAX_TOKENS).alias("over_limit"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place, with shard sizes at most one document apart."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.interleave(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most often occur together."""
    return collocations.collocations(_table(spark, folder, "documents"), PHRASES)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text that they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
