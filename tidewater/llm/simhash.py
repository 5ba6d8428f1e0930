"""Near-duplicate texts by SimHash fingerprints that meet in the middle.

A text's fingerprint has a bit for every majority among the hashes of its
word shingles.  Two texts are linked when their fingerprints differ in at
most ``max_bits`` bits.  To find all such pairs without comparing all
fingerprints, each one emits every variant within half the radius; two
linked fingerprints have a variant in common.  An odd radius has no whole
half.  Its odd bit lies in one of three bands of the fingerprint, so
variants are made three times, each time with one band blanked out.  Fingerprints that
share a variant are compared, and only real links are kept.

Very many fingerprints may share a blanked variant.  Such crowded
fingerprints are compared with their next 63 neighbours only and also emit
variants of the whole fingerprint, up to both halves of the radius.  There
one member within the smaller half links all others, without comparing
pairs.  No link is lost either way.

Defined results: null and empty texts have the fingerprint zero and link
like any other.  A component is named by a null id only if all ids in it
are null.  Repeated rows belong to the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.components import connected_components
from tidewater.llm.text import LOWER_ASCII, annotate, packed
from tidewater.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BANDS = 3
#: Fingerprints under one variant that are compared pair by pair.
CROWD = 64
#: Fingerprints whose variants one task makes, on average.
PRINTS_A_TASK = 50_000
_VOTES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text over its word shingles; zero if it has no word."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _VOTES):
        bits = np.unpackbits(hashes[k:k + _VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS,
                      drop: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with the fingerprint, as a signed long, in the column ``name``."""
    def measure(texts: pa.Array) -> list[np.ndarray]:
        found = [fingerprint(t, shingle_words) for t in texts.cast(pa.large_binary()).to_pylist()]
        return [np.array(found, np.uint64).view(np.int64)]

    held = annotate(docs, name, T.StructType([T.StructField("bits", T.LongType())]), measure, drop)
    return held.withColumn(name, F.col(name)["bits"])


def _flips(bits: list[int], most: int) -> list[np.ndarray]:
    """All masks that flip up to ``most`` of the ``bits``, by the number flipped."""
    return [np.array([sum(1 << b for b in c) for c in combinations(bits, k)], np.uint64) for k in range(most + 1)]


def _emit(prints: DataFrame, masks: list[tuple[np.ndarray, np.ndarray, int]]) -> DataFrame:
    """Variants ``(key, far, print)``: each of ``masks`` is bits to keep, bits to flip, and ``far``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                own = batch["print"][start:start + 1000].to_numpy().view(np.uint64)
                for keep, flips, far in masks:
                    keys = ((own & keep)[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.view(np.int64), "far": np.full(len(keys), far, np.int32),
                        "print": np.repeat(own, len(flips)).view(np.int64)})

    # Each row becomes hundreds, so few fingerprints make a task.
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), prints.count() // PRINTS_A_TASK + 1)
    return prints.repartition(tasks).mapInArrow(run, "key long, far int, print long")


def _compare(variants: DataFrame, max_bits: int) -> DataFrame:
    """Real links between fingerprints sharing a key; a link to itself marks a crowded fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        for batch in batches:
            old = len(keys)
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            found = []
            for lag in range(1, CROWD + 1):
                new = max(0, old - lag)
                at = new + np.flatnonzero(keys[new:-lag] == keys[new + lag:])
                if not len(at):
                    break
                a, b = prints[at], prints[at + lag]
                if lag == CROWD:
                    found += [np.stack([a, a]), np.stack([b, b])]
                else:
                    near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
                    found.append(np.stack([a, b])[:, near])
            keys, prints = keys[-CROWD:], prints[-CROWD:]
            if found:
                a, b = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    # Sorted runs of a key are streamed, so a large one takes no memory.
    return (variants.select("key", "print").repartition("key").sortWithinPartitions("key", "print")
            .mapInArrow(run, "a long, b long"))


def _star_links(variants: DataFrame) -> DataFrame:
    """Link all fingerprints sharing a key to one that is within the smaller half of the radius."""
    nearest = (variants.where("far = 0").groupBy("key").agg(F.min("print").alias("a")))
    # Spark sizes the variants by their few fingerprints and would broadcast them through its driver.
    return variants.join(nearest.hint("merge"), "key").select("a", F.col("print").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be 0 to 5: the number of variants grows as 64 to half its power")
    half, everything = max_bits // 2, np.uint64(2**64 - 1)
    bands = np.array_split(np.arange(64), BANDS) if max_bits % 2 else [np.arange(0)]
    masks = []
    for band in bands:
        keep = everything ^ np.uint64(sum(1 << int(b) for b in band))
        rest = [b for b in range(64) if b not in set(band.tolist())]
        masks.append((keep, np.concatenate(_flips(rest, half)), 0))
    shared_dir(prints.sparkSession)
    found = _compare(_emit(prints, masks), max_bits).distinct().checkpoint()
    crowded = found.where("a = b").select(F.col("a").alias("print"))
    by_count = _flips(list(range(64)), max_bits - half)
    whole = [(everything, flips, int(k > half)) for k, flips in enumerate(by_count)]
    return found.where("a <> b").union(_star_links(_emit(crowded, whole)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_hash, print, root, component_id)`` for every row of ``docs``.

    ``root`` is the smallest fingerprint reachable over links and
    ``component_id`` the smallest id; ``text_hash`` tells rows apart that
    repeat an id.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = with_fingerprints(rows, "print", shingle_words).checkpoint()
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("print"), max_bits))
    rooted = (firsts.join(roots, firsts["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(least, "root").drop("first"), "print").select(
        "doc_id", "text_hash", "print", "root", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, unchanged.

    Where rows repeat that id, or have no id, the one whose text hashes lowest
    stays; of wholly repeated rows, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    row = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    kept = (found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min(F.struct(row.alias("row"), "copies")).alias("best"))
            .select("best.row.id", "best.row.hash", "best.copies"))
    rows = docs.select(packed(docs), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    match = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("hash"))
    once = rows.join(kept.where("copies = 1"), match, "left_semi")
    repeated = rows.join(kept.where("copies > 1"), match, "left_semi").dropDuplicates(["row_id", "row_hash"])
    return once.union(repeated).select("row.*")
