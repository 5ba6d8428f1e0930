"""Finding benchmark passages in training documents, and removing them.

A passage is a window of ten consecutive words of a benchmark item, or all
words of a shorter item.  Words are runs of ASCII digits, letters (in lower
case) and non-ASCII characters.  The windows of the benchmark are broadcast
as a sorted set of hashes; each task slides over its documents' words, looks
the windows up, and compares the words themselves before it counts a hit.

The set is broadcast in blocks of at most ``BLOCK_BYTES`` of benchmark text.
A benchmark is normally one block; a larger one takes one pass over the
documents for each block.

Defined results: null, empty and wordless texts have no words and no hits,
and items like that have no windows.  An item without an id still hits, but
is not listed.  Repeated items count once, and repeated documents are each
reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.text import LOWER_ASCII, annotate, free_name, split_words, translated
from tidewater.session import shared_dir

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORDS_ONLY = bytes(LOWER_ASCII[b] if _WORD.match(bytes([b])) else 0x20 for b in range(256))

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("words", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("rest", T.StringType()),
])


class Passages:
    """The windows of some benchmark items, ready to be looked up.

    A window is kept as its hash, the place of its first word among all words
    of the items, and its item.  Windows stand in the order of their hashes,
    equal ones side by side.
    """

    def __init__(self, items: pa.Table, window_words: int = WINDOW_WORDS) -> None:
        """``items`` has an id, or null, and a text in each row."""
        self.names = items.column(0).to_pylist()
        words, rows = split_words(translated(pa.concat_arrays(items.column(1).cast(pa.large_string()).chunks or [
            pa.array([], pa.large_string())]), _WORDS_ONLY))
        words = words.dictionary_encode()
        self.vocabulary, self.words = words.dictionary, words.indices.to_numpy()
        self._random = np.random.default_rng(len(rows)).integers(2**63, size=len(self.vocabulary) + 1, dtype=np.uint64)
        sizes = np.bincount(rows, minlength=len(self.names))
        widths = np.minimum(sizes, window_words)[rows]
        left = np.cumsum(sizes)[rows] - np.arange(len(rows))  # words from here to the end of the item
        self.by_width = {}
        for width in np.unique(widths).tolist():
            starts = np.flatnonzero((widths == width) & (left >= width)).astype(np.int32)
            hashes = self._hash(self.words[starts + k] for k in range(width))
            order = np.lexsort((rows[starts], hashes))
            starts, hashes = starts[order], hashes[order]
            same = hashes[1:] == hashes[:-1]
            if any((self.words[starts[1:][same] + k] != self.words[starts[:-1][same] + k]).any() for k in range(width)):
                raise ValueError("two windows share a hash")  # about once in 2**64 pairs
            again = np.append(False, same & (rows[starts[1:]] == rows[starts[:-1]]))  # twice in one item
            self.by_width[width] = hashes[~again], starts[~again], rows[starts[~again]].astype(np.int32)

    def _hash(self, columns: Iterator[np.ndarray]) -> np.ndarray:
        out = np.uint64(0)
        for ids in columns:
            out = out * np.uint64(0x9E3779B97F4A7C15) + self._random[ids]
            out ^= out >> np.uint64(29)
        return out

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set]]:
        """Text number of each word, each text's first word, whether each word is hit, items per text."""
        words, rows = split_words(translated(texts, _WORDS_ONLY))
        ids = pc.fill_null(pc.index_in(words, value_set=self.vocabulary.cast(words.type)), -1).to_numpy().astype(np.int64)
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        hit, items = np.zeros(len(ids) + 1, np.int64), [set() for _ in range(len(texts))]
        for width, (hashes, starts, owners) in self.by_width.items():
            if len(ids) < width:
                continue
            at = np.flatnonzero((known[width:] - known[:-width] == width) & (rows[:len(ids) - width + 1] == rows[width - 1:]))
            keys = self._hash(ids[at + k] for k in range(width)) if len(at) else hashes[:0]
            place = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            same = hashes[place] == keys
            for k in range(width):
                same &= ids[at + k] == self.words[starts[place] + k]
            at, place = at[same], place[same]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + width, -1)
            for row, first in np.unique(np.stack([rows[at], place]), axis=1).T.tolist():
                last = np.searchsorted(hashes, hashes[first], side="right")
                items[row].update(self.names[k] for k in owners[first:last].tolist() if self.names[k] is not None)
        firsts = np.searchsorted(rows, np.arange(len(texts) + 1))
        return rows, firsts, np.cumsum(hit[:-1]) > 0, items


def _without(text: bytes, hit: set[int]) -> str:
    """The text without its words numbered in ``hit`` and what stands between two such words."""
    out, done, last = [], 0, -2
    for k, word in enumerate(_WORD.finditer(text)):
        if k in hit:
            if last != k - 1:
                out.append(text[done:word.start()])
            done, last = word.end(), k
    return b"".join([*out, text[done:]]).decode()


def _blocks(benchmark: DataFrame, window_words: int, block_bytes: int) -> Iterator[Passages]:
    """The benchmark's windows, gathered block by block."""
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(n)) == k)
        yield Passages(block.toArrow(), window_words)


def _scan(docs: DataFrame, name: str, passages: Passages, drop: tuple[str, ...], rest: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def measure(texts: pa.Array) -> list:
        _, firsts, hit, items = shared.value.find(texts)
        found = [np.flatnonzero(hit[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
        cut = [_without(texts[k].as_py().encode(), set(x.tolist())) if rest and len(x) else None for k, x in enumerate(found)]
        return [np.diff(firsts), pa.array(found, pa.list_(pa.int32())),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(cut, pa.string())]

    return annotate(docs, name, HITS, measure, drop)


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_words, words, items)`` for every document.

    ``words`` numbers the words that lie in a passage, from 0, and ``items``
    lists the benchmark items they come from, sorted as strings.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    found = [_scan(rows, "h", p, ("text",), False) for p in _blocks(benchmark, window_words, block_bytes)]
    out = found[0].select("doc_id", "hash", "h.n_words", "h.words", "h.items")
    for more in found[1:]:
        more = (more.where(F.size("h.words") > 0).select(F.col("doc_id").alias("i"), F.col("hash").alias("k"),
                F.col("h.words").alias("w"), F.col("h.items").alias("t")).dropDuplicates(["i", "k"]))
        both = lambda a, b: F.array_sort(F.array_union(a, F.coalesce(b, F.array().cast(out.schema[a].dataType))))
        out = out.join(more, out["doc_id"].eqNullSafe(more["i"]) & (out["hash"] == more["k"]), "left").select(
            "doc_id", "hash", "n_words", both("words", F.col("w")).alias("words"), both("items", F.col("t")).alias("items"))
    return out.drop("hash")


def decontaminate(docs: DataFrame, benchmark: DataFrame, cut_passages: bool = False,
                  window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without benchmark passages.

    A document that holds one is removed, or with ``cut_passages`` loses the
    passage only.  All others stay unchanged.
    """
    columns, name = docs.columns, free_name(docs, "passages")
    shared_dir(docs.sparkSession)
    for k, passages in enumerate(_blocks(benchmark, window_words, block_bytes)):
        docs = _scan(docs.checkpoint() if k else docs, name, passages, (), cut_passages)
        if cut_passages:
            docs = docs.withColumn("text", F.when(F.size(f"{name}.words") > 0, F.col(name)["rest"]).otherwise(F.col("text")))
        else:
            docs = docs.where(F.size(f"{name}.words") == 0)
        docs = docs.select(*columns)
    return docs
