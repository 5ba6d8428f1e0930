"""Tokenized documents as compressed files of token ids, and back.

Documents are tokenized in ascending id order.  Their ids are compressed by
an entropy coder whose frequency table is shared by all blocks of a
chapter, some million ids.  A block holds whole documents and is decoded by
itself; checkpoints inside it allow decoding it in parallel, and checksums
detect damage.  The files are Parquet, one row per chapter, so they can be
written and read wherever Spark can.

Defined results: null and empty texts have the end id alone.  Documents
without an id come first; rows that repeat an id are kept, next to each
other in the order of their texts' hashes.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.interleaved_coder import Coder, frequency_table
from tidewater.llm.joins import measured
from tidewater.llm.text import slices, split_words

BLOCK_TOKENS = 1 << 20
CHAPTER_TOKENS = 8 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Stands between words that are tokenized together.
_BORDER = "\x01"
#: Marks that are cut off the end of a word and tokenized by themselves.
_MARKS = ".,;:!?"
_LETTERS_AND_DIGITS = frozenset(string.ascii_letters + string.digits)

_BLOCK = pa.struct([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                    ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
                    ("places", pa.list_(pa.int64())), ("crc32", pa.int64())])
_CHAPTER = pa.schema([("part", pa.int32()), ("chapter", pa.int32()), ("n_tokens", pa.int64()), ("table", pa.binary()),
                      ("blocks", pa.list_(_BLOCK))])
_CHAPTER_DDL = """part int, chapter int, n_tokens long, table binary, blocks array<struct<doc_ids: array<long>,
    lengths: array<long>, n_tokens: long, lanes: int, words: binary, states: binary, places: array<long>, crc32: long>>"""


class WordTokenizer:
    """A tokenizer that drops white space, applied word by word.

    No token of such a tokenizer spans white space, so the ids of a text are
    those of its words in turn, and words that recur are tokenized once.  So
    are words that differ only in capitals or in the marks at their end, if the
    tokenizer makes no difference either.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.encode("a \n b", add_special_tokens=False).ids != [
                i for t in "ab" for i in self._tokenizer.encode(t, add_special_tokens=False).ids]:
            raise ValueError("this tokenizer keeps white space")
        self._border = self._tokenizer.encode(_BORDER, add_special_tokens=False).ids
        self._known: dict[str, bytes] = {}
        self._ends = self._word_ends(json.loads(definition)["model"].get("end_of_word_suffix"))

    def _word_ends(self, suffix: str | None) -> np.ndarray | None:
        """Which ids close a word, if the tokenizer marks them, lowers capitals and cuts marks off words."""
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(len(t) == 1 and t + suffix not in vocabulary for t in vocabulary):
            return None
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        marked = [(c, m) for c in sorted(_LETTERS_AND_DIGITS) for m in _MARKS]
        if ids(string.ascii_uppercase) != ids(string.ascii_lowercase) or (
                ids(" ".join(c + m for c, m in marked)) != ids(" ".join(f"{c} {m}" for c, m in marked))):
            return None
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        return ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        words, rows = split_words(texts)
        words = words.dictionary_encode()
        spelled = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn([w for w in spelled if w not in self._known])
        each = [self._known[w] for w in spelled]
        ids, sizes = np.frombuffer(b"".join(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each)) // 4
        order = words.indices.to_numpy()
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        first = (np.cumsum(sizes) - sizes)[order]
        out = ids[np.repeat(first - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.bincount(rows, weights=lengths, minlength=len(texts)).astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words, or put them together from parts that may be known."""
        if self._ends is None:
            return self._tokenize(words)
        self._known[""] = b""
        stems, tails = [], []
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem[-1:] not in _LETTERS_AND_DIGITS:
                stem = word
            tails.append(word[len(stem):])
            stems.append(stem.lower() if stem.isascii() and stem.isalpha() else stem)
        new = [p for p in {*stems, *tails} if p not in self._known]
        self._tokenize_letters([p for p in new if p.isalpha()])
        self._tokenize([p for p in new if not p.isalpha()])
        self._known.update((w, self._known[stem] + self._known[tail]) for w, stem, tail in zip(words, stems, tails))

    def _tokenize_letters(self, words: list[str]) -> None:
        """Tokenize words of letters in one go, told apart by the ids that close a word."""
        for start in range(0, len(words), 1000):
            some = words[start:start + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(some):
                self._remember(some, ids, [0, *ends[:-1].tolist()], ends.tolist())
            else:  # the tokenizer cuts one of them
                self._tokenize(some)

    def _tokenize(self, words: list[str]) -> None:
        """Tokenize words, in one go if no token but the border's own stands at the borders."""
        for start in range(0, len(words), 1000):
            some = words[start:start + 1000]
            joined = self._tokenizer.encode_batch_fast([f" {_BORDER} ".join(some)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, np.uint32)
            borders = np.flatnonzero(ids == self._border[0])
            if len(self._border) == 1 and len(borders) == len(some) - 1:
                self._remember(some, ids, [0, *(borders + 1).tolist()], [*borders.tolist(), len(ids)])
            else:
                for word, found in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                    self._known[word] = np.array(found.ids, np.uint32).tobytes()

    def _remember(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        self._known.update((w, data[4 * a:4 * b]) for w, a, b in zip(words, starts, ends))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _chapter(part: int, number: int, documents: list[tuple]) -> pa.RecordBatch:
    """One row of the files from ``(doc_ids, lengths, ids)`` runs, cut into blocks of whole documents."""
    doc_ids = [i for d, _, _ in documents for i in d]
    lengths = np.concatenate([n for _, n, _ in documents])
    ids = np.concatenate([i for _, _, i in documents])
    table = frequency_table(np.bincount(ids))
    coder, ends, blocks, first, done = Coder(table), np.cumsum(lengths), [], 0, 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_TOKENS, side="right")))
        block = coder.encode(ids[done:ends[last - 1]])
        blocks.append(block | {"doc_ids": doc_ids[first:last], "lengths": lengths[first:last].tolist()})
        first, done = last, int(ends[last - 1])
    return pa.RecordBatch.from_pylist([{"part": part, "chapter": number, "n_tokens": len(ids), "table": table.tobytes(),
                                        "blocks": blocks}], schema=_CHAPTER)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` in ascending ``doc_id`` order and write their ids, each document closed by ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = _tokenizer(definition.value), TaskContext.get().partitionId(), 0
        held, tokens = [], 0
        for batch in batches:
            for piece in slices(batch):
                ids, lengths = tokenizer.encode(pc.fill_null(piece["text"], ""))
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                held.append((piece["doc_id"].to_pylist(), lengths + 1, ids))
                tokens += len(ids)
                if tokens >= CHAPTER_TOKENS:
                    yield _chapter(part, number, held)
                    held, tokens, number = [], 0, number + 1
        if held:
            yield _chapter(part, number, held)

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    # The payload does not compress any further.
    ordered.mapInArrow(run, _CHAPTER_DDL).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before this one.
    """
    chapters = spark.read.schema(_CHAPTER_DDL).parquet(path)
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = chapters.select("part", "chapter", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.partitionBy(F.lit(0)).orderBy("part")).alias("part_start"))  # one row per file
    starts = sizes.join(parts, "part").select(
        F.col("part").alias("in_part"), F.col("chapter").alias("in_chapter"),
        (F.col("part_start") + before(Window.partitionBy("part").orderBy("chapter"))).alias("chapter_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, chapter, table = (batch[c][k].as_py() for c in ("part", "chapter", "table"))
                coder, start = Coder(np.frombuffer(table, np.uint32)), 0
                for held in batch["blocks"][k]:
                    block = held.as_py()
                    data = coder.decode(block).astype("<u4")
                    lengths = np.array(block["lengths"], np.int64)
                    ends = np.cumsum(lengths)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(ends), part, np.int32)), pa.array(np.full(len(ends), chapter, np.int32)),
                        pa.array(block["doc_ids"], pa.int64()), pa.array(start + ends - lengths),
                        pa.array([data[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary()),
                    ], ["part", "chapter", "doc_id", "start", "ids"])
                    start += block["n_tokens"]

    documents = chapters.mapInArrow(run, "part int, chapter int, doc_id long, start long, ids binary")
    starts = measured(starts)
    return documents.join(starts, (F.col("part") == F.col("in_part")) & (F.col("chapter") == F.col("in_chapter"))).select(
        "doc_id", (F.col("chapter_start") + F.col("start")).alias("start"), "ids")
