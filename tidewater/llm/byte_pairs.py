"""Byte-level byte-pair encoding and decoding of whole corpora.

A corpus repeats its words far more often than it makes new ones, so each
distinct word is encoded once.  Texts are split into words, blank space
included, and packed into blocks: the distinct words of the block, and the
numbers of the words in the order of the texts.  The distinct words of all
blocks are shuffled by word; equal ones meet in a row, and the first is
encoded for all.  Their token ids return to the blocks by block and number,
and each block is put together again by position.

Decoding looks up every id in the table of the tokens' bytes, whose size is
that of the vocabulary.

Defined results: null and empty texts have no tokens.  Each row is encoded by
itself, whether or not its id is null or repeated.  An id that is not in the
vocabulary cannot be decoded and is an error.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.packing import packed_numbers, unpacked_numbers
from tidewater.llm.text import raw, slices

#: How the vocabulary's texts were split into words before their bytes were paired.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 32 << 20
#: Bits of a number that tells a task's blocks apart, and of one that tells a block's words apart.
_BLOCK_BITS, _WORD_BITS = 14, 28
#: Text whose words are split at once; each word takes far more memory than in the text.
_SPLIT_BYTES = 1 << 20
#: Words whose ids are put together at once.
_RUN_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file, one a line: the bytes in base 64, and the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=1)
def _encoder(ranks: frozenset) -> tiktoken.Encoding:
    """An encoder that takes any text as one word."""
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=dict(ranks), special_tokens={})


def _spelled(docs: DataFrame, pattern: str, block_bytes: int) -> DataFrame:
    """``docs`` in blocks: the distinct words, most frequent first, and the words of all texts as numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number, held, size = regex.compile(pattern).findall, TaskContext.get().partitionId() << _BLOCK_BITS, [], 0

        def block() -> pa.RecordBatch:
            words = pa.chunked_array([w for _, _, w in held]).unify_dictionaries()
            distinct = words.chunk(0).dictionary
            counts = sum(np.bincount(c.indices.to_numpy(), minlength=len(distinct)) for c in words.chunks)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            numbers = np.concatenate([rank[c.indices.to_numpy()] for c in words.chunks])
            return pa.RecordBatch.from_pydict({
                "block": [number], "doc_ids": [[i for d, _, _ in held for i in d]],
                "lengths": [np.concatenate([n for _, n, _ in held])],
                "words": pa.ListArray.from_arrays([0, len(order)], distinct.take(pa.array(order))),
                "size": [len(numbers)], "numbers": [packed_numbers(numbers)]})

        for batch in batches:
            for part in slices(batch, max_bytes=_SPLIT_BYTES):
                lists = [split(t) if t else [] for t in part["text"].to_pylist()]
                words = pa.array([w for x in lists for w in x], pa.string()).dictionary_encode()
                held.append((part["doc_id"].to_pylist(), np.array([len(x) for x in lists], np.int64), words))
                size += part["text"].nbytes
                if size >= block_bytes:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()
        held = []
        pa.default_memory_pool().release_unused()  # the worker stays for other tasks

    return docs.select("doc_id", "text").mapInArrow(
        run, "block long, doc_ids array<long>, lengths array<long>, words array<string>, size long, numbers binary")


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``; ids are little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(ranks.items()))
    kind = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
    blocks = _spelled(docs, pattern, block_bytes)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, ids = _encoder(shared.value), None, b""
        for batch in batches:
            found = []
            for word in batch["word"].to_pylist():
                if word != last:  # equal words stand in a row
                    last, ids = word, np.array(encoder.encode_ordinary(word), kind).tobytes()
                found.append(ids)
            block, number = np.divmod(batch["slot"].to_numpy(), 1 << _WORD_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(number.astype(np.int32)), pa.array(found, pa.binary())],
                                             ["block", "number", "ids"])

    slot = F.shiftleft("block", _WORD_BITS) + F.col("number")
    words = (blocks.select("block", F.posexplode("words").alias("number", "word")).select(slot.alias("slot"), "word")
             .repartition("word").sortWithinPartitions("word"))
    encoded = words.mapInArrow(encode_words, "block long, number int, ids binary")

    def assemble(own: pa.Table, found: pa.Table) -> pa.Table:
        numbers, = unpacked_numbers(own["numbers"][0].as_py(), own["size"][0].as_py(), np.uint32)
        lengths = own["lengths"].combine_chunks().flatten().to_numpy()
        ids = found["ids"].combine_chunks().cast(pa.large_binary()).take(pa.array(np.argsort(found["number"].to_numpy())))
        parts, start = [], 0
        for some in np.array_split(lengths, len(numbers) // _RUN_WORDS + 1):
            end = start + int(some.sum())
            parts.append(_joined(ids.take(pa.array(numbers[start:end])), some, kind, np.dtype("<u4")))
            start = end
        pa.default_memory_pool().release_unused()
        return pa.table({"doc_id": own["doc_ids"].combine_chunks().flatten(), "ids": pa.chunked_array(parts)})

    return blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        assemble, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.BinaryType())]))


def _joined(pieces: pa.Array, lengths: np.ndarray, kind: np.dtype = np.dtype("u1"), wanted: np.dtype = np.dtype("u1")) -> pa.Array:
    """Runs of ``lengths`` pieces, each run joined to one; their numbers change from ``kind`` to ``wanted``."""
    data, bounds = raw(pieces)
    ends = bounds[np.concatenate([[0], np.cumsum(lengths)])] // kind.itemsize * wanted.itemsize
    data = np.ascontiguousarray(data).view(kind).astype(wanted)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for part in slices(batch, "ids"):
                found = part["ids"].to_pylist()
                pieces = table.take(pa.array(np.frombuffer(b"".join(found), "<u4")))
                if pieces.null_count:
                    raise ValueError("an id is not in the vocabulary")
                lengths = np.array([len(x) // 4 for x in found], np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, _joined(pieces, lengths)], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
