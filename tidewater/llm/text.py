"""Whole texts as Arrow slices of bounded size, and their words as numbers.

Operators that need Python work on Arrow record batches.  A batch is cut
into slices of a few megabytes of text, so memory does not depend on how
many long documents meet in one batch; only one text longer than a slice
takes more.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20
LOWER_ASCII = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as the one column ``row``, so that no name can clash with a helper's."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold ``max_bytes`` at most, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def annotate(docs: DataFrame, name: str, fields: T.StructType,
             measure: Callable[[pa.Array], list], drop: tuple[str, ...] = (),
             column: str = "text") -> DataFrame:
    """Append the struct column ``name``, which ``measure`` computes from the texts.

    ``measure`` takes an array of texts without nulls (a null text arrives
    as an empty one) and returns one array per field.  The other columns
    pass through, except those in ``drop``.
    """
    kept = [f for f in docs.schema.fields if f.name not in drop]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                found = measure(pc.fill_null(part[column], ""))
                struct = pa.StructArray.from_arrays([pa.array(x) for x in found], fields.names)
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), struct], [*names, name])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(name, fields)]))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced by ``table``, which must keep UTF-8 valid."""
    data, bounds = raw(texts)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data.tobytes().translate(table)))


def count_bytes(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in ``wanted``, a table of 256 booleans."""
    data, bounds = raw(texts)
    before = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
    return before[bounds[1:]] - before[bounds[:-1]]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and the number of the text that each comes from."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full, min_count=0).as_py():
        words, rows = words.filter(full), rows[full.to_numpy(zero_copy_only=False)]
    return words, rows


def ngram_codes(ids: np.ndarray, size: int, n: int) -> np.ndarray:
    """One integer per run of ``n`` ids below ``size``; equal exactly where the runs are equal."""
    codes, top = ids.astype(np.int64), max(size, 1)
    for k in range(1, min(n, len(ids) + 1)):
        if top * size >= 2**63:
            seen, codes = np.unique(codes, return_inverse=True)
            top = len(seen)
        codes = codes[:-1] * size + ids[k:]
        top *= size
    return codes if len(ids) >= n else codes[:0]
