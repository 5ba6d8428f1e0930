"""Phrases whose words occur together far more often than apart.

Counting every phrase of two, three and four words by itself would make a row
for each phrase at each place.  Only the longest window is counted here: each
word with the three words that follow it, padded where a piece of text ends.
A ROLLUP over the window's columns then sums the windows into the counts of
their shorter beginnings.

Most windows are rare and cannot hold a frequent phrase.  So words and pairs
are counted first, by 64-bit codes, then the windows of three whose pairs are
frequent.  The frequent ones are marked by their codes in two bit tables of
fixed size, and the last pass ends every window before it becomes rare.  A rare
window may share a bit with a frequent one; it is then counted in vain, and
falls at the end.  What is left are few windows, which the tasks add up before
anything is shuffled.

A phrase is scored at its weakest cut: its count over those of its two parts.
A phrase that nearly always stands within a longer one is dropped.

Defined results: null and empty texts have no words, and a null language is
``und``.  Rows count by themselves, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import LOWER_ASCII, raw, slices, split_words, translated
from tidewater.session import shared_dir

MIN_COUNT = 30
LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: Each bit table has two to the power of so many places.
TABLE_BITS = 27
SLICE_BYTES = 8 << 20
#: The window sizes that each bit table marks.  Those of four words need none: few have two frequent halves of three.
TABLES = ((1, 2), (3,))
#: A table is put together from parts of two to the power of so many places.
_CHUNK_BITS = 16
_SPACES = np.array([b in b" \t.,;:!?\n\x0b\x0c\r" for b in range(256)])
_ENDS = np.array([b in b".,;:!?\n\x0b\x0c\r" for b in range(256)])
_WORDS_ONLY = bytes(0x20 if _SPACES[b] else LOWER_ASCII[b] for b in range(256))


class Words:
    """The words of some texts in a row, and which of them the next one follows within a piece."""

    def __init__(self, texts: pa.Array) -> None:
        data, starts = raw(texts)
        words, rows = split_words(translated(texts, _WORDS_ONLY))
        inside = ~_SPACES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = starts[:-1][np.diff(starts) > 0]
        first[begins] = inside[begins]
        pieces = np.cumsum(_ENDS[data])[first] + rows
        self.linked = pieces[1:] == pieces[:-1]
        encoded = words.dictionary_encode()
        self.distinct, self.ids = encoded.dictionary, encoded.indices.to_numpy()
        hashes = [xxhash.xxh64_intdigest(w) for w in self.distinct.cast(pa.large_binary()).to_pylist()]
        self._hashes = np.array(hashes, np.uint64)

    def windows(self, language: str, bits: int, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, then two and more: each window's code, and whether it may be frequent.

        ``tables`` are the first of ``TABLES``.  A code's first ``bits`` bits are its place there.
        """
        seed = np.uint64(xxhash.xxh64_intdigest(language))
        own = ((self._hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15))[self.ids]
        codes, fits = own, np.ones(len(own), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                codes = codes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + own[size - 1:]
                codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
                fits = fits[:-1] & fits[1:]
            if size == 2:
                fits &= self.linked
            for table in (t for t, sizes in zip(tables, TABLES) if size in sizes):
                places = (codes >> np.uint64(64 - bits)).astype(np.uint32)
                fits &= table[places >> 3] << (places & 7).astype(np.uint8) & 128 > 0
            yield codes, fits


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for part in slices(batch, max_bytes=SLICE_BYTES):
            for language in pc.unique(part["lang"]).to_pylist():
                texts = part["text"].filter(pc.equal(part["lang"], language))
                found = Words(texts)
                if len(found.ids):
                    yield language, found
    pa.default_memory_pool().release_unused()  # the worker stays for other tasks


def _frequent(docs: DataFrame, min_count: int, bits: int, earlier: list[np.ndarray]) -> np.ndarray:
    """The next bit table, which marks the windows of its sizes that occur ``min_count`` times."""
    shared, sizes = docs.sparkSession.sparkContext.broadcast(earlier), TABLES[len(earlier)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            windows = enumerate(words.windows(language, bits, shared.value), 1)
            codes, n = np.unique(np.concatenate([codes[fits] for size, (codes, fits) in windows if size in sizes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    def mark(key: tuple, group: pa.Table) -> pa.Table:
        marks = np.zeros(1 << _CHUNK_BITS, bool)
        marks[group["place"].to_numpy() % len(marks)] = True
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "marks": [np.packbits(marks).tobytes()]})

    codes = docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    places = codes.select(F.shiftrightunsigned("code", 64 - bits).alias("place")).distinct()
    chunks = places.groupBy(F.shiftright("place", _CHUNK_BITS).alias("chunk")).applyInArrow(mark, "chunk int, marks binary")
    found = np.zeros((1 << (bits - _CHUNK_BITS), 1 << (_CHUNK_BITS - 3)), np.uint8)
    for chunk, marks in chunks.collect():  # the table, whose size is fixed
        found[chunk] = np.frombuffer(marks, np.uint8)
    return found.ravel()


def _windows(docs: DataFrame, tables: list[np.ndarray], bits: int) -> DataFrame:
    """``(lang, window, n)``: how often each word stands before the next ones, as far as they may be frequent.

    Words that are too rare are counted together, as the empty window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            n, columns = len(words.ids), []
            for k, (_, fits) in enumerate(words.windows(language, bits, shared.value)):
                column, missing = np.zeros(n, np.int32), np.ones(n, bool)
                column[:len(fits)], missing[:len(fits)] = words.ids[k:], ~fits
                columns.append(pa.array(column, mask=missing))
            found = pa.table(columns, WORDS).group_by(WORDS, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            for part in found.to_batches(max_chunksize=100_000):
                texts = [words.distinct.take(part[w]).cast(pa.string()) for w in WORDS]
                first = pc.fill_null(texts[0], "")  # so that every row has a text to join
                window = pc.binary_join_element_wise(first, *texts[1:], " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(language, part.num_rows), window, part["count_all"]], ["lang", "window", "n"])

    return docs.mapInArrow(run, "lang string, window string, n long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(lang, size, phrase, n)`` for every phrase of up to four words that occurs ``min_count`` times.

    The row of size 0 counts all words of a language.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    tables: list[np.ndarray] = []
    for _ in TABLES:
        tables.append(_frequent(docs, min_count, table_bits, tables))
    # Added up as they are first: the ROLLUP makes five rows of each.
    windows = _windows(docs, tables, table_bits).groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = F.split(F.nullif("window", F.lit("")), " ")
    windows = windows.select("lang", "n", *(F.get(words, F.lit(k)).alias(w) for k, w in enumerate(WORDS)))
    counts = docs.sparkSession.sql(
        f"SELECT lang, {', '.join(WORDS)}, CAST(SUM(n) AS BIGINT) AS n, grouping_id() AS summed "
        f"FROM {{windows}} GROUP BY lang, ROLLUP({', '.join(WORDS)})", windows=windows)
    # Summing the last k columns sets the last k bits of grouping_id.
    size = LONGEST - F.bit_count("summed")
    whole = F.get(F.array(*WORDS), size - 1).isNotNull() & (F.col("n") >= min_count)
    return counts.where((size == 0) | whole).select(
        "lang", size.alias("size"), F.concat_ws(" ", *WORDS).alias("phrase"), "n")


def _part(first: str, size: str) -> F.Column:
    """``size`` words of the column ``words`` from word ``first`` on."""
    return F.array_join(F.expr(f"slice(words, {first}, {size})"), " ")


def collocations(docs: DataFrame, most: int, min_count: int = MIN_COUNT, absorbed: int = 80,
                 table_bits: int = TABLE_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a``, ``l`` and ``r`` count the phrase and its parts at the weakest cut,
    ``n`` all words of the language; ``score`` is 2,000,000 * a / (l + r),
    rounded down.  A phrase is dropped if a longer one with its words has
    ``absorbed`` percent of its count.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    counts = phrase_counts(docs, min_count, table_bits).checkpoint()
    longer = counts.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "size - k").alias("right"))
    known = counts.where("size >= 1").select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr("CAST(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (l + r) AS BIGINT)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    inner = longer.where("size >= 3").select("lang", "words", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), f -> struct(f, s))))")).alias("at"))
    covered = inner.groupBy("lang", _part("at.f", "at.s").alias("phrase")).agg(F.max("a").alias("most"))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.col("most") * 100 < F.col("a") * absorbed))
    # The best of each language are first sought in many parts, then among the parts' best.
    parts = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", parts], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    words = counts.where("size = 0").select("lang", "n")
    return kept.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
