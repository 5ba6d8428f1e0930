"""Quality rules judged per document and per host.

Two rules reject a document by its own text: too few words, or too many
words inside three-word phrases that the text repeats.  Hosts whose
documents fail often are then rejected as a whole.  A host with few
documents has an unreliable failure rate, so each rate is pulled towards
the corpus by a beta prior that is fitted to the spread of all hosts.

Defined results: a null or empty text has no words and fails.  A document
without a host is judged by its own text alone.  Repeated rows count and
are judged each.  Input columns keep
their names and values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.joins import measured
from tidewater.llm.text import annotate, count_bytes, ngram_codes, packed, split_words
from tidewater.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5
#: The prior weighs at least as much as so many documents, however far hosts differ.
MIN_PRIOR_DOCUMENTS = 10
PHRASE_WORDS = 3

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, list(b" \t\n\v\f\r"))
#: The first byte of every character that is part of a word.
_WORD_CHARACTER = ~_SPACE & ((_BYTE < 0x80) | (_BYTE >= 0xC0))
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0)
    ids = lines.indices.to_numpy()
    kept = filled.to_numpy(zero_copy_only=False)[ids] if len(ids) else np.zeros(0, bool)
    rows, ids = rows[kept], ids[kept]
    first = np.unique(rows.astype(np.int64) << 32 | ids) >> 32
    return np.bincount(rows, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def _repeated_phrase_words(rows: np.ndarray, ids: np.ndarray, size: int, n_texts: int) -> np.ndarray:
    at = np.flatnonzero(rows[:-PHRASE_WORDS + 1] == rows[PHRASE_WORDS - 1:])
    codes = ngram_codes(ids, size, PHRASE_WORDS)[at]
    order = np.argsort(codes, kind="stable")  # equal phrases keep the order of their texts
    same = (np.diff(codes[order]) == 0) & (np.diff(rows[at[order]]) == 0)
    starts = at[np.concatenate([order[1:][same], order[:-1][same]])]
    inside = np.zeros(len(rows), bool)
    for k in range(PHRASE_WORDS):
        inside[starts + k] = True
    return np.bincount(rows[inside], minlength=n_texts)


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """The fields of ``MEASURES`` for each text."""
    words, rows = split_words(texts)
    words = words.dictionary_encode()
    return [
        np.bincount(rows, minlength=len(texts)),
        count_bytes(texts, _WORD_CHARACTER),
        count_bytes(texts, _SYMBOL),
        _repeated_lines(texts),
        _repeated_phrase_words(rows, words.indices.to_numpy(), len(words.dictionary), len(texts)),
    ]


def fails(measures: Column) -> Column:
    """Whether a document's own text breaks a rule."""
    words = measures["n_words"]
    return (words < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * words)


def _prior(hosts: int, documents: int, failed: float, squares: float, spread: float) -> tuple[float, float]:
    """The prior's failure rate, and its weight in documents.

    ``squares`` sums the squared documents per host, and ``spread`` each
    host's failures times its failure rate.
    """
    mean = failed / documents
    chance = mean * (1 - mean)
    excess = spread - documents * mean * mean - (hosts - 1) * chance
    room = (documents - squares / documents - (hosts - 1)) * chance
    share = min(max(excess / room, 1e-4), 1.0) if room > 0 else 1.0
    return mean, max(1 / share - 1, MIN_PRIOR_DOCUMENTS)


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host the failure rate pulled towards the corpus.

    ``failures`` has the columns ``host`` and ``failed``.  The prior's mean
    is the corpus rate.  Its weight, in documents, follows from how much the
    hosts' rates differ beyond what chance explains: none beyond chance
    gives a heavy prior, large differences give a light one.  One large bad
    host would otherwise make it so light that two short documents could
    condemn a small host.
    """
    shared_dir(failures.sparkSession)
    n, k = F.col("n"), F.col("k")
    hosts = (failures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("double")).alias("k")).checkpoint())
    totals = hosts.agg(F.count("*"), F.sum(n), F.sum(k), F.sum(n * n.cast("double")), F.sum(k * k / n)).first()
    mean, weight = _prior(*totals) if totals[0] else (0.0, 1.0)
    return hosts.select("host", ((k + mean * weight) / (n + weight)).alias("rate"))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE,
          with_text: bool = True) -> DataFrame:
    """``(row, m, failed, host_rate, kept)`` for every document.

    ``row`` holds its columns, ``m`` its ``MEASURES``; ``failed`` is the
    verdict on its own text and ``kept`` the final one.  The texts are read
    twice, once for the hosts' rates and once for the documents, so nothing
    is stored.
    """
    texts = docs.select(F.col(host).alias("host"), "text")
    failures = annotate(texts, "m", MEASURES, measure_texts, drop=("text",))
    rates = measured(host_rates(failures.select("host", fails(F.col("m")).alias("failed"))))
    row = docs if with_text else docs.drop("text")
    found = annotate(docs.select(packed(row), F.col(host).alias("own"), "text"), "m", MEASURES, measure_texts, drop=("text",))
    failed = fails(F.col("m"))
    kept = ~failed & (F.coalesce("rate", F.lit(0.0)) <= max_host_rate)
    return found.join(rates, found["own"] == rates["host"], "left").select(
        "row", "m", failed.alias("failed"), F.col("rate").alias("host_rate"), kept.alias("kept"))


def keep_good(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The documents that pass the rules and whose host does, unchanged."""
    return judge(docs, host, max_host_rate).where("kept").select("row.*")
