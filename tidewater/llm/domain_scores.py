"""Scoring documents by cross-entropy difference between two word-pair models.

A target model learns from chosen documents, a background model from all.
Both use the same vocabulary, which is every word of the corpus, and the same
smoothing, so their losses on a word can be compared.  A document's score is
its loss per word under the target model minus that under the background
model: the lower, the closer to the target.  Each document is scored by
models that leave its own words out.

Counts of words and of word pairs grow with the corpus, so no task holds them
all.  Documents are packed into blocks of word numbers, each with its own
vocabulary.  Each block asks for the counts of its words and pairs under
64-bit keys, with one request for each of a fixed number of key ranges.  The
requests of a team of blocks for one range are added up and asked on together,
again in a fixed number of narrower ranges, until one team is left.  The totals
return the same way, in the order in which they were asked for.  So the number
of requests follows that of the blocks, a word that every block has is added up
in steps, and nothing that grows with the corpus is broadcast or sent to the
driver.

Defined results: a document without words has no score.  Without any target
document, the target model is the same for every word.  Rows that repeat an
id are scored each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joins import measured
from tidewater.llm.packing import packed_numbers, unpacked_numbers
from tidewater.llm.text import slices, split_words
from tidewater.session import shared_dir

#: The single-word models leave room for all words of the corpus, and for so many at least.
WORDS = 65_536
#: Weight of the single-word model in the word-pair model, in words.
SMOOTHING = 64.0
BLOCK_WORDS = 1_500_000
#: A block or team asks in two to the power of so many ranges of keys; a team has about as many members.
FAN_BITS = 7
#: Words have odd keys, and so has the start of a text.  The key of a pair, an odd multiple of one plus the other, is even.
_START, _FACTOR = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E3779B97F4A7C15)


def _keyed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words, the words of all texts as indices into them, and their text numbers."""
    words, rows = split_words(pc.fill_null(texts, ""))
    words = words.dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.large_binary()).to_pylist()]
    return np.array(hashes, np.uint64) | np.uint64(1), words.indices.to_numpy(), rows


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Documents ``(doc_id, target, text)`` packed into blocks of word numbers, with the keys of the block's words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, number, task = [], 0, 0, TaskContext.get().partitionId()

        def block() -> pa.RecordBatch:
            keys, place = np.unique(np.concatenate([h[3] for h in held]), return_inverse=True)
            starts = np.cumsum([0, *(len(h[3]) for h in held)])
            ids = np.concatenate([place[start:][h[4]] for start, h in zip(starts, held)])
            # Frequent words get low numbers, and words about as frequent stand in the order of their keys: both compress well.
            order = np.lexsort((keys, -np.floor(np.log2(np.bincount(ids, minlength=len(keys))))))
            rank = np.empty(len(keys), np.uint32)
            rank[order] = np.arange(len(keys))
            return pa.RecordBatch.from_pydict({
                "block": [task << 32 | number], "doc_ids": [[i for h in held for i in h[0]]],
                "targets": [[t for h in held for t in h[1]]], "lengths": [np.concatenate([h[2] for h in held])],
                "n_keys": [len(keys)], "keys": [packed_numbers(np.diff(keys[order], prepend=np.uint64(0)))],
                "n_words": [len(ids)], "words": [packed_numbers(rank[ids])]})

        for batch in batches:
            for part in slices(batch):
                keys, ids, rows = _keyed(part["text"])
                held.append((part["doc_id"].to_pylist(), part["target"].to_pylist(),
                             np.bincount(rows, minlength=part.num_rows), keys, ids))
                words += len(ids)
                if words >= block_words:
                    yield block()
                    held, words, number = [], 0, number + 1
        if held:
            yield block()

    return docs.mapInArrow(run, "block long, doc_ids array<long>, targets array<boolean>, lengths array<long>, "
                                "n_keys long, keys binary, n_words long, words binary")


class _Block:
    """A block's words with what stands before each, the document of each, and the block's counts.

    ``counts`` has a column for each word and then for each pair: occurrences
    in all and in target documents, and the same at the end of a text.  The
    last two are kept for words only.  ``order`` sorts the columns by ``keys``.
    """

    def __init__(self, row: dict) -> None:
        self.lengths = np.array(row["lengths"], np.int64)
        self.docs = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.targets = np.array(row["targets"], bool)
        self.chosen = self.targets[self.docs]
        keys = np.cumsum(unpacked_numbers(row["keys"], row["n_keys"], np.uint64)[0], dtype=np.uint64)
        self.size = len(keys)  # also the number of the start of a text
        self.words = unpacked_numbers(row["words"], row["n_words"], np.uint32)[0].astype(np.int64)
        ends = np.cumsum(self.lengths)[self.lengths > 0]
        self.before = np.roll(self.words, 1)
        self.before[ends - self.lengths[self.lengths > 0]] = self.size
        pairs, self.pairs, n = np.unique(self.before * (self.size + 1) + self.words, return_inverse=True, return_counts=True)
        before, word = np.divmod(pairs, self.size + 1)
        self.keys = np.concatenate([keys, np.append(keys, _START)[before] * _FACTOR + keys[word]])
        self.order = np.argsort(self.keys)
        self.counts = np.zeros((4, len(self.keys)), np.int64)
        last = self.words[ends - 1]
        for k, ids in enumerate((self.words, self.words[self.chosen], last, last[self.chosen[ends - 1]])):
            self.counts[k, :self.size] = np.bincount(ids, minlength=self.size)
        self.counts[0, self.size:] = n
        self.counts[1, self.size:] = np.bincount(self.pairs[self.chosen], minlength=len(pairs))

    def own(self, ids: np.ndarray, size: int) -> np.ndarray:
        """How often each word's id occurs in the word's own document."""
        _, place, counts = np.unique(self.docs * size + ids, return_inverse=True, return_counts=True)
        return counts[place]


REQUEST = "asker long, range long, size long, counts binary"


def _requests(asker: int, keys: np.ndarray, counts: np.ndarray, within: int, used: int, bits: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut where the next ``bits`` bits change.

    All keys begin with the ``used`` bits of ``within``.
    """
    ranges = within << bits | np.arange(1 << bits)
    cuts = [0, *np.searchsorted(keys, np.array([int(r) << (64 - used - bits) for r in ranges[1:]], np.uint64)), len(keys)]
    return pa.RecordBatch.from_pydict({
        "asker": np.full(len(ranges), asker), "range": ranges, "size": np.diff(cuts),
        "counts": [packed_numbers(np.diff(keys[i:j], prepend=np.uint64(0)), *counts[:, i:j]) for i, j in zip(cuts, cuts[1:])]})


def _added(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all requests, their total counts, and the place there of each key asked for."""
    asked = [unpacked_numbers(c, n, np.uint64, *[np.int64] * 4) for c, n in zip(requests["counts"].to_pylist(), requests["size"].to_pylist())]
    keys, place = np.unique(np.concatenate([np.cumsum(a[0], dtype=np.uint64) for a in asked]), return_inverse=True)
    totals = [np.bincount(place, weights=np.concatenate([a[k] for a in asked]), minlength=len(keys)) for k in range(1, 5)]
    return keys, np.array(totals, np.int64), place


def _answers(requests: pa.Table, totals: np.ndarray, place: np.ndarray, sums: list[int]) -> pa.Table:
    """The totals that each request asked for, with ``sums`` over all words of the range."""
    ends, sizes = np.cumsum(requests["size"].to_numpy()), requests["size"].to_pylist()
    found = [packed_numbers(*totals[:, place[end - n:end]]) for end, n in zip(ends, sizes)]
    return requests.set_column(3, "counts", pa.array(found, pa.binary())).append_column(
        "sums", pa.array([sums] * len(sizes), pa.list_(pa.int64())))


def _ask_on(used: int, bits: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """A function that adds up a team's requests for one range and cuts them into narrower ones."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        keys, totals, _ = _added(group)
        return pa.Table.from_batches([_requests(key[1].as_py(), keys, totals, key[0].as_py(), used, bits)])

    return run


def request_levels(blocks: DataFrame, bits: int) -> list[tuple[DataFrame, Column | None]]:
    """The requests of the blocks, of teams of blocks, and so on, each with the number of the team that adds them up."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                b = _Block(row)
                yield _requests(row["block"], b.keys[b.order], b.counts[:, b.order], 0, 0, bits)

    askers, levels = blocks.count(), []
    requests = blocks.mapInArrow(ask, REQUEST)
    while askers > 1 << bits:
        askers = -(-askers >> bits)
        team = F.pmod(F.xxhash64("asker"), F.lit(askers))
        levels.append((requests, team))
        requests = requests.groupBy("range", team.alias("team")).applyInArrow(_ask_on(bits * len(levels), bits), REQUEST)
    return [*levels, (requests, None)]


def _totals(blocks: DataFrame, bits: int) -> DataFrame:
    """For every block and range of keys, the total counts of the block's keys.

    ``sums`` adds up the range's words: the four counts, and how many distinct
    ones there are.
    """
    def answer(group: pa.Table) -> pa.Table:
        keys, totals, place = _added(group)
        word = keys % 2 == 1
        return _answers(group, totals, place, [*totals[:, word].sum(axis=1).tolist(), int(word.sum())])

    def hand_down(group: pa.Table, found: pa.Table) -> pa.Table:
        place, found = _added(group)[2], found.sort_by("range").to_pylist()
        totals = np.concatenate([unpacked_numbers(r["counts"], r["size"], *[np.int64] * 4) for r in found], axis=1)
        return _answers(group, totals, place, np.sum([r["sums"] for r in found], axis=0).tolist())

    *below, (last, _) = request_levels(blocks, bits)
    kind = f"{REQUEST}, sums array<long>"
    found = last.groupBy("range").applyInArrow(answer, kind)
    for requests, team in reversed(below):
        above = found.groupBy(F.shiftright("range", bits).alias("range"), F.col("asker").alias("team"))
        found = requests.groupBy("range", team.alias("team")).cogroup(above).applyInArrow(hand_down, kind)
    return found


def score(docs: DataFrame, targets: DataFrame, smoothing: float = SMOOTHING, block_words: int = BLOCK_WORDS,
          fan_bits: int = FAN_BITS) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` for every document.

    ``targets`` has the ``doc_id`` of each document of the target model.
    Losses are in nats per word.
    """
    shared_dir(docs.sparkSession)
    chosen = measured(targets.select(F.col("doc_id").alias("chosen")).where("chosen IS NOT NULL").distinct())
    marked = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen"), "left").select(
        "doc_id", F.col("chosen").isNotNull().alias("target"), "text")
    blocks = _blocks(marked, block_words).checkpoint()

    def losses(own: pa.Table, found: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        b, answers = _Block(row), sorted(found.to_pylist(), key=lambda r: r["range"])
        b.counts[:, b.order] = np.concatenate([unpacked_numbers(r["counts"], r["size"], *[np.int64] * 4) for r in answers], axis=1)
        *sums, distinct = np.sum([r["sums"] for r in answers], axis=0)
        own_pair, own_word, own_before = b.own(b.pairs, len(b.keys)), b.own(b.words, b.size), b.own(b.before, b.size + 1)
        length, out = b.lengths[b.docs], []
        for model, left_out in ((1, b.chosen), (0, np.ones(len(b.words), bool))):  # target, background
            words, pairs = np.split(b.counts[model], [b.size])
            before = np.append(words - b.counts[2 + model, :b.size], sums[2 + model])  # every text with words has one end
            single = (words[b.words] - own_word * left_out + 1) / (sums[model] - length * left_out + max(WORDS, distinct))
            pair = pairs[b.pairs] - own_pair * left_out + smoothing * single
            loss = -np.log(pair / (before[b.before] - own_before * left_out + smoothing))
            out.append(np.bincount(b.docs, weights=loss, minlength=len(b.lengths)))
        with np.errstate(invalid="ignore"):
            target, background = (pa.array(x / b.lengths, mask=b.lengths == 0) for x in out)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": b.lengths, "target_loss": target,
                         "background_loss": background})

    scored = blocks.groupBy("block").cogroup(_totals(blocks, fan_bits).groupBy("asker")).applyInArrow(
        losses, "doc_id long, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
