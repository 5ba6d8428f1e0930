"""Counting a byte-level tokenizer's tokens with a finite-state transducer.

Byte-pair merges look as if they needed the whole word.  They do not: the
tokens of a prefix are fixed by its last token, and which token comes last
after one more byte depends only on the few places where a token still under
way may have begun.  Those places make up a state.  A step by one byte leads
to one next state, and is annotated with the change in the number of tokens.
States are compiled when a text first needs them.  Words that recur are then
looked up.

A long text is cut into chunks, which many tasks count.  A chunk maps any state
before it to a count and a state behind it.  All those states run together at a
border where tokens meet whatever the neighbours hold: the end of a word, or
inside a long word a place that the transducer reaches from every possible
start.  So the map is kept as the text up to its first such border, the count
between, and the text from its last one.  Two maps compose into one of the same
form, in any grouping, and are combined like a tree.

Only a word without any such border, such as one letter repeated a million
times, is put together again and counted by one task.

Defined results: null and empty texts have no tokens, and an empty table gives
an empty one.  Rows may repeat and ids may be null.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.text import annotate, free_name

CHUNK_CHARS = 1 << 20
#: How far from its ends a chunk looks for borders inside long words.
EDGE_CHARS = 512
#: How many neighbouring chunks one task combines.
NEIGHBOURS = 64
#: Words and states that a Python worker remembers.
REMEMBERED = 300_000
#: How byte-level tokenizers of this family split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_END = regex.compile(r"\S(?=\s)")
_LAST_WORD_END = regex.compile(r"(?r)\S(?=\s)")
_LETTERS = regex.compile(r"\p{L}+")

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Transducer:
    """Bytes of one word in, number of tokens out."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        letters = byte_letters()
        self._rank = {}      # a pair of tokens -> when it merges
        self._made = {}      # a token -> when it was merged, and from what
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._rank[left, right] = rank
            self._made.setdefault(whole, (rank, left, right))
        self._next: dict[int, int] = {}  # vocabulary trie: place << 8 | byte -> place
        self._token = [-1]
        self._inner = [False]
        self._length = {}    # a token -> its bytes
        for token, number in vocabulary.items():
            place = 0
            if not all(c in letters for c in token):
                continue  # a special token
            for c in token:
                self._inner[place] = True
                step = place << 8 | letters[c]
                if step not in self._next:
                    self._next[step] = len(self._token)
                    self._token.append(-1)
                    self._inner.append(False)
                place = self._next[step]
            self._token[place] = number
            self._length[number] = len(token)
        self._reach = max(self._length.values()) - 1
        self._apart: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self._states, self._numbers, self._steps = [start], {start: 0}, {}

    def _number(self, entries: tuple) -> int:
        if entries not in self._numbers:
            self._numbers[entries] = len(self._states)
            self._states.append(entries)
        return self._numbers[entries]

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens both survive: no merge across their border came first."""
        if (known := self._apart.get((a, b))) is not None:
            return known
        pair, until = (a, b), float("inf")
        while True:
            if self._rank.get((a, b), until) < until:
                out = False
                break
            made_a, made_b = (self._made.get(x, (-1, None, None)) for x in (a, b))
            if made_a[0] < 0 and made_b[0] < 0:
                out = True
                break
            if made_b[0] >= made_a[0]:   # undo the later merge; equal ones merge from the left
                until, b = made_b[0] + 0.5, made_b[1]
            else:
                until, a = made_a[0], made_a[2]
        self._apart[pair] = out
        return out

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state, and the change in the number of tokens."""
        last, change, going = None, 0, []
        for place, before, count in self._states[state]:
            place = self._next.get(place << 8 | byte)
            if place is None:
                continue
            token = self._token[place]
            if last is None and token >= 0 and (before < 0 or self._stay_apart(before, token)):
                last, change = token, count + 1
            if self._inner[place]:
                going.append((place, before, count))
        if last is None:
            raise ValueError("the vocabulary has no token for a byte")
        entries = (*((place, before, count - change) for place, before, count in going), (0, last, 0))
        return self._number(entries), change

    def _compile(self, state: int, byte: int) -> int:
        """Add a transition, and return the state's number: it is new when all other states had to be forgotten."""
        if len(self._states) > REMEMBERED:
            entries = self._states[state]
            self._reset()
            state = self._number(entries)
        self._steps[state << 8 | byte] = self._step(state, byte)
        return state

    def count(self, word: bytes) -> int:
        """The number of tokens of one word."""
        state, tokens, steps = 0, 0, self._steps
        for byte in word:
            if (step := steps.get(state << 8 | byte)) is None:
                state = self._compile(state, byte)
                steps = self._steps
                step = steps[state << 8 | byte]
            state, change = step
            tokens += change
        return tokens

    def borders(self, part: bytes) -> set[int]:
        """Places inside a part of a word where two tokens meet, whatever the word holds around the part.

        A token from outside reaches in by less than the longest token.  From
        the place where it ends, the tokens are those of the rest read by itself.
        So a border is certain if every such start and every such end share it.
        """
        reach, size, shared = self._reach, len(part), None
        if size <= 2 * reach:
            return set()
        for start in range(reach + 1):
            state, back = 0, {}  # back: the end of a prefix -> where its last token begins
            for end in range(start + 1, size + 1):
                state = state if state << 8 | part[end - 1] in self._steps else self._compile(state, part[end - 1])
                state = self._steps[state << 8 | part[end - 1]][0]
                back[end] = end - self._length[self._states[state][-1][1]]
            ends = set(range(size - reach, size + 1))
            while len(ends) > 1:
                ends.add(back[latest := max(ends)])
                ends.remove(latest)
            place, = ends
            passed = {place}
            while place > start:
                place = back[place]
                passed.add(place)
            shared = passed if shared is None else shared & passed
            if not shared:
                break
        return shared


class Chunk(NamedTuple):
    """What a stretch of text adds: ``first`` and ``last`` still depend on its neighbours.

    A stretch without a certain border has ``count`` None and is all ``first``.
    """

    first: str
    count: int | None = None
    last: str = ""


class TokenCounter(dict):
    """The number of tokens of texts; the dictionary remembers that of each word."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        model = json.loads(definition)
        split = model["pre_tokenizer"] or {}
        if model["model"]["type"] != "BPE" or model["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only plain byte-level pair tokenizers are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self._transducer = Transducer(model["model"]["vocab"], merges)
        special = [t["content"] for t in model["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        # Else a special token could begin or end among the letters of a word.
        self._whole_words = not any(t[:1].isalpha() or t[-1:].isalpha() for t in special)

    def __missing__(self, word: str) -> int:
        found = self._transducer.count(word.encode())
        if len(word) <= EDGE_CHARS:
            self[word] = found
        return found

    def direct(self, text: str) -> int:
        """The number of tokens of a text, read at once."""
        parts = self._special.split(text) if self._special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(p))) for p in parts)

    def _border(self, part: str) -> int | None:
        """A place in a short stretch where tokens meet for certain: where white space follows a word, or inside a long word."""
        if found := _WORD_END.search(part):
            return found.end()
        if not self._whole_words or not _LETTERS.fullmatch(part):
            return None
        data = part.encode()
        whole = (k for k in self._transducer.borders(data) if data[k] & 0xC0 != 0x80)  # not inside a character
        return next((len(data[:k].decode()) for k in whole), None)

    def chunk(self, text: str) -> Chunk:
        """The map of a stretch of text."""
        start = self._border(text[:EDGE_CHARS])
        if start is None:
            if not (found := _WORD_END.search(text)):
                return Chunk(text)
            start = found.end()
        edge = max(start, len(text) - EDGE_CHARS)
        end = self._border(text[edge:])
        if end is None:
            found = _LAST_WORD_END.search(text, start)
            end = found.end() if found else start
        else:
            end += edge
        return Chunk(text[:start], self.direct(text[start:end]), text[end:])

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """The map of two neighbouring stretches."""
        if a.count is None and b.count is None:
            joined = a.first + b.first
            return self.chunk(joined) if _WORD_END.search(joined, max(0, len(a.first) - 1)) else Chunk(joined)
        if a.count is None:
            return Chunk(a.first + b.first, b.count, b.last)
        if b.count is None:
            return Chunk(a.first, a.count, a.last + b.first)
        return Chunk(a.first, a.count + self.direct(a.last + b.first) + b.count, b.last)

    def total(self, whole: Chunk) -> int:
        """The number of tokens of a text, from the map of all of it."""
        return self.direct(whole.first) + (whole.count or 0) + self.direct(whole.last)


@lru_cache(maxsize=2)
def _only_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _counter(definition: str) -> TokenCounter:
    """This worker's counter, with room for more words."""
    counter = _only_counter(definition)
    if len(counter) > REMEMBERED:
        counter.clear()
    return counter


def count_tokens(docs: DataFrame, name: str, tokenizer_file: str, drop: tuple[str, ...] = ("text",),
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with a struct column ``name`` of ``n_bytes`` and ``n_tokens`` of each text.

    Texts of more than ``chunk_chars`` characters are counted in chunks, equal ones once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def measure(texts: pa.Array) -> list[np.ndarray]:
        counter = _counter(definition.value)
        found = texts.to_pylist()
        return [np.array([len(t.encode()) for t in found], np.int64), np.array([counter.direct(t) for t in found], np.int64)]

    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = annotate(docs.where(~is_long), name, COUNTS, measure, drop)

    long, text, counted = docs.where(is_long), free_name(docs, "_text"), free_name(docs, "_counted")
    key = F.sha2("text", 256)
    counts = _count_chunks(long.select(key.alias("key"), "text"), definition, chunk_chars).select(F.struct("key", "n_tokens").alias(counted))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in drop]
    long = long.select(*kept, F.struct(key.alias("key"), F.octet_length("text").cast("long").alias("n_bytes")).alias(text))
    return short.union(long.join(counts, F.col(f"{text}.key") == F.col(f"{counted}.key")).select(
        *kept, F.struct(f"{text}.n_bytes", f"{counted}.n_tokens").alias(name)))


def _count_chunks(texts: DataFrame, definition, chunk_chars: int) -> DataFrame:
    """``(key, n_tokens)`` of long texts, whose chunks are counted wherever there is room."""
    chunk_map = "key string, at long, first string, count long, last string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = text.as_py()
                for at, start in enumerate(range(0, len(text), chunk_chars)):
                    yield pa.RecordBatch.from_pydict({"key": [key.as_py()], "at": [at], "text": [text[start:start + chunk_chars]]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = _counter(definition.value).chunk(batch["text"][row].as_py())
                yield pa.RecordBatch.from_arrays([batch["key"][row:row + 1], batch["at"][row:row + 1], pa.array([found.first], pa.string()),
                                                  pa.array([found.count], pa.int64()), pa.array([found.last], pa.string())],
                                                 ["key", "at", "first", "count", "last"])

    def composed(maps: pa.Table) -> Chunk:
        return reduce(_counter(definition.value).compose, (Chunk(m["first"], m["count"], m["last"]) for m in maps.sort_by("at").to_pylist()))

    def combine(maps: pa.Table) -> pa.Table:
        whole, first = composed(maps), maps.sort_by("at").slice(0, 1)
        return pa.table({"key": first["key"], "at": first["at"], "first": pa.array([whole.first], pa.string()),
                         "count": pa.array([whole.count], pa.int64()), "last": pa.array([whole.last], pa.string())})

    def finish(maps: pa.Table) -> pa.Table:
        return pa.table({"key": maps["key"][:1], "n_tokens": pa.array([_counter(definition.value).total(composed(maps))], pa.int64())})

    chunks = texts.mapInArrow(cut, "key string, at long, text string").dropDuplicates(["key", "at"])
    maps = chunks.mapInArrow(read, chunk_map)
    maps = maps.withColumn("near", F.floor(F.col("at") / NEIGHBOURS)).groupBy("key", "near").applyInArrow(combine, chunk_map)
    return maps.groupBy("key").applyInArrow(finish, "key string, n_tokens long")
