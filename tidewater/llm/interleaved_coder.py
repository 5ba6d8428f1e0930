"""A range coder for token ids: table-based asymmetric numerals in interleaved lanes.

Ids are dealt to lanes in turn.  Each lane is a number that absorbs one id
per step, so a step is a few array operations over all lanes.  When a lane
grows too large, its low 32 bits move to a word stream that all lanes
share.  Decoding runs backwards through the same states, so it yields the
ids in their order.  Checkpoints keep the lanes and the place in the stream every so many
steps; decoding can start at any of them, and all stretches are decoded side
by side.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 18
LANES = 1024
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``2 ** SCALE_BITS``, with at least 1 for every id that occurs."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    occurs = counts > 0
    if occurs.sum() > size:
        raise ValueError(f"more than {size} different ids")
    room = size - int(occurs.sum())
    table = occurs.astype(np.int64) + (counts.astype(np.float64) / max(total, 1) * room).astype(np.int64)
    if total:
        table[np.argmax(counts)] += size - table.sum()
    return table.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of ids that share one frequency table."""

    def __init__(self, table: np.ndarray) -> None:
        self.frequency = table.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray) -> dict:
        """A block: its words, checkpoints, the number of ids, and a checksum of the ids."""
        n = len(ids)
        lanes = max(1, min(LANES, n // CHECKPOINT_STEPS))
        steps = -(-n // lanes)
        grid = np.concatenate([ids, np.repeat(ids[:1], steps * lanes - n)]).reshape(steps, lanes)
        state, words, states = np.full(lanes, _LOW), [], []
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[grid[step]]
            full = state >= frequency << (np.uint64(63) - _SCALE)
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> _WORD, state)
            quotient = state // frequency
            state = (quotient << _SCALE) + (state - quotient * frequency) + self.start[grid[step]]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
        words.reverse()
        places = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)[:-1:CHECKPOINT_STEPS]
        return {"n_tokens": n, "lanes": lanes, "words": np.concatenate([*words, np.zeros(0, np.uint32)]).tobytes(),
                "states": np.concatenate([*states[::-1], np.zeros(0, np.uint64)]).tobytes(), "places": places.tolist(),
                "crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    def decode(self, block: dict) -> np.ndarray:
        """The ids of a block; an error if they do not match its checksum."""
        n, lanes = block["n_tokens"], block["lanes"]
        state = np.frombuffer(block["states"], np.uint64).reshape(-1, lanes)
        words = np.append(np.frombuffer(block["words"], np.uint32), np.uint32(0))
        place, steps = np.array(block["places"], np.int64), -(-n // lanes)
        out = np.zeros((len(place), CHECKPOINT_STEPS, lanes), np.uint32)
        for step in range(min(steps, CHECKPOINT_STEPS)):
            if step == (steps - 1) % CHECKPOINT_STEPS + 1:  # the last stretch has ended
                state, place = state[:-1], place[:-1]
            slot = state & _MASK
            ids = self.symbol[slot]
            out[:len(place), step] = ids
            state = self.frequency[ids] * (state >> _SCALE) + slot - self.start[ids]
            low = state < _LOW
            read = np.cumsum(low, axis=1)
            word = words[np.where(low, place[:, None] + read - 1, 0)]
            state = np.where(low, state << _WORD | word, state)
            place = place + read[:, -1]
        ids = out.reshape(-1)[:n]
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
