"""Byte-pair ids against the tokenizer library, and round trips, on made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.samples import SCHEMA, documents, frame, same_rows
from tidewater.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def strange(rng):
    """Characters of all planes, blank space of all kinds, and what looks like special tokens."""
    signs = ["<|endoftext|>", "'s", "'LL", "\x00", "\x1c", " ", " ", "​", "﻿", "\U0001F468‍\U0001F469",
             " ", "  ", "\n\n", "\t", "１２", "٣", "Ⅷ", "ß", "İ", "word", "Word", "12345", "!!!", "\U000E0001"]
    return "".join(rng.choice(signs) for _ in range(rng.randrange(60)))


@pytest.mark.parametrize("block_bytes", [32 << 20, 2_000])
def test_ids_equal_the_library(spark, ranks, block_bytes):
    library = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    rows = documents() + [(None if k % 50 == 0 else k % 90, strange(rng), "en", "s", 0) for k in range(300)]
    rows += [(7, "a" * 200_000, "en", "s", 0), (7, " " * 100_000 + "x", "en", "s", 0)]
    encoded = byte_pairs.encode(frame(spark, rows, extra=True), ranks, block_bytes=block_bytes)
    got = byte_pairs.decode(encoded, ranks).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    same_rows([(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in got], want)


def test_no_rows_and_unknown_ids(spark, ranks):
    assert byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([], SCHEMA), ranks), ranks).count() == 0
    unknown = spark.createDataFrame([(1, bytearray(b"\xff\xff\x00\x00"))], "doc_id long, ids binary")
    with pytest.raises(Exception):
        byte_pairs.decode(unknown, ranks).collect()
