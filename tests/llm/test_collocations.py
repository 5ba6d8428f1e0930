"""Collocations against counts of every phrase by itself, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from tests.llm.samples import SCHEMA, documents, frame, same_rows
from tidewater.llm import collocations as C


def brute(rows, most, min_count):
    """Each language's phrases, counted and compared one by one."""
    f, n = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    good = {(lang, p): a for (lang, p), a in f.items() if len(p) > 1 and a >= min_count}
    dropped = {(lang, p[i:i + s]) for (lang, p), a in good.items() for s in range(2, len(p)) for i in range(len(p) - s + 1)
               if 100 * a >= 80 * f[lang, p[i:i + s]]}
    out = []
    for lang in n:
        found = []
        for (other, p), a in good.items():
            if other == lang and (lang, p) not in dropped:
                score, _, left, right = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(found)[:most])]
    return out


def texts(seed=3):
    rng = random.Random(seed)
    fixed = ["New York City hall", "as soon as possible", "a b", "é ü ß", "x x x x x", "one\x1ctwo three", "in spite of"]
    rows = []
    for k in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for p in parts)
        rows.append((k, text, rng.choice(["en", "en", "en", "de", "und", None, ""]), "s", 0))
    return rows + [(1, "long " * 30_000, "en", "s", 0), (1, None, "fr", "s", 0), (2, "", None, "s", 0), (3, " . , ", "en", "s", 0)]


@pytest.mark.parametrize("bits", [27, 16])
def test_phrases_equal_counts_one_by_one(spark, bits):
    """Also with smaller tables."""
    rows = texts()
    got = C.collocations(frame(spark, rows, extra=True), 25, min_count=12, table_bits=bits)
    same_rows(got.collect(), brute(rows, 25, 12))


def test_other_texts_and_none(spark):
    rows = documents()
    same_rows(C.collocations(frame(spark, rows), 2000, min_count=5).collect(), brute(rows, 2000, 5))
    assert C.collocations(spark.createDataFrame([], SCHEMA), 10).count() == 0
