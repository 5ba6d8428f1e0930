"""Quality measures and benchmark hits against plain-Python readings of the same texts."""

import re
import subprocess
import sys
from collections import Counter

import pytest

from tests.llm.samples import documents, frame, same_rows, words
from tidewater.llm import decontaminate, host_quality

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def measures(text):
    text = text or ""
    found = SPACE_WORD.findall(text)
    phrases = Counter(zip(found, found[1:], found[2:]))
    inside = {k + j for k in range(len(found) - 2) if phrases[tuple(found[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if SPACE_WORD.search(x)]
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_python(spark):
    rows = documents()
    got = host_quality.judge(frame(spark, rows, extra=True)).select("row.doc_id", "m.*").collect()
    same_rows(got, [(r[0], *measures(r[1])) for r in rows])


def test_bad_host_is_rejected_and_small_host_is_not(spark):
    good, short = " ".join(f"w{k}" for k in range(60)), "too short"
    rows = [(k, good, "en", f"good{k % 9}", 0) for k in range(900)]
    rows += [(1000 + k, short if k % 10 else good, "en", "bad", 0) for k in range(200)]
    rows += [(2000, short, "en", "small", 0), (2001, short, "en", "small", 0), (2002, good, "en", "small", 0), (2003, good, "en", None, 0)]
    kept = {r["doc_id"] for r in host_quality.keep_good(frame(spark, rows)).collect()}
    assert not [k for k in kept if 1000 <= k < 2000]
    assert {2002, 2003} <= kept and set(range(900)) <= kept and not {2000, 2001} & kept


def test_empty_table_gives_no_rows(spark):
    docs = frame(spark, [])
    assert host_quality.keep_good(docs).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, items).count() == 0
    assert decontaminate.decontaminate(docs, items).count() == 0


def test_windows_of_a_large_benchmark_take_little_memory():
    """A full block of made-up items takes less than 300 MB while it is built."""
    code = """
import random, resource
import pyarrow as pa
from tidewater.llm.decontaminate import BLOCK_BYTES, Passages
rng = random.Random(1)
texts = [" ".join(str(rng.randrange(100_000)) for _ in range(200)) for _ in range(BLOCK_BYTES // 1180)]
items = pa.table({"item_id": [str(k) for k in range(len(texts))], "text": texts})
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
before = peak()
found = Passages(items)
assert len(found.by_width[10][0]) > 2_000_000
print((peak() - before) // 1024)
"""
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 300


def hits(text, items):
    found = PLAIN_WORD.findall((text or "").translate(LOWER))
    marked, owners = set(), set()
    for item, passage in items:
        own = PLAIN_WORD.findall((passage or "").translate(LOWER))
        width = min(10, len(own))
        windows = {tuple(own[k:k + width]) for k in range(len(own) - width + 1)} if own else set()
        for k in range(len(found) - width + 1):
            if tuple(found[k:k + width]) in windows:
                marked |= set(range(k, k + width))
                owners.add(item)
    return len(found), sorted(marked), sorted(str(x) for x in owners if x is not None)


@pytest.fixture(scope="module")
def leaking():
    import random
    rng = random.Random(5)
    items = [(k, words(rng, 25)) for k in range(8)] + [(20, "Short item"), (21, "of, two-lines"), (22, None), (23, " .. "), (None, words(rng, 12))]
    rows = documents()
    for k, (_, passage) in enumerate(items):
        part = " ".join((passage or "").split()[3:16])
        rows.append((5000 + k, f"{words(rng, 30)}, {part.upper()}! {words(rng, 9)} short  ITEM", "en", "s1", 0))
        rows.append((6000 + k, f"{words(rng, 5)} {' '.join(part.split()[:9])} {words(rng, 9)}", "en", "s1", 0))
    return rows, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_equal_plain_python(spark, leaking, block_bytes):
    rows, items = leaking
    rows = rows + rows[-3:]
    found = decontaminate.find_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    same_rows([(r[0], r[1], list(r[2]), list(r[3])) for r in found.collect()], [(r[0], *hits(r[1], items)) for r in rows])


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_removal_keeps_clean_documents_whole(spark, leaking, block_bytes):
    rows, items = leaking
    docs, benchmark = frame(spark, rows, extra=True), spark.createDataFrame(items, "item_id long, text string")
    clean = [r for r in rows if not hits(r[1], items)[1]]
    out = decontaminate.decontaminate(docs, benchmark, block_bytes=block_bytes)
    assert out.columns == docs.columns
    same_rows(out.select("doc_id", "text").collect(), [r[:2] for r in clean])
    cut = decontaminate.decontaminate(docs, benchmark, cut_passages=True, block_bytes=block_bytes).select("doc_id", "text").collect()
    assert len(cut) == len(rows) and not any(hits(r["text"], items)[1] for r in cut)
    assert {tuple(r[:2]) for r in clean} <= set(map(tuple, cut))
