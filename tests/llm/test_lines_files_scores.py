"""Shared lines, replica audits and domain scores against plain-Python versions on made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import SCHEMA, documents, frame, same_rows
from tidewater.llm import domain_scores, fixity, line_spread


@pytest.mark.parametrize("min_sites", [1, 2, 10, 40])
def test_shared_lines_equal_exact_counts(spark, min_sites):
    rng = random.Random(min_sites)
    lines = ["", " \t", *(f"line {k}" for k in range(60))]
    rows = [(k, "\n".join(rng.choices(lines[:2] + lines[rng.randrange(60):], k=6)), "en", rng.choice([None, *(f"s{x}" for x in range(50))]), 0)
            for k in range(900)]
    rows += rows[:3] + [(1000, None, None, "s1", None), (None, "line 59\nmine", None, None, None)]
    sites = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line) and r[3] is not None:
                sites[line].add(r[3])
    shared = {x for x, s in sites.items() if len(s) >= min_sites}
    out = line_spread.remove_shared_lines(frame(spark, rows, extra=True), min_sites=min_sites)
    want = []
    for r in rows:
        own = [] if r[1] is None else r[1].split("\n")
        kept = [x for x in own if x not in shared]
        want.append((r[0], None if r[1] is None else "\n".join(kept), len(own), len(own) - len(kept)))
    same_rows(out.select("row.doc_id", "row.text", "n_lines", "n_removed").collect(), want)
    assert line_spread.remove_shared_lines(frame(spark, [])).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    rng = random.Random(4)
    # Made-up replicas: records of three files, some of them corrupted, lost or added in the second.
    first = {(f, k * 700): "x" * rng.randrange(9) + str(k) for f in ("a", "b", "same", None) for k in range(300)}
    second, want = dict(first), []
    for place in rng.sample([p for p in first if p[0] != "same"], 40):
        if rng.random() < 0.5:
            second[place] += "!"
            want.append((*place, "changed"))
        else:
            del second[place]
            want.append((*place, "missing"))
    second["a", 13], second["new", 0], first["b", 5], second["b", 5] = "stray", "stray", None, ""
    want += [("a", 13, "extra"), ("new", 0, "extra"), ("b", 5, "changed")]
    table = lambda x: spark.createDataFrame([(f, o, c) for (f, o), c in x.items()], "file string, offset long, content string")
    got = fixity.audit(table(first), table(second), range_bytes=5000, fan_out=4)
    same_rows(got.select("file", "offset", "problem").collect(), want)
    assert fixity.audit(table(first), table(first).repartition(5)).count() == 0
    assert fixity.audit(table(first).limit(0), table(first).limit(0)).count() == 0


def test_records_sharing_an_offset_are_compared_together(spark):
    # Made-up records without an offset, or with the same one, in two orders.
    rows = [("a", place, text) for place in (None, 7) for text in ["x", "x", "y", None, "", *map(str, range(200))]]
    table = lambda x: spark.createDataFrame(x, "file string, offset long, content string")
    audit = lambda other: [tuple(r)[:2] + (r["problem"],) for r in fixity.audit(table(rows), table(other)).collect()]
    assert audit(rows[::-1]) == []
    for changed in ("y", None, "200"):  # one of two equal records becomes another
        assert audit([("a", 7, changed) if k == rows.index(("a", 7, "x")) else r for k, r in enumerate(rows)]) == [("a", 7, "changed")]
    assert audit(rows[1:]) == [("a", -1, "changed")]


def test_archive_records_follow_each_other(spark):
    pages = [(k, f"http://x/{k}", "é" * k) for k in range(50)] + [(None, None, None)] * 2
    records = fixity.archive_records(spark.createDataFrame(pages, "page_id long, url string, html string"), 10).collect()
    ends = defaultdict(int)
    for r in sorted(records, key=lambda r: (r["file"], r["offset"])):
        assert r["offset"] == ends[r["file"]]
        ends[r["file"]] += len(r["content"].encode())
    assert len(records) == 52 and len(ends) > 1


def brute_scores(rows, chosen):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for k, r in enumerate(rows)}
    room = max(domain_scores.WORDS, len(set().union(*words.values())))
    out = []
    for k, own in words.items():
        losses = []
        for model in ([j for j in words if rows[j][0] in chosen and j != k], [j for j in words if j != k]):
            single, pairs, before = Counter(), Counter(), Counter()
            for j in model:
                single.update(words[j])
                pairs.update(zip([None, *words[j]], words[j]))
                before.update([None, *words[j]][:-1] if words[j] else [])
            total = single.total() + room
            one = lambda w: (single[w] + 1) / total
            s = domain_scores.SMOOTHING
            losses.append(sum(-math.log((pairs[a, w] + s * one(w)) / (before[a] + s)) for a, w in zip([None, *own], own)) / len(own) if own else None)
        out.append((rows[k][0], len(own), *losses))
    return out


@pytest.mark.parametrize("block_words,fan_bits", [(4_000_000, 7), (500, 7), (100, 1), (100, 2)])
def test_scores_equal_plain_python(spark, block_words, fan_bits):
    """With few and many blocks, whose counts are added up at once or in several steps."""
    rows = documents(n=60)
    chosen = {r[0] for r in rows if r[0] % 3 == 0}
    docs = frame(spark, rows, extra=True)
    targets = spark.createDataFrame([(c,) for c in [*chosen, *chosen, None]], "doc_id long")
    got = domain_scores.score(docs, targets, block_words=block_words, fan_bits=fan_bits).collect()
    want = {r[0]: r for r in brute_scores(rows, chosen)}
    assert len(got) == len(rows)
    for r in got:
        assert r["n_words"] == want[r["doc_id"]][1]
        assert (r["target_loss"], r["background_loss"]) == pytest.approx(want[r["doc_id"]][2:])


def test_requests_grow_with_the_corpus_only(spark):
    """Each step makes about as many requests for a block, however many blocks there are."""
    for n in (20, 40, 80, 160):
        rows = [(k, False, f"all share this and {k} {k + 1} {k + 2}") for k in range(10 * n)]
        blocks = domain_scores._blocks(spark.createDataFrame(rows, "doc_id long, target boolean, text string").repartition(n), 1)
        for requests, _ in domain_scores.request_levels(blocks, 2):
            assert requests.count() <= 2 * 4 * n


def test_rare_words_of_a_large_vocabulary_keep_their_counts(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(f"w{rng.randrange(k % 2 * 60_000, k % 2 * 60_000 + 60_000)}" for _ in range(25_000)), "en", "s", 0) for k in range(8)]
    assert len({w for r in rows for w in r[1].split()}) > 90_000
    got = domain_scores.score(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(0,), (2,)], "doc_id long")).collect()
    want = {r[0]: r for r in brute_scores(rows, {0, 2})}
    assert len(got) == len(rows)
    for r in got:
        assert (r["target_loss"], r["background_loss"]) == pytest.approx(want[r["doc_id"]][2:])


def test_scores_tell_held_out_topics_apart(spark):
    rng = random.Random(6)
    topics = [[f"{t}{k}" for k in range(80)] for t in "ab"]
    rows = [(k, " ".join(rng.choices(topics[k % 2], k=60)), "en", "s", 0) for k in range(300)]
    known = spark.createDataFrame([(k,) for k in range(0, 150, 2)], "doc_id long")
    got = {r["doc_id"]: r["score"] for r in domain_scores.score(spark.createDataFrame(rows, SCHEMA), known).collect()}
    held_out = range(150, 300)
    middle = sorted(got[k] for k in held_out)[75]
    assert sum((got[k] < middle) == (k % 2 == 0) for k in held_out) > 0.95 * len(held_out)
    assert domain_scores.score(spark.createDataFrame([], SCHEMA), known).count() == 0
