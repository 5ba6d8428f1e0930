"""Source targets, repetition and shards against their definitions, worked out in plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import documents, frame, same_rows
from tidewater.llm import mixing, sharding


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        over = {s for s in order if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 30, "é": 5, None: 70}, {"a": 0, "b": 7}, {"a": 0}, {"x": 1}, {"a": 1, "b": 1, "c": 10**9, "d": 1},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = targets(sizes)
    assert {r["source"]: r["target"] for r in got} == {s: pytest.approx(t) for s, t in want.items()}


def test_mix_meets_targets_and_bounds(spark):
    rows = [(k, " ".join(["w"] * (1 + k % 40)), "en", ["a", "b", "c", "d", None][min(k % 11, 4)], 0) for k in range(20_000)]
    docs = frame(spark, rows, extra=True)
    found = mixing.repetitions(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1]))
    taken = Counter()
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 3
        assert r["copies"] in (math.floor(r["target"] / r["source_size"]), math.ceil(r["target"] / r["source_size"]))
        taken[r["source"]] += r["size"] * r["copies"]
    want = targets(sizes)
    assert all(abs(taken[s] - want[s]) < 0.05 * want[s] for s in want)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})


def test_mix_of_odd_rows(spark):
    rows = documents() + [(None, "no id", "en", "s1", 5), (None, None, None, None, None)]
    got = mixing.repetitions(frame(spark, rows)).select("row.doc_id", "size").collect()
    same_rows(got, [(r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows])
    assert mixing.mix(frame(spark, [])).count() == 0


@pytest.mark.parametrize("range_rows", [1_000_000, 5])
def test_shards_have_equal_sizes_and_mixtures(spark, range_rows):
    rows = [(k, None, "en", ["hot", "hot", "b", None][k % 4] if k % 7 else "rare", 0) for k in range(3001)]
    placed = sharding.interleave(frame(spark, rows, extra=True), shards=16, range_rows=range_rows)
    by_shard, sources = defaultdict(list), defaultdict(Counter)
    for r in placed.select("row.doc_id", "row.source", "shard", "slot").collect():
        by_shard[r["shard"]].append(r["slot"])
        sources[r["source"]][r["shard"]] += 1
    assert sorted(by_shard) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for counts in sources.values():
        each = [counts[k] for k in range(16)]
        assert max(each) - min(each) <= 2


def test_places_do_not_depend_on_the_ranges(spark):
    docs = frame(spark, documents())
    places = [sharding.interleave(docs, shards=5, range_rows=n).select("row.doc_id", "shard", "slot").collect() for n in (1_000_000, 1)]
    same_rows(*places)


def test_rows_that_repeat_an_id_keep_their_places(spark):
    rows = [(k % 3, f"text {k}", "en", "s", 0) for k in range(60)]
    places = [sharding.interleave(frame(spark, r), shards=4).select("row.text", "shard", "slot").collect() for r in (rows, rows[::-1])]
    same_rows(*places)


def test_shards_of_odd_rows(spark):
    rows = documents()[:10] * 3 + [(None, "a", None, None, None)] * 4
    placed = sharding.interleave(frame(spark, rows, extra=True), shards=50)
    assert placed.count() == 34 and placed.select("shard", "slot").distinct().count() == 34
    same_rows(placed.select("row.doc_id", "row.text").collect(), [r[:2] for r in rows])
    assert sharding.interleave(frame(spark, [])).count() == 0
