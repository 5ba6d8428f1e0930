"""SimHash groups against all pairs compared one by one, on made-up fingerprints and texts."""

import random

import pytest
import xxhash

from tests.llm.samples import SCHEMA, documents, frame, same_rows
from tidewater.llm import simhash
from tidewater.llm.components import _star, connected_components


def brute_print(text):
    found = (text or "").encode().translate(simhash.LOWER_ASCII).split()
    if not found:
        return 0
    shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for k, a in enumerate(nodes):
        for b in nodes[k + 1:]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_groups_of_texts(spark):
    rows = documents()[:-1]
    prints = {r[0]: brute_print(r[1]) for r in rows}
    groups = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(frame(spark, rows, extra=True)).collect()
    same_rows([(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in got], [(k, prints[k], groups[k]) for k in prints])


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_links_connect_all_near_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    # A crowded ball: many fingerprints around one centre, more than are compared pair by pair.
    prints = {centres[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) for _ in range(400)}
    prints |= {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(12)} | {0, 2**64 - 1}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print long"), max_bits)
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= max_bits for r in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = components(sorted(p for p, in signed), lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits)
    assert {p: found.get(p, p) for p, in signed} == want


def test_variants_of_crowded_fingerprints_are_never_broadcast(spark):
    crowd = [(1 << a | 1 << b,) for a in range(20) for b in range(20, 40)]
    links = simhash.fingerprint_links(spark.createDataFrame(crowd, "print long"))
    assert links.count() and links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_component_steps_broadcast_nothing(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)], "a long, b long")
    for larger in (True, False):
        step = _star(links, larger)
        assert step.count() and step.collect()
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(100, 180)] + [(7, k) for k in range(200, 400)] + [(5, 5), (9, 8), (8, 9)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 181)} | {7: 7, 8: 8, 9: 8} | {k: 7 for k in range(200, 400)}


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(300))
    rows = [(5, long), (4, long), (9, long + " x"), (7, "other words here"), (7, "other words here"), (None, "no id at all"),
            (None, "no id at all"), (1, None), (2, ""), (8, "unlike"), (8, "anything else")]
    docs = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    same_rows(kept.select("doc_id", "text").collect(),
              [(4, long), (7, "other words here"), (None, "no id at all"), (1, None), (8, "unlike"), (8, "anything else")])
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
