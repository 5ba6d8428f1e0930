"""The jobs over a folder of tables, column by column, against plain Python and the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import tokenizers

from tests.llm import test_collocations, test_near_duplicates, test_quality_and_hits
from tests.llm.samples import documents, frame, same_rows, words
from tidewater.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, one of them very long, and benchmark items of which some occur there."""
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(9)
    rows = documents()
    items = [(k, words(rng, 14)) for k in range(5)] + [(7, "x y z"), (8, None)]
    rows += [(900 + k, f"{words(rng, 60)} {text} {words(rng, 5)}", "de", "s3", 0) for k, text in items[:4]]
    frame(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, items


def numbers(ids):
    return np.array(ids, "<u4").tobytes()


def test_benchmark_overlap(spark, folder):
    path, rows, items = folder
    want = []
    for doc_id, text, *_ in rows:
        n, hit, owners = test_quality_and_hits.hits(text, items)
        want.append((doc_id, n, len(hit), len(owners), hashlib.sha256(",".join(owners).encode()).hexdigest(), bool(hit)))
    same_rows(queries.benchmark_overlap(spark, path).collect(), want)


def test_quality_verdicts(spark, folder):
    path, rows, _ = folder
    got = queries.quality_verdicts(spark, path).collect()
    measured = {r[0]: test_quality_and_hits.measures(r[1]) for r in rows}
    failed = {k: m[0] < 50 or 100 * m[4] > 50 * m[0] for k, m in measured.items()}
    same_rows([tuple(r)[:7] for r in got], [(k, *measured[k], failed[k]) for k in measured])
    assert all(r["kept"] in (True, False) and not (r["kept"] and r["base_failed"]) for r in got)
    verdicts = defaultdict(set)  # a host's documents that pass by themselves share its verdict
    for r in got:
        if not r["base_failed"]:
            verdicts[next(x[3] for x in rows if x[0] == r["doc_id"])].add(r["kept"])
    assert all(len(v) == 1 for v in verdicts.values())


def test_near_duplicate_groups(spark, folder):
    path, rows, _ = folder
    prints = {r[0]: test_near_duplicates.brute_print(r[1]) for r in rows}
    groups = test_near_duplicates.components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    same_rows(queries.near_duplicate_groups(spark, path).collect(), [(k, f"{p:016x}", groups[k]) for k, p in prints.items()])


def test_token_jobs(spark, folder):
    path, rows, _ = folder
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    load = lambda name: tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    encode = lambda tokenizer, text: tokenizer.encode(text or "", add_special_tokens=False).ids
    by_word, by_byte = load("word_bpe_49k.json"), load("byte_bpe_50k.json")
    start, files, counts = 0, [], []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*encode(by_word, text), 2]
        files.append((doc_id, start, len(ids), zlib.crc32(numbers(ids))))
        start += len(ids)
        n = len(encode(by_byte, text))
        counts.append((doc_id, len((text or "").encode()), n, n > 512))
    same_rows(queries.token_file_contents(spark, path).collect(), files)
    same_rows(queries.document_token_counts(spark, path).collect(), counts)
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    same_rows(queries.byte_pair_round_trip(spark, path).collect(),
              [(r[0], len(ids[r[0]]), digest(numbers(ids[r[0]])), digest((r[1] or "").encode())) for r in rows])


def test_source_mixture(spark, folder):
    path, rows, _ = folder
    got = {r["doc_id"]: r for r in queries.source_mixture(spark, path).collect()}
    sizes = {r[0]: test_quality_and_hits.measures(r[1])[0] for r in rows}
    totals = Counter()
    for r in rows:
        totals[r[3]] += sizes[r[0]]
    assert len(got) == len(rows)
    for doc_id, _, _, source, _ in rows:
        r = got[doc_id]
        assert (r["size"], r["source_size"]) == (sizes[doc_id], totals[source])
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3 and r["target"] <= 3 * totals[source] + 1e-6
    targets = {r[3]: got[r[0]]["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(totals.values()))


def test_shard_places(spark, folder):
    path, rows, _ = folder
    got = queries.shard_places(spark, path).collect()
    same_rows([tuple(r)[:4] for r in got], [(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode()), "rows") for r in rows])
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_common_phrases(spark, folder):
    path, rows, _ = folder
    same_rows(queries.common_phrases(spark, path).collect(), test_collocations.brute(rows, 2000, 30))
