"""The whole way from documents to shards, stage by stage, on a made-up corpus."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import frame, same_rows, words

SHORT, COPIED, LEAKED = range(1000, 1040), range(2000, 2030), range(3000, 3020)


def corpus():
    """Clean documents, and made-up ones that are too short, copies of each other, or hold a benchmark item."""
    rng = random.Random(8)
    item = words(rng, 30)
    texts = {k: words(rng, 80, 10**6) for k in range(600)}
    texts |= {k: rng.choice([None, "", "too short"]) for k in SHORT}
    texts |= dict.fromkeys(COPIED, words(rng, 90, 10**6))
    texts |= {k: f"{words(rng, 60, 10**6)} {item} {words(rng, 9, 10**6)}" for k in LEAKED}
    rows = [(k, t, "en", ["a", "a", "b", None][k % 4], None) for k, t in texts.items()]
    return rows, [(1, item), (2, None), (None, "")]


def folder_of(spark, scratch, rows, items):
    frame(spark, rows, extra=True).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_out_only_what_it_is_for(spark, scratch):
    rows, items = corpus()
    folder = folder_of(spark, scratch, rows, items)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r[0] for r in rows}
    for (name, stage), gone in zip(corpus_pipeline.STAGES, [set(SHORT), set(COPIED[1:]), set(LEAKED)]):
        docs = stage(spark, docs, folder)
        left -= gone
        assert docs.columns == columns
        same_rows(docs.select("doc_id", "text").collect(), [r[:2] for r in rows if r[0] in left])


def test_run_gives_full_shards_of_clean_documents(spark, scratch):
    rows, items = corpus()
    out = corpus_pipeline.run(spark, folder_of(spark, scratch, rows, items))
    got = out.select("doc_id", "text", "shard", "slot").collect()
    texts = {r[0]: r[1] for r in rows}
    assert got and all(r["text"] == texts[r["doc_id"]] for r in got)
    assert not {r["doc_id"] for r in got} & {*SHORT, *COPIED[1:], *LEAKED}
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    written = out.inputFiles()[0].removeprefix("file://")
    stages = os.path.dirname(os.path.dirname(written))
    assert os.listdir(stages) == ["sharding"]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 3])
def test_run_of_a_corpus_without_texts(spark, scratch, rows):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, rows, [])).count() == 0
