"""The corpus pipeline's stages on made-up documents, and operators on repeated rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from topuplens.llm import decontamination, quality, quality_rules

DOC = "doc_id long, text string, lang string, source string, n_chars int"


def page(rng, lines=20):
    return [" ".join(f"w{rng.randrange(9999)}" for _ in range(9)) + "." for _ in range(lines)]


def test_stages_remove_copies_and_leaks_and_keep_the_rest(spark, scratch):
    rng = random.Random(4)
    own = [page(rng) for _ in range(6)]
    leak = " ".join(f"b{i}" for i in range(30))
    near = own[0][:7] + ["An edited line of this page stands here now."] + own[0][8:]
    texts = {1: own[0], 2: own[0], 3: near, 4: own[1], 5: own[2][:10] + own[3][:10], 6: own[4] + [leak], 7: own[5][:12] + own[1][:8]}
    rows = [(i, "\n".join(lines), "en", "host", 0) for i, lines in texts.items()]
    rows += [rows[3], (8, None, None, None, None), (9, "", "en", "host", 0)]
    spark.createDataFrame(rows, DOC).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), "pipeline-test")
        assert docs.columns == [c.split()[0] for c in DOC.split(", ")], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept) and sorted(kept) == [1, 4, 5, 7, 8, 9]
    assert kept[7] == "\n".join(own[5][:12]) and kept[4] == "\n".join(own[1])
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in packed.collect()) == sorted(kept)
    none = docs.where("false")
    assert all(stage(spark, none, scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_repeated_rows_get_the_same_verdict(spark):
    rng = random.Random(9)
    menu = "Home and about and contact us today"
    rows = [(i, "\n".join([*page(rng, 5), menu]), "host") for i in range(12)]
    schema = "doc_id long, text string, source string"
    once = {r.doc_id: tuple(r) for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, schema)).collect()}
    again = quality_rules.apply_quality_rules(spark.createDataFrame(rows + rows[:6] * 5, schema)).collect()
    assert len(again) == 42 and all(tuple(r) == once[r.doc_id] for r in again)


def test_score_does_not_depend_on_neighbours():
    rng = random.Random(3)
    texts = ["\n".join(page(rng)) for _ in range(400)]
    weights = np.random.default_rng(1).normal(size=1 << quality.WEIGHT_BITS).astype(np.float32)
    model = quality.QualityModel(weights, 0.1)
    alone = np.concatenate([model.scores(pa.array([text])) for text in texts])
    assert np.abs(model.scores(pa.array(texts)) - alone).max() < 1e-9


def test_items_with_a_fifth_of_their_words_edited_are_found(spark):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(5000)]
    items, docs = [], []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randint(10, 60))
        items.append((i, " ".join(words)))
        for _ in range(decontamination.max_edits(len(words))):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], [words[at], rng.choice(vocabulary)], [rng.choice(vocabulary)]])
        docs.append((i, " ".join(rng.choices(vocabulary, k=40) + words + rng.choices(vocabulary, k=40))))
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert all(doc == item for doc, item in pairs)
    assert len(pairs) >= 0.95 * len(items)
