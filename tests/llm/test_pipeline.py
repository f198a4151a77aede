"""Every stage of the corpus pipeline on small made-up documents."""

import os

import corpus_pipeline
import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    random = np.random.default_rng(seed)
    common = "the of and to in is that it for with".split()
    return " ".join(common[random.integers(10)] if random.random() < 0.5 else "".join(random.choice(list("aeiostrnl"), 6)) for _ in range(n))


def rows_of(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA).repartition(3)


def test_quality_stage_drops_what_the_rules_reject(spark):
    good = [prose(i, 200) for i in range(12)]
    out = corpus_pipeline.good_quality(spark, rows_of(spark, [*good, "too short", None, "again and again " * 90, good[0].replace(" ", " | ")]), "")
    assert sorted(r.doc_id for r in out.collect()) == list(range(12)) and out.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_one_of_each_group_stays(spark):
    a, b, c = prose(1, 300), prose(2, 300), prose(3, 300)
    near = a + " x"
    texts, ids = [a, a, near, b, c, c, b], [1, 2, 3, None, None, 7, 7]
    out = corpus_pipeline.one_of_each(spark, rows_of(spark, texts, ids), "").collect()
    assert sorted(r.text[:99] for r in out) == sorted(t[:99] for t in (a, b, c))
    assert sorted(r.text for r in corpus_pipeline.one_of_each(spark, rows_of(spark, [b, c], [None, None]), "").collect()) == sorted([b, c])


def test_repeated_passages_are_cut(spark):
    passage, texts = prose(4, 60), [prose(i, 80) for i in (5, 6, 7)]
    out = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, rows_of(spark, [f"{texts[0]} {passage}", f"{passage} {texts[1]}", texts[2], passage]), "").collect()}
    assert {i: r.text for i, r in out.items()} == dict(enumerate(texts)) and all(r.n_chars == len(r.text) for r in out.values())


def test_sources_are_mixed(spark):
    docs = rows_of(spark, [prose(i, 50) for i in range(200)])
    taken = {r.source: r["count"] for r in corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").count().collect()}
    assert abs(taken["a"] - 200 / 3) <= 1 and abs(taken["b"] - 400 / 3) <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_copies_are_segmented_differently(spark):
    text = prose(8, 100)
    found = corpus_pipeline.pieces(spark, rows_of(spark, [text] * 3, [5] * 3).coalesce(1), "").collect()
    assert len(found) == 6 and len({tuple(r.ids) for r in found}) == 6
