"""The language stage keeps every text that can have a language."""

from __future__ import annotations

import random

import corpus_pipeline
from airlens.llm import language


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the house", None), (2, None, None), (3, "12 !", None), (4, "дом", None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_long_labelled_texts_are_learned_from(spark):
    rows = [(1, "the house and " * 2_000, "aa"), (2, "das haus und " * 2_000, "bb"), (3, "das haus", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(docs, language.fit_chain(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "aa", 2: "bb", 3: "bb"}


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(3)
    fresh = lambda n, tag: " ".join(f"{tag}{rng.randrange(10**6)}" for _ in range(n))
    passage, question = fresh(60, "p"), fresh(12, "q")
    copy = fresh(80, "c")
    texts = {
        1: fresh(50, "a"), 2: copy, 3: copy + " more", 4: fresh(40, "b") + " " + passage, 5: passage + " " + fresh(40, "d"),
        6: fresh(30, "e") + " " + question, 7: None, 8: "12 34 !", 9: fresh(50, "f"),
    }
    rows = [(i, t, "en", "web", len(t or ""), "mine") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, hits string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        left[name] = sorted({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "hits"]
        if name == "repeated passages":
            assert not [r for r in docs.collect() if passage in r.text] and {r.n_chars == len(r.text) for r in docs.collect()} == {True}
    assert left == {
        "language": [1, 2, 3, 4, 5, 6, 9], "near duplicates": [1, 2, 4, 5, 6, 9], "repeated passages": [1, 2, 4, 5, 6, 9],
        "benchmark passages": [1, 2, 4, 5, 9], "packing": [1, 2, 4, 5, 9],
    }
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == left["packing"]
