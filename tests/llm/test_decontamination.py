"""Benchmark passages found by the join equal those of a scan of every window."""

from __future__ import annotations

import hashlib
import random
import re

from airlens.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scanned(text, items, window):
    own, hits, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for s in range(len(own) - n + 1):
                if own[s : s + n] == w[i : i + n]:
                    hits.update(range(s, s + n))
                    ids.add(str(item_id))
    return len(own), sorted(hits), sorted(ids)


def test_equals_a_scan_of_every_window(spark, docs_of):
    rng = random.Random(3)
    vocabulary = ["Aa", "b", "É", "é", "c1", "DD", "σς", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ".\n", "  "]) for _ in range(n))

    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, "b b b b"), (90, None), (91, ""), (92, "...")]
    docs = [text(rng.randint(1, 40)) for _ in range(60)] + [None, "", " . ", items[5][1], f"-{items[6][1]}", text(3000)]
    found = d.find_passages(docs_of(docs), spark.createDataFrame(items, "item_id long, text string"), 4)
    got = {r.doc_id: (r.n_words, r.hits, r.item_ids) for r in found.collect()}
    assert got == {i: scanned(t, items, 4) for i, t in enumerate(docs)}
    assert any(g[1] for g in got.values()) and not all(g[1] for g in got.values())


def test_repeated_ids_other_columns_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, passage, "p"), (1, "clean text", "q"), (None, passage, "r"), (None, None, "s")], "doc_id long, text string, word string"
    )
    items = spark.createDataFrame([(7, passage), (7, passage), (None, passage)], "item_id long, text string")
    assert sorted(r.word for r in d.drop_contaminated(docs, items).collect()) == ["q", "s"]
    assert d.drop_contaminated(docs, items.limit(0)).count() == 4
    assert d.drop_contaminated(docs.limit(0), items).count() == 0


def test_overlap_digest(spark, tmp_path):
    spark.createDataFrame([(0, "x a B c y"), (1, "nothing")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, "A b C"), (9, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in d.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert rows == {
        0: (5, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        1: (1, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    }
