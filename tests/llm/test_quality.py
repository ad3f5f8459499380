"""Co-trained views find good pages from few labels."""

from __future__ import annotations

import random

from airlens.llm.quality import fit_quality, score_quality

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, quality int"


def page(rng, i, good, labelled):
    words = [f"w{'abcdef'[rng.randrange(6)]}{'xyz'[rng.randrange(3)]}" for _ in range(rng.randint(20, 60))]
    text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" if rng.random() < 0.5 else w for w in words)
    source = "journal" if (rng.random() < 0.85) == good else "forum"
    return i, text, source, "en", len(text), int(good) if labelled else None


def test_learns_from_few_labels(spark):
    rng = random.Random(6)
    pages = [page(rng, i, i % 2 == 0, i < 60) for i in range(600)] + [(700, None, None, None, None, 0), (701, "", "x", None, -1, None)]
    model = fit_quality(spark.createDataFrame(pages, SCHEMA))
    tests = spark.createDataFrame([page(rng, i, i % 3 == 0, True) for i in range(300)], SCHEMA)
    got = score_quality(tests, model).collect()
    assert sum((r.quality_score >= 0.5) == (r.quality == 1) for r in got) >= 285
    assert all(0 <= r.quality_score <= 1 for r in score_quality(spark.createDataFrame(pages[-2:], SCHEMA), model).collect())


def test_without_labels(spark):
    pages = spark.createDataFrame([(1, "a", "s", "en", 1, None)], SCHEMA)
    assert score_quality(pages, fit_quality(pages)).first().quality_score == 0.5
