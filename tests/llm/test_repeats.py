"""Words cut by the parse equal those of counting every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from airlens.llm.repeats import cut_repeats, leftmost_minimum


def counted(texts, size):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def test_leftmost_minimum():
    values = np.random.default_rng(0).integers(0, 5, 60)
    for span in (1, 2, 7, 28, 60):
        assert leftmost_minimum(values, span).tolist() == [i + int(np.argmin(values[i : i + span])) for i in range(61 - span)]


def test_equals_counting_every_window(spark, docs_of):
    rng = random.Random(2)
    fresh = lambda n: " ".join(rng.choice(["a", "b", "C", "é", f"x{rng.randrange(40)}"]) for _ in range(n))
    passages = [fresh(n) for n in (9, 10, 11, 14, 30, 60)]
    texts = [None, "", " \n", "a", "z " * 400, "p q r " * 30, "only here"]
    for _ in range(80):
        parts = [fresh(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 4)):
            parts += [rng.choice(passages), fresh(rng.randint(0, 12))]
        texts.append(rng.choice([" ", "\t", "\n "]).join(parts))
    texts += texts[20:24] + [fresh(5000)]
    rows = cut_repeats(docs_of(texts), window=10, anchor=4).collect()
    assert [(r.kept, r.n_words, r.n_removed) for r in sorted(rows, key=lambda r: r.doc_id)] == counted(texts, 10)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "e f g h", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = cut_repeats(docs, window=4, anchor=2)
    assert sorted((r.row or "", r.text or "", r.kept, r.n_removed) for r in got.collect()) == [
        ("", "", "", 0),
        ("x", "a b c d", "", 4),
        ("x", "a b c d", "", 4),
        ("y", "e f g h", "e f g h", 0),
    ]
    assert cut_repeats(docs.limit(0)).count() == 0
