"""Near-duplicate components equal those of comparing every pair of texts."""

from __future__ import annotations

import random

from airlens.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    w = [x.decode() for x in (text or "").encode().lower().split()]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return words


def test_equals_comparing_all_pairs(spark, docs_of):
    rng = random.Random(5)
    texts = [None, "", "  ", "One two", "one\ttwo", "one", "a a a a a a a a", "a a a a a a a a a a"]
    for group in range(8):
        original = [f"v{rng.randrange(500)}" for _ in range(rng.randint(60, 200))]
        chain = original
        for _ in range(rng.randint(2, 10)):
            texts.append(" ".join(edited(rng, original, rng.randint(0, 5))))
            chain = edited(rng, chain, 2)
            texts.append(" ".join(chain).upper())
    rng.shuffle(texts)
    rows = [(i * 7 % len(texts) + 10 * len(texts), t) for i, t in enumerate(texts)]
    rows = list({i: (i, t) for i, t in rows}.values())
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs_of(rows)).collect()}
    assert got == by_all_pairs(rows)


def test_copies_among_pages_with_a_common_frame(spark, docs_of):
    """Every page is 0.66 similar to all others; only its own copy is close enough."""
    rng = random.Random(7)
    frame = [f"frame{i}" for i in range(80)]
    rows = []
    for page in range(300):
        own = [f"p{rng.random()}" for _ in range(20)]
        rows.append((2 * page, " ".join(frame + own)))
        rows.append((2 * page + 1, " ".join(frame + own[:12] + [f"q{rng.random()}" for _ in range(8)])))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs_of(rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_missing_ids_and_empty_table(spark, docs_of):
    rows = near_duplicate_groups(docs_of([(None, "a b c"), (4, "a b c"), (3, "A b c")])).collect()
    assert sorted(map(str, rows)) == sorted(
        [
            "Row(doc_id=None, n_shingles=1, component_id=None, kept=True)",
            "Row(doc_id=4, n_shingles=1, component_id=3, kept=False)",
            "Row(doc_id=3, n_shingles=1, component_id=3, kept=True)",
        ]
    )
    assert near_duplicate_groups(docs_of([])).count() == 0
