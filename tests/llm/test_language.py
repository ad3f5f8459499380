"""The field's probabilities equal those of all label sequences, and it learns to tell languages apart."""

from __future__ import annotations

import itertools
import random

import numpy as np

from airlens.llm import language
from airlens.llm.language import Chain, fit_chain, predict_language

WORDS = {"aa": ["the", "house", "and", "sheep", "ink"], "bb": ["der", "haus", "und", "schaf", "tinte"]}


def test_probabilities_equal_a_sum_over_all_sequences(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    rng = np.random.default_rng(1)
    chain = Chain(["a", "b"], moves=rng.normal(size=(2, 2)).astype(np.float32))
    lengths = [0, 1, 7, 3, 0, 4]
    firsts = np.r_[0, np.cumsum(lengths)]
    emissions = rng.random((sum(lengths), 2)).astype(np.float32) + 0.1
    found, moved = chain.posteriors(emissions, firsts)
    step, want, pairs = np.exp(chain.moves), np.zeros_like(found), np.zeros((2, 2))
    for first, n in zip(firsts, lengths):
        if not n:
            continue
        weights = {}
        for labels in itertools.product((0, 1), repeat=n + 1):  # a free state stands before the first word
            weights[labels] = np.prod([step[a, b] * emissions[first + i, b] for i, (a, b) in enumerate(zip(labels, labels[1:]))])
        for labels, weight in weights.items():
            for i, (a, b) in enumerate(zip(labels, labels[1:])):
                want[first + i, b] += weight / sum(weights.values())
                pairs[a, b] += weight / sum(weights.values())
    assert np.allclose(found, want, atol=1e-4) and np.allclose(moved, pairs, atol=1e-3)


def test_learns_languages_and_marks_texts_without_letters(spark):
    rng = random.Random(4)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    rows = [(i, text(lang, rng.randint(3, 30)), lang) for i in range(60) for lang in WORDS] + [(900, None, "aa"), (901, "x", None)]
    model = fit_chain(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, text("aa", 200), "aa"), (2, "Schaf, und!", "bb"), (3, text("aa", 40) + " " + text("bb", 90), "bb")]
    tests += [(4, None, "und"), (5, "", "und"), (6, "12 ... 7", "und")]
    docs = spark.createDataFrame(tests, "doc_id long, text string, want string")
    got = predict_language(docs, model).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got]
    assert all(0 <= r.lang_score <= 1 for r in got)
    # A prediction depends on its own text alone.
    assert {r.lang_score for r in got if r.doc_id == 2} == {r.lang_score for r in predict_language(docs.where("doc_id = 2"), model).collect()}


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert predict_language(docs, fit_chain(docs)).first().lang_pred == "und"
    assert predict_language(docs.limit(0), fit_chain(docs)).count() == 0
