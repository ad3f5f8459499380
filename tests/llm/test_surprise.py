"""Scores are probabilities, equal plain context-tree weighting, and the base equals direct counting."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airlens.llm import surprise
from airlens.llm.surprise import DEPTH, score_texts, sequence_scores, sequences


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - 2 * math.lgamma(0.5) - math.lgamma(zeros + ones + 1)


def weighted(counts, context, node):
    """log evidence of the tree below a context for one binary node of the next byte."""
    own = kt(*counts.get((context, node), (0, 0)))
    children = {c for c, n in counts if n == node and len(c) == len(context) + 1 and c.endswith(context)}
    if len(context) == DEPTH:
        return own
    return np.logaddexp(own, sum(weighted(counts, c, node) for c in children)) - math.log(2)


def every_byte_after(context):
    first = int.from_bytes(context, "big") << 8 if isinstance(context, bytes) else int(context) & ~255
    return [first | byte for byte in range(256)]


def test_equals_the_growth_of_the_weighted_evidence(spark, docs_of):
    """The chance of a next bit is how much the whole tree's evidence shrinks when it is added."""
    text = b"abracadabra"
    counts: dict = {}
    padded = bytes(DEPTH) + text + b"\0"

    def add(counts, at, byte, upto=8):
        node = 1
        for bit in f"{byte:08b}"[:upto]:
            for d in range(DEPTH + 1):
                key = (padded[at - d : at], node)
                zeros, ones = counts.get(key, (0, 0))
                counts[key] = (zeros + (bit == "0"), ones + (bit == "1"))
            node = node * 2 + int(bit)

    for at in range(DEPTH, len(padded)):
        add(counts, at, padded[at])
    learned = Counter(sequences(pa.array([text.decode()]))[0].tolist())
    codes, _ = sequences(pa.array(["abra"]))
    at = DEPTH + 3
    want, node = 0.0, 1
    for k, bit in enumerate(f"{padded[at]:08b}"):
        more = dict(counts)
        for d in range(DEPTH + 1):
            key = (padded[at - d : at], node)
            zeros, ones = more[key]
            more[key] = (zeros + (bit == "0"), ones + (bit == "1"))
        want += weighted(more, b"", node) - weighted(counts, b"", node)
        node = node * 2 + int(bit)
    asked = {c: 0 for context in (codes[3], b"zzabr", b"zzzzz") for c in every_byte_after(context)}
    counted = spark.createDataFrame(list((asked | learned).items()), "key long, n long").repartition(3)
    got = {r.key: r.score for r in sequence_scores(counted).collect()}
    cut = {r.key: r.score for r in sequence_scores(counted, together=1).collect()}
    assert got.keys() == cut.keys() and all(math.isclose(got[c], cut[c], rel_tol=1e-6) for c in got)
    assert math.isclose(got[int(codes[3])], want / math.log(10), rel_tol=1e-4)
    for context in (codes[3], b"zzabr", b"zzzzz"):  # known, known by its last bytes, unknown
        assert math.isclose(sum(10.0 ** got[c] for c in every_byte_after(context)), 1, rel_tol=1e-4)
    assert got[every_byte_after(b"zzabr")[97]] > math.log10(0.2)


def test_base_equals_counting_and_scores_know_the_language(spark, docs_of):
    texts = ["the cat sat", "The  dog sat", None, "", "xq zzv", "the the cat"] * 5 + ["THE cat", "qzxv jjq", None]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in score_texts(docs_of(rows), F.col("doc_id") >= 30).collect()}
    assert len(got) == len(rows)
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    known = Counter(itertools.chain.from_iterable(tokens[i] for i in range(30)))
    total, kinds = sum(known.values()), len(known)
    for i, own in tokens.items():
        base = sum(math.log10((known[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(known[t] > 0 for t in own), total)
    assert got[30].score / 7 > got[31].score / 8 and got[32].score == got[2].score < 0


def test_nothing_to_learn_from(spark, docs_of):
    row = score_texts(docs_of(["ab"]), F.lit(True)).first()
    assert row.train_tokens == row.n_known == 0 and math.isclose(row.score, -3 * math.log10(256), rel_tol=1e-5)
    assert score_texts(docs_of([]), F.lit(False)).count() == 0


def test_blocks_may_end_anywhere(spark, docs_of):
    rows = [(i, f"row {i % 7} of many, {'Ünï' * (i % 3)} {i * i}") for i in range(200)] + [(None, "row 1"), (2**60 + 1, None), (2**60 + 1, None)]
    one = sorted(score_texts(docs_of(rows), F.col("doc_id") % 5 == 0).collect(), key=str)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    many = sorted(score_texts(docs_of(rows), F.col("doc_id") % 5 == 0, block_bytes=1).collect(), key=str)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(r.doc_id == 2**60 + 1 for r in one) == 2  # an id beyond doubles stays exact beside a null one
    for a, b in zip(one, many, strict=True):
        assert a[:5] == b[:5] and np.allclose(a[5:], b[5:], rtol=1e-6)


def test_many_sequences_are_handed_on_in_small_batches(monkeypatch):
    """A block's distinct sequences reach Spark in parts, each of them once and with its count."""
    monkeypatch.setattr(surprise, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    letters = np.random.default_rng(1).integers(97, 123, (2, 200_000), dtype=np.uint8)  # made-up text
    texts = pa.array([bytes(x).decode() for x in letters])
    docs = pa.record_batch({"doc_id": pa.array([1, 2]), "text": texts, "held_out": pa.array([False, False])})
    sent = [b for b in surprise._read_blocks(1 << 30)(iter([docs])) if b.column("kind")[0].as_py() == surprise.SEQUENCE]
    assert max(b.num_rows for b in sent) <= 100_000
    keys, times = np.unique(sequences(texts)[0].view(np.int64), return_counts=True)
    got = dict(zip(*(np.concatenate([b.column(c).to_numpy() for b in sent]) for c in ("key", "n"))))
    assert len(got) == sum(b.num_rows for b in sent) and got == dict(zip(keys, times))
