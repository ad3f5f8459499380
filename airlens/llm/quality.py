"""Score document quality by co-training a text view and a metadata view.

The text view sees which kinds of characters follow each other and how often
words repeat. The metadata view sees only what the table says about a page:
source, language and length. Both are logistic models. Over several rounds each
view labels the unlabelled pages that it is surest of, and the other learns from
them. In the end each view is calibrated on labelled pages set aside, and the
sum of their calibrated evidence scores every document.

Training runs in one task on at most `SAMPLE` pages of each label and of the
unlabelled ones, of up to `SAMPLE_CHARS` characters. Nulls are values of their
own. Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import tables
from airlens.llm.hashing import hash_words, text_bytes

SAMPLE = 2_000
ROUNDS = 4
ADDED = 200  # pseudo-labels of each kind that a view gives per round

_KINDS = np.array([2 if chr(b).isupper() and b < 128 else 0 if b > 127 or chr(b).isalpha() else 1 if chr(b).isdigit() else 3 + b % 29 for b in range(256)])
_META = 128


def text_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of character-kind pairs, the length, and the share of distinct words."""
    data, borders = text_bytes(texts)
    n = len(borders) - 1
    kinds = _KINDS[data]
    owner = np.repeat(np.arange(n), np.diff(borders))
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = np.bincount(owner[inside] * 1024 + kinds[inside] * 32 + kinds[inside + 1], minlength=n * 1024).reshape(n, 1024)
    words = hash_words(texts, fold_case=True)
    counts = words.counts()
    whose = np.repeat(np.arange(n), counts).astype(np.uint64)
    distinct = np.unique((words.hashes >> np.uint64(24)) | whose << np.uint64(40))
    kinds_of_words = np.bincount((distinct >> np.uint64(40)).astype(int), minlength=n)
    more = [np.log1p(np.diff(borders)) / 10, kinds_of_words / np.maximum(counts, 1), np.log1p(kinds_of_words) / 10, np.ones(n)]
    return np.concatenate([np.sqrt(pairs / np.maximum(pairs.sum(axis=1), 1)[:, None]), np.stack(more, axis=1)], axis=1).astype(np.float32)


def metadata_view(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Hashed source and language, and the order of magnitude of the length."""
    out = np.zeros((len(source), _META), dtype=np.float32)
    for i, (s, g, n) in enumerate(zip(source, lang, n_chars)):
        size = "none" if n is None else str(int(2 * np.log2(max(n, 0) + 1)))
        for value in (f"source {s}", f"lang {g}", f"size {size}", f"lang {g} size {size}"):
            out[i, zlib.crc32(value.encode()) % (_META - 1)] += 1
    out[:, -1] = 1
    return out


def _views(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    texts = batch.column("text")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return [text_view(texts), metadata_view(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Weights of a logistic model in which both classes count alike."""
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    weights, mean, spread = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    for t in range(1, steps + 1):
        slope = x.T @ (share * (1 / (1 + np.exp(-(x @ weights))) - y)) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-6)
    return weights.astype(np.float32)


def _fit(table: pa.Table) -> bytes:
    parts = [p for b in table.combine_chunks().to_batches() for p in tables.text_slices(b)]
    views = [np.concatenate(v) for v in zip(*map(_views, parts))]
    truth = np.array([-1 if q is None else q for p in parts for q in p.column("quality").to_pylist()])
    if not {0, 1} <= set(truth):
        return b""
    aside = (np.arange(len(truth)) % 4 == 3) & (truth >= 0)
    known = [np.where(aside, -1, truth) for _ in views]
    free = truth < 0
    for turn in range(ROUNDS + 1):
        weights = [fit_logistic(v[k >= 0], k[k >= 0]) for v, k in zip(views, known)]
        for teacher in (0, 1) if turn < ROUNDS else ():
            sure = views[teacher] @ weights[teacher]
            open_ = np.flatnonzero(free & (known[1 - teacher] < 0))
            ranked = open_[np.argsort(sure[open_])]
            low, high = ranked[:ADDED], ranked[::-1][:ADDED]
            known[1 - teacher][low[sure[low] < -1]] = 0
            known[1 - teacher][high[sure[high] > 1]] = 1
    evidence = np.stack([v @ w for v, w in zip(views, weights)] + [np.ones(len(truth))], axis=1).astype(np.float32)
    judge = aside if {0, 1} <= set(truth[aside]) else truth >= 0
    blend = fit_logistic(evidence[judge], truth[judge], penalty=1e-4)
    out = io.BytesIO()
    np.savez(out, text=weights[0], meta=weights[1], blend=blend)
    return out.getvalue()


def fit_quality(pages: DataFrame, sample: int = SAMPLE) -> bytes:
    """Co-train on rows with doc_id, text, source, lang, n_chars and quality (0, 1 or null)."""
    rows = pages.withColumn("_kind", F.coalesce("quality", F.lit(-1)))
    return tables.train(tables.sample_per_class(rows, "_kind", sample), _fit)


def score_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """Add text_evidence, metadata_evidence (log odds) and quality_score (0 to 1)."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = np.load(io.BytesIO(model))
        text, meta = _views(batch)
        both = np.stack([text @ parts["text"], meta @ parts["meta"]], axis=1) * parts["blend"][:2]
        total = 1 / (1 + np.exp(-np.clip(both.sum(axis=1) + parts["blend"][2], -30, 30)))
        new = [pa.array(x.astype(np.float64)) for x in (both[:, 0], both[:, 1], total)]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "text_evidence", "metadata_evidence", "quality_score"])

    if not model:
        return docs.withColumns({"text_evidence": F.lit(0.0), "metadata_evidence": F.lit(0.0), "quality_score": F.lit(0.5)})
    return tables.map_slices(docs, score, tables.widened(docs, "text_evidence double, metadata_evidence double, quality_score double"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = tables.documents(spark, root)
    fold = tables.crc_fold("doc_id", 5)
    labels = tables.labels(spark, root).select("doc_id", "quality").where("quality is not null")
    pages = docs.where(fold != 0).select("doc_id", "text", "source", "lang", "n_chars")
    model = tables.train(tables.labelled_sample(pages, labels, "quality", SAMPLE, "left"), _fit)
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "text_evidence",
        "metadata_evidence",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).alias("kept"),
    )
