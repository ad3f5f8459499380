"""Label the language of every word with a linear-chain conditional random field.

A word's features are its three-byte n-grams, its first and last bytes and the
word itself (the learned lexicon), each hashed to a row of weights. Learned
transitions tie neighbouring words, and forward-backward gives each word's
probability of each language, so a text may switch languages. A document gets
the language with the highest mean probability over its words.

The weights are fitted by gradient ascent on at most `SAMPLE` documents of each
language, a long one giving its first `SAMPLE_CHARS` characters, whose words all
carry the document's label. Texts that are null or hold no letter are "und" with score 0.
Without any labelled document every text is "und".
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import tables
from airlens.llm.hashing import Words, hash_words, text_bytes

SAMPLE = 500
FEATURE_BITS = 17
EPOCHS = 3
BLOCK = 64  # words that forward-backward walks through one by one; blocks run side by side
UNKNOWN = "und"


def word_features(words: Words, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: one per byte (the n-gram that begins there), and three per word."""
    held = np.zeros(len(data) + 3, dtype=np.uint32)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, words.begins, 1)
    np.add.at(inside, words.ends, -1)
    letters = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    held[:-3] = letters * (np.cumsum(inside[:-1]) > 0)
    second = held[1:-2].copy()
    third = held[2:-1] * (second > 0)
    ends = borders[1:-1]
    second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = third[ends[ends > 1] - 2] = 0
    grams = held[:-3] | second << np.uint32(8) | third << np.uint32(16)
    last = np.maximum(words.ends - 3, words.begins)
    own = np.stack([grams[words.begins] | np.uint32(1 << 24), grams[last] | np.uint32(2 << 24), words.hashes.astype(np.uint32)], axis=1)
    shift = np.uint32(32 - FEATURE_BITS)
    return grams * np.uint32(2654435761) >> shift, own * np.uint32(2246822519) >> shift


class Chain:
    """Weights of the features for each language, and transitions between words."""

    def __init__(self, languages: list[str], weights: np.ndarray | None = None, moves: np.ndarray | None = None):
        k = len(languages)
        self.languages = languages
        self.weights = np.zeros((1 << FEATURE_BITS, k), dtype=np.float32) if weights is None else weights
        self.moves = 2 * np.eye(k, dtype=np.float32) if moves is None else moves

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, languages=np.array(self.languages), weights=self.weights.astype(np.float16), moves=self.moves)
        return out.getvalue()

    @staticmethod
    def load(stored: bytes) -> Chain:
        held = np.load(io.BytesIO(stored))
        return Chain([str(x) for x in held["languages"]], held["weights"].astype(np.float32), held["moves"])

    def emissions(self, words: Words, grams: np.ndarray, own: np.ndarray) -> np.ndarray:
        """exp of each word's score for each language, the best being 1."""
        places = np.stack([words.begins, words.ends], axis=1).ravel()
        values = np.concatenate([self.weights[grams], np.zeros((1, len(self.languages)), np.float32)])
        score = np.add.reduceat(values, places)[::2] if len(places) else np.zeros((0, len(self.languages)), np.float32)
        score += self.weights[own].sum(axis=1)
        return np.exp(score - score.max(axis=1, keepdims=True))

    def posteriors(self, emissions: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word, and expected moves between neighbours.

        Texts are cut into blocks. First each block's effect on a message is
        computed, then messages pass from block to block, then all blocks are
        walked through again side by side.
        """
        k, step = len(self.languages), np.exp(self.moves)
        counts = np.diff(firsts)
        blocks = -(-counts // BLOCK)
        text = np.repeat(np.arange(len(counts)), blocks)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = firsts[text] + turn * BLOCK
        length = np.minimum(firsts[text + 1] - begin, BLOCK)
        at = begin[:, None] + np.arange(BLOCK)
        real = np.arange(BLOCK) < length[:, None]
        cells = emissions[np.where(real, at, 0)]  # blocks, words, languages
        even = lambda x: x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

        effect = np.broadcast_to(np.eye(k, dtype=np.float32), (len(text), k, k)).copy()
        for t in range(BLOCK):
            effect = np.where(real[:, t, None, None], even(effect @ step * cells[:, t, None, :]), effect)
        before = np.full((len(text), k), 1 / k, dtype=np.float32)
        after = np.ones((len(text), k), dtype=np.float32)
        order = np.argsort(turn, kind="stable")
        steps = np.split(order, np.flatnonzero(np.diff(turn[order])) + 1) if len(order) else []
        for rows in steps[1:]:
            before[rows] = even(np.einsum("bi,bij->bj", before[rows - 1], effect[rows - 1]))
        for rows in steps[:0:-1]:
            after[rows - 1] = even(np.einsum("bij,bj->bi", effect[rows], after[rows]))

        forward = np.empty_like(cells)
        message = before
        for t in range(BLOCK):
            message = np.where(real[:, t, None], even(message @ step * cells[:, t]), message)
            forward[:, t] = message
        found = np.empty_like(cells)
        moved = np.zeros((k, k))
        message = after
        for t in reversed(range(BLOCK)):
            on = real[:, t, None]
            found[:, t] = even(forward[:, t] * message)
            ahead = cells[:, t] * message
            came = forward[:, t - 1] if t else before
            pairs = came[:, :, None] * step * ahead[:, None, :]
            moved += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[real[:, t]].sum(axis=0)
            message = np.where(on, even(ahead @ step.T), message)
        return found[real], moved


def _fit(table: pa.Table) -> bytes:
    table = table.combine_chunks()
    languages = sorted(set(table.column("lang").to_pylist()))
    chain = Chain(languages)
    seen, seen_moves = np.full_like(chain.weights, 1e-3), np.full_like(chain.moves, 1e-3)
    order = np.random.default_rng(0).permutation(table.num_rows)
    for _ in range(EPOCHS):
        for batch in table.take(pa.array(order)).combine_chunks().to_batches():
            for part in tables.text_slices(batch, max_bytes=100_000):
                data, borders = text_bytes(part.column("text"))
                words = hash_words(part.column("text"), fold_case=True)
                grams, own = word_features(words, data, borders)
                found, moved = chain.posteriors(chain.emissions(words, grams, own), words.firsts)
                truth = np.repeat([languages.index(x) for x in part.column("lang").to_pylist()], words.counts())
                missing = -found
                missing[np.arange(len(truth)), truth] += 1
                owner = np.repeat(np.arange(len(truth)), words.ends - words.begins)
                held = np.concatenate([np.arange(b, e) for b, e in zip(words.begins, words.ends)] or [owner])
                features = np.concatenate([grams[held], own.ravel()])
                blame = np.concatenate([missing[owner], np.repeat(missing, 3, axis=0)])
                slope = np.stack([np.bincount(features, b, len(chain.weights)) for b in blame.T], axis=1) / max(1, len(truth))
                seen += slope**2
                chain.weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
                stay = np.diag(np.bincount(truth, minlength=len(languages))) - moved
                slope = stay / max(1, len(truth))
                seen_moves += slope**2
                chain.moves += (0.05 * slope / np.sqrt(seen_moves)).astype(np.float32)
    return chain.dump()


def fit_chain(labelled: DataFrame, sample: int = SAMPLE) -> bytes:
    """Fit the field on rows with doc_id, text and lang; empty bytes if none has a language."""
    rows = labelled.where(F.col("text").isNotNull()).select("doc_id", "text", "lang")
    return tables.train(tables.sample_per_class(rows, "lang", sample), _fit)


def _label(model: bytes):
    loaded: list[Chain] = []

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        chain = loaded[0] if loaded else loaded.append(Chain.load(model)) or loaded[0]
        data, borders = text_bytes(batch.column("text"))
        words = hash_words(batch.column("text"), fold_case=True)
        found, _ = chain.posteriors(chain.emissions(words, *word_features(words, data, borders)), words.firsts)
        sums = np.zeros((len(found) + 1, len(chain.languages)))
        np.cumsum(found, axis=0, out=sums[1:])
        mean = (sums[words.firsts[1:]] - sums[words.firsts[:-1]]) / np.maximum(words.counts(), 1)[:, None]
        best = mean.argmax(axis=1)
        score = np.clip(mean[np.arange(len(best)), best], 0, 1)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(chain.languages).take(pa.array(best)), pa.array(score)],
            [*batch.schema.names, "lang_pred", "lang_score"],
        )

    return label


def has_letter() -> Column:
    """Whether the text holds a letter of any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: bytes) -> DataFrame:
    """Add lang_pred and lang_score (mean probability of that language over the words)."""
    if not model:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    schema = tables.widened(docs, "lang_pred string, lang_score double")
    letters = has_letter()
    return tables.map_slices(docs, _label(model), schema).withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
            "lang_score": F.when(letters, F.col("lang_score")).otherwise(0.0),
        }
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = tables.documents(spark, root)
    fold = tables.crc_fold("doc_id", 4)
    model = fit_chain(docs.where(fold != 2))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
