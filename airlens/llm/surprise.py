"""Score texts with context-tree weighting over bytes.

A byte is eight binary decisions, each predicted in the context of the bits
before it in the byte and of up to `DEPTH` bytes before that. Every node of this
tree keeps a Krichevsky-Trofimov estimate from how often 0 and 1 followed, and
context-tree weighting mixes the estimates of all depths: half the weight of a
node goes to its own estimate, half to its children, shifted by how well each
explained the corpus. After learning the mixture is fixed; a context that the
corpus lacks is predicted like its longest ending that the corpus has.

The tree has a node for every context of the training part, however rare, so it
grows with the corpus and stays in Spark tables. Texts are read in blocks, and
each block lists its distinct sequences of DEPTH + 1 bytes. Their counts are
dealt out by the last two bytes of context, so each task weighs whole subtrees.
Only the nodes of the first two depths, at most 65,280, meet on the driver. Each
block then joins the scores of its own sequences and adds them up.

A to Z is lower-cased. A text begins and ends at a zero byte, so the empty or
null text has a score too: the probability of ending at once. Next to the score
stands a base: a word-frequency model with additive smoothing, whose vocabulary
is joined in the same way. Without training texts all counts are 0 and every
byte has the same probability. Repeated rows are learned from and scored each
for itself; other columns of the documents are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import bound_batches, materialize
from airlens.llm import tables
from airlens.llm.hashing import hash_words, text_bytes

DEPTH = 5
SMOOTHING = 0.1
BLOCK_BYTES = 48_000_000  # text whose distinct words and sequences are looked up together
MERGED_ROWS = 300_000  # distinct words or sequences of slices that wait to be merged
READ_BYTES = 500_000  # text that is cut into words and sequences at once
SENT_ROWS = 100_000  # rows that a task hands to Spark at once
WEIGHED_ROWS = 500_000  # sequences whose subtrees are weighed together
PACKED_ROWS = 400_000  # values that are packed together
WORD, SEQUENCE, TEXT = 0, 1, 2  # kinds of rows in a block

_BLOCK_SCHEMA = "block long, kind int, key long, n long, doc_id long, held_out boolean, text string"
_TREE_SCHEMA = "key long, chances array<float>, node int, zeros long, ones long, evidence double"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each text's end with the DEPTH bytes before, as one number; and where texts begin."""
    data, borders = text_bytes(texts)
    firsts = borders + np.arange(len(borders))
    held = np.zeros(firsts[-1], dtype=np.uint64)
    place = np.arange(len(data)) + np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    held[place] = np.where((data >= 65) & (data <= 90), data + 32, data)
    codes = held.copy()
    since = np.arange(len(held)) - np.repeat(firsts[:-1], np.diff(firsts))
    for back in range(1, DEPTH + 1):
        codes[back:] |= np.where(since[back:] >= back, held[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return codes, firsts


def _rows(count: int, schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    return pa.record_batch([columns.get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)


_BLOCK_TYPES = pa.schema(
    [("block", pa.int64()), ("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]
    + [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.string())]
)
_TREE_TYPES = pa.schema(
    [("key", pa.int64()), ("chances", pa.list_(pa.float32())), ("node", pa.int32())]
    + [("zeros", pa.int64()), ("ones", pa.int64()), ("evidence", pa.float64())]
)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys)
    keys = keys[order]
    times = np.concatenate([n for _, n in parts])[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[: len(keys)]
    return keys[new], np.add.reduceat(times, new) if len(new) else times


def _read_blocks(block_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts with the number of their block, and each block's distinct words and sequences with their training counts."""
        block, size, found = TaskContext.get().partitionId() << 32, 0, {WORD: [], SEQUENCE: []}

        def close() -> Iterator[pa.RecordBatch]:
            for kind, parts in found.items():
                keys, times = _merged(parts)
                parts.clear()
                for first in range(0, len(keys), SENT_ROWS):
                    key, n = keys[first : first + SENT_ROWS].view(np.int64), times[first : first + SENT_ROWS]
                    same = {"block": np.full(len(key), block), "kind": np.full(len(key), kind, np.int32)}
                    yield _rows(len(key), _BLOCK_TYPES, key=pa.array(key), n=pa.array(n), **{c: pa.array(v) for c, v in same.items()})

        for batch in batches:
            for part in tables.text_slices(batch, max_bytes=READ_BYTES):
                same = {"block": pa.array(np.full(part.num_rows, block)), "kind": pa.array(np.full(part.num_rows, TEXT, np.int32))}
                yield _rows(part.num_rows, _BLOCK_TYPES, **same, **{c: part.column(c).cast(_BLOCK_TYPES.field(c).type) for c in ("doc_id", "held_out", "text")})
                for learned in (True, False):
                    texts = part.column("text").filter(pc.not_equal(part.column("held_out"), learned))
                    for kind, keys in ((WORD, hash_words(texts, fold_case=True).hashes), (SEQUENCE, sequences(texts)[0])):
                        keys, times = np.unique(keys, return_counts=True)
                        found[kind].append((keys, times * learned))
                        if sum(len(k) for k, _ in found[kind][1:]) > MERGED_ROWS:
                            found[kind] = [_merged(found[kind])]
                size += part.nbytes
                if size >= block_bytes:
                    yield from close()
                    block, size = block + 1, 0
        if size:
            yield from close()

    return read


def _share(evidence: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against its children's."""
    return 1 / (1 + np.exp(np.clip(below - evidence, -500, 500)))


def weigh_subtrees(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Weigh the nodes of contexts of two bytes and more, given all sequences that end such contexts.

    Returns the chance of each of the eight bits of every sequence, NaN where the
    corpus lacks the decision in the context of two bytes; and for each level of
    decisions the nodes of two bytes: a code of each, zeros, ones and evidence.
    """
    ranked = []
    for depth in range(DEPTH, 1, -1):
        short = codes & np.uint64((1 << 8 * (depth + 1)) - 1)
        order = np.argsort(short)
        ranked.append((order, short[order]))
    chances, nodes = np.empty((len(codes), 8), np.float32), []
    for level in range(8):
        bit = (codes >> np.uint64(7 - level) & np.uint64(1)).astype(np.int64)
        one_times, deeper = times * bit, None
        for order, short in ranked:
            new = np.flatnonzero(np.r_[True, np.diff(short >> np.uint64(8 - level)) != 0])
            row = np.empty(len(codes), np.int64)
            row[order] = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(codes)]))
            both, ones = np.add.reduceat(times[order], new), np.add.reduceat(one_times[order], new)
            evidence = _estimate(both - ones, ones)
            estimate = (np.where(bit, ones[row], (both - ones)[row]) + 0.5) / (both[row] + 1)
            if deeper is None:
                weighted, chance = evidence, estimate
            else:
                first, seen, weighted = deeper
                below = np.bincount(row[first], weighted, len(new))
                own = np.where(seen, _share(evidence, below)[row], 1)
                chance = own * estimate + (1 - own) * chance
                weighted = np.logaddexp(evidence, below) - np.log(2)
            deeper = order[new], both[row] > 0, weighted
        chances[:, level] = np.where(deeper[1], chance, np.nan)
        nodes.append((codes[deeper[0]], both - ones, ones, weighted))
    return chances, nodes


def _weigh(together: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by the last two bytes of context; whole subtrees are weighed together."""

        def close(codes: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
            chances, levels = weigh_subtrees(codes, times)
            for first in range(0, len(codes), SENT_ROWS):
                key, chance = codes[first : first + SENT_ROWS].view(np.int64), chances[first : first + SENT_ROWS]
                lists = pa.ListArray.from_arrays(np.arange(0, 8 * len(key) + 1, 8, dtype=np.int32), pa.array(chance.ravel()))
                yield _rows(len(key), _TREE_TYPES, key=pa.array(key), chances=lists)
            node = np.concatenate([_place(codes, level) for level, (codes, *_) in enumerate(levels)])
            held, at = np.unique(node, return_inverse=True)
            sums = [np.bincount(at, np.concatenate([x[i] for x in levels]), len(held)) for i in (1, 2, 3)]
            zeros, ones = (pa.array(x.astype(np.int64)) for x in sums[:2])
            yield _rows(len(held), _TREE_TYPES, node=pa.array(held.astype(np.int32)), zeros=zeros, ones=ones, evidence=pa.array(sums[2]))

        held, size = [], 0
        for batch in batches:
            held.append((batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()))
            size += batch.num_rows
            if size >= together:
                codes, times = (np.concatenate(x) for x in zip(*held))
                pair = codes >> np.uint64(8) & np.uint64(0xFFFF)
                cut = int(np.argmax(pair == pair[-1]))  # the last subtree may go on
                if cut:
                    yield from close(codes[:cut], times[:cut])
                held, size = [(codes[cut:], times[cut:])], 0
        if held:
            yield from close(*(np.concatenate(x) for x in zip(*held)))

    return weigh


def _place(codes: np.ndarray, level: int) -> np.ndarray:
    """Number of the decision before bit `level` in the context of one byte: that byte, a 1 and the bits before."""
    before = codes >> np.uint64(8 - level) & np.uint64((1 << level) - 1)
    return ((codes >> np.uint64(8) & np.uint64(255)) << np.uint64(8) | np.uint64(1 << level) | before).astype(np.int64)


class Crown:
    """The nodes of no context and of one byte, which every subtree hangs below."""

    def __init__(self, nodes: pa.Table):
        at = nodes["node"].to_numpy()
        zeros, ones, below = (np.bincount(at, nodes[c].to_numpy(), 1 << 16) for c in ("zeros", "ones", "evidence"))
        evidence = _estimate(zeros, ones)
        self.own, self.ones, self.both = _share(evidence, below), ones, zeros + ones
        weighted = np.logaddexp(evidence, below) - np.log(2)
        zeros, ones, below = (x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, weighted))
        self.root_own, self.root_ones, self.root_both = _share(_estimate(zeros, ones), below), ones, zeros + ones

    def score(self, codes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each sequence."""
        score = np.zeros(len(codes))
        for level in range(8):
            bit, place, chance = codes >> np.uint64(7 - level) & np.uint64(1), _place(codes, level), chances[:, level].astype(float)
            for at, seen, own, ones, both in (
                (place, ~np.isnan(chance), self.own, self.ones, self.both),
                (place & 255, self.both[place] > 0, self.root_own, self.root_ones, self.root_both),
            ):
                estimate = (np.where(bit, ones[at], both[at] - ones[at]) + 0.5) / (both[at] + 1)
                chance = np.where(seen, own[at] * estimate + (1 - own[at]) * chance, estimate)
            score += np.log10(chance)
        return score


def sequence_scores(counted: DataFrame, together: int = WEIGHED_ROWS) -> DataFrame:
    """Weigh the tree of all sequences: (key, n) to (key, score); those with n = 0 are scored, not learned."""
    pair = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    dealt = counted.select("key", "n", pair.alias("pair")).repartition("pair").sortWithinPartitions("pair").select("key", "n")
    tree = materialize(dealt.mapInArrow(_weigh(together), _TREE_SCHEMA), "context-tree", "zstd")
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "evidence")]
    crown = Crown(tree.where("node is not null").groupBy("node").agg(*sums).toArrow())  # at most 65,280 rows

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, chances = batch.column("key"), batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            yield pa.record_batch({"key": keys, "score": pa.array(crown.score(keys.to_numpy().view(np.uint64), chances))})

    return tree.where("node is null").select("key", "chances").mapInArrow(score, "key long, score double")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the values of a block's words or sequences into few rows, sorted by key: a third of the bytes to shuffle."""

    def close(rows: pa.Table) -> pa.RecordBatch:
        block, kind, key, value = (rows[c].to_numpy() for c in ("block", "kind", "key", "value"))
        order = np.lexsort((key.view(np.uint64), kind, block))
        block, kind, key, value = block[order], kind[order], key[order], value[order]
        new = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | (np.diff(kind) != 0)])
        cuts = [(a, b) for a, b in zip(new, [*new[1:], len(block)])]
        # Counts need all their digits, logarithms do not.
        values = [value[a:b].astype(np.int64 if kind[a] == WORD else np.float32).tobytes() for a, b in cuts]
        keys = pa.array([key[a:b].tobytes() for a, b in cuts], pa.binary())
        return pa.record_batch({"block": pa.array(block[new]), "kind": pa.array(kind[new]), "keys": keys, "values": pa.array(values, pa.binary())})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED_ROWS:
            yield close(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield close(pa.Table.from_batches(held))


class Lookup:
    """Values of 64-bit keys; keys without a value have 0."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]]):
        keys, values = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0))
        order = np.argsort(keys)
        self.keys, self.values = np.r_[keys[order], np.uint64(0)], np.r_[values[order].astype(float), 0.0]
        self.shift = np.uint64(64 - max(8, int(len(keys) * 4).bit_length()))
        self.slots = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.slots[self._slot(self.keys[:-1])] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys[:-1], keys[missed])
        at[missed[self.keys[at[missed]] != keys[missed]]] = len(self.keys) - 1
        return self.values[at]


def _add_up(total: int, distinct: int, ends: int):
    whole = total + SMOOTHING * (distinct + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive block by block: first the values of its words and sequences, then its texts."""
        block, found, words, codes = None, {}, None, None
        for batch in batches:
            blocks, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(kinds) != 0)) + 1
            for first, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows, kind = batch.slice(first, stop - first), int(kinds[first])
                if blocks[first] != block:
                    block, found, words, codes = blocks[first], {WORD: [], SEQUENCE: []}, None, None
                if kind != TEXT:
                    for keys, values in zip(rows.column("keys"), rows.column("values")):
                        values = np.frombuffer(values.as_buffer(), np.int64 if kind == WORD else np.float32)
                        found[kind].append((np.frombuffer(keys.as_buffer(), np.uint64), values))
                    continue
                if words is None:
                    words, codes, found = Lookup(found[WORD]), Lookup(found[SEQUENCE]), {}
                for part in tables.text_slices(rows, max_bytes=READ_BYTES):
                    yield scored(part, words, codes)

    def scored(part: pa.RecordBatch, words: Lookup, codes: Lookup) -> pa.RecordBatch:
        held = hash_words(part.column("text"), fold_case=True)
        known = words(held.hashes)
        base = np.r_[0.0, np.cumsum(np.log10((known + SMOOTHING) / whole))][held.firsts]
        n_known = np.r_[0, np.cumsum(known > 0)][held.firsts]
        own, firsts = sequences(part.column("text"))
        score = np.r_[0.0, np.cumsum(codes(own))][firsts]
        return pa.record_batch(
            {
                "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"),
                "n_tokens": pa.array(held.counts().astype(np.int64) + 1),
                "n_known": pa.array(np.diff(n_known) + int(ends > 0)),
                "train_tokens": pa.array(np.full(part.num_rows, total)),
                "base_score": pa.array(np.diff(base) + np.log10((ends + SMOOTHING) / whole)),
                "score": pa.array(np.diff(score)),
            }
        )

    return add_up


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents that are not held out, and score all of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score; both scores are log10 of the probability of the text. A document for
    which `held_out` is null is held out.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    # Read small splits together: the more text a block holds, the fewer of its sequences are looked up again elsewhere.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(max(size // block_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism))
    rows = materialize(texts.mapInArrow(_read_blocks(block_bytes), _BLOCK_SCHEMA), "text-blocks", "zstd")
    asked = {kind: rows.where(F.col("kind") == kind).select("block", "kind", "key", "n") for kind in (WORD, SEQUENCE)}
    count = F.sum("n").alias("n")
    vocabulary = materialize(asked[WORD].groupBy("key").agg(count).where("n > 0"), "vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = rows.where((F.col("kind") == TEXT) & ~F.col("held_out")).count()
    scores = sequence_scores(asked[SEQUENCE].groupBy("key").agg(count))

    values = asked[WORD].drop("n").join(vocabulary.select("key", F.col("n").cast("double").alias("value")), "key")
    values = values.unionByName(asked[SEQUENCE].drop("n").join(scores.withColumnRenamed("score", "value"), "key"))
    held = rows.where(F.col("kind") == TEXT).select("block", "kind", "doc_id", "held_out", "text")
    packed = values.select("block", "kind", "key", "value").mapInArrow(_pack, "block long, kind int, keys binary, values binary")
    blocks = packed.unionByName(held, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "kind")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInArrow(_add_up(size["n"] + ends, size["v"] + int(ends > 0), ends), schema)


def document_surprise(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from nine of ten folds."""
    return score_texts(tables.documents(spark, root), tables.crc_fold("doc_id", 10) == 0)


_HALVES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1 << 12) + 0.5))])
_WHOLES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, (1 << 12) + 1)))])


def _log_rising(n: np.ndarray, start: float, exact: np.ndarray) -> np.ndarray:
    """log of start * (start + 1) * ... for n factors; a series beyond the table."""
    x = np.maximum(n, len(exact) - 1) + start
    far = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    if start == 0.5:
        far -= 0.5 * np.log(np.pi)  # divided by the gamma function of 1/2
    return np.where(n < len(exact), exact[np.minimum(n, len(exact) - 1).astype(int)], far)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_rising(zeros, 0.5, _HALVES) + _log_rising(ones, 0.5, _HALVES) - _log_rising(zeros + ones, 1.0, _WHOLES)
