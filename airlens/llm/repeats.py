"""Cut passages that stand elsewhere in the collection, by relative Lempel-Ziv parsing.

The collection is its own reference. Every text is cut into phrases at places
that depend on the words alone: each window of `window` words belongs to the
smallest hash among its short word runs (its anchor), and a phrase holds the
neighbouring windows with the same anchor. Equal passages are therefore cut
alike wherever they stand. The phrases are indexed in blocks by their hash, and
a text is factored greedily against all blocks: a factor goes on while the next
phrase stands elsewhere too, and all its words are repeated.

Where a factor ends, the phrase is new but may begin or end with repeated
windows. Only there, single windows are looked up among the phrases with the
same anchor. So the parse finds exactly the windows that occur twice, while the
index holds about one row for every 14 words.

Words are the text between white space, unchanged. Null is a text without
words, and texts shorter than the window never lose any. Repeated rows repeat
each other. An anchor that very many texts share only takes part in counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.llm import tables
from airlens.llm.hashing import Words, hash_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def leftmost_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the first smallest value among values[i : i + span], for every i that has them all."""
    places = np.arange(len(values))
    width = 1
    while width < span:
        step = min(width, span - width)
        left, right = places[: len(places) - step], places[step:]
        places = np.where(values[left] <= values[right], left, right)
        width += step
    return places


def phrases(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, phrase hash, first window and number of windows of each phrase."""
    _, starts = words.windows(window)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (starts, starts)
    # Runs of words that cross from one text to the next are hashed too, but no window holds one.
    every = np.arange(len(words.hashes) - anchor + 1)
    seeds = words.runs(every, every + anchor)
    held = leftmost_minimum(seeds, window - anchor + 1)[starts]
    new = np.flatnonzero(np.r_[True, (np.diff(starts) > 1) | (np.diff(held) != 0)])
    count = np.diff(np.r_[new, len(starts)])
    first = starts[new]
    return seeds[held[new]], words.runs(first, first + count - 1 + window), first, count


def _cut(window: int, anchor: int):
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch.column("text"))
        anchors, hashes, first, count = phrases(words, window, anchor)
        owner = np.searchsorted(words.firsts, first, side="right") - 1
        return pa.record_batch(
            {
                "row": batch.column("row").take(pa.array(owner)),
                "anchor": pa.array(anchors.view(np.int64)),
                "phrase": pa.array(hashes.view(np.int64)),
                "first": pa.array((first - words.firsts[owner]).astype(np.int32)),
                "windows": pa.array(count.astype(np.int32)),
            }
        )

    return cut


def _windows_at(window: int):
    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Hash every window of the phrases listed in `ends`."""
        words = hash_words(batch.column("text"))
        ends = batch.column("ends")
        flat = ends.flatten()
        begin = flat.field("first").to_numpy(zero_copy_only=False).astype(np.int64)
        count = flat.field("windows").to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), ends.value_lengths().to_numpy(zero_copy_only=False))
        owner, begin = np.repeat(owner, count), np.repeat(begin, count)
        at = begin + np.arange(len(begin)) - np.repeat(np.cumsum(count) - count, count)
        start = words.firsts[owner] + at
        return pa.record_batch(
            {
                "row": batch.column("row").take(pa.array(owner)),
                "window": pa.array(words.runs(start, start + window).view(np.int64)),
                "first": pa.array(at.astype(np.int32)),
            }
        )

    return read


def repeated_spans(texts: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Per row id, the word spans [begin, end) whose windows all occur somewhere else.

    `texts` has row (long, not null) and text. Equal row ids must have equal texts.
    """
    schema = "row long, anchor long, phrase long, first int, windows int"
    cut = materialize(tables.map_slices(texts, _cut(window, anchor), schema), "phrases")
    index = cut.groupBy("anchor", "phrase").agg(F.count("*").alias("n"), F.min("row").alias("row"))
    index = materialize(index, "phrase-index")

    known = index.where("n > 1").select("phrase", "anchor")
    factors = cut.join(known, ["phrase", "anchor"]).select("row", "first", F.col("windows") - 1 + window)

    # Anchors with several different phrases: the ends of factors, and what they may continue.
    forked = index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    held = index.join(forked, "anchor").select("row", "anchor", "phrase")
    ends = (
        cut.join(tables.broadcast_if_small(held), ["row", "anchor", "phrase"])
        .groupBy("row", "phrase")
        .agg(F.min("first").alias("first"), F.first("windows").alias("windows"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "windows")).alias("ends"))
    )
    # Rows with one id are copies: their windows do occur twice, so reading both changes nothing.
    read = texts.join(tables.broadcast_if_small(materialize(ends, "factor-ends")), "row")
    single = materialize(tables.map_slices(read, _windows_at(window), "row long, window long, first int"), "end-windows")
    twice = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    found = single.join(twice, "window").select("row", "first", F.lit(window))

    spans = factors.union(found).toDF("row", "begin", "length")
    return spans.groupBy("row").agg(F.collect_set(F.struct("begin", (F.col("begin") + F.col("length")).alias("end"))).alias("spans"))


def _keep(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Join the words outside the spans, and count all words and those inside."""
    spans = batch.column("spans")
    flat = spans.flatten()
    begin = flat.field("begin").to_numpy(zero_copy_only=False)
    end = flat.field("end").to_numpy(zero_copy_only=False)
    firsts = np.r_[0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
    kept, counts, gone = [], [], []
    for i, text in enumerate(batch.column("text")):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        counts.append(len(words))
        own = slice(firsts[i], firsts[i + 1])
        if own.start < own.stop:
            depth = np.bincount(begin[own], minlength=len(words) + 1) - np.bincount(end[own], minlength=len(words) + 1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
        gone.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
    rest = batch.drop_columns(["spans"])
    return pa.RecordBatch.from_arrays(
        [*rest.columns, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
        [*rest.schema.names, "kept", "n_words", "n_removed"],
    )


def cut_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Add kept (the words that stand nowhere else, joined by one space), n_words and n_removed."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select(F.col("_row").alias("row"), "text"), window, anchor)
    joined = rows.join(spans.withColumnRenamed("row", "_row"), "_row", "left").select(*docs.columns, "spans")
    schema = tables.widened(docs, "kept string, n_words long, n_removed long")
    return tables.map_slices(joined, _keep, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that repeat."""
    cut = cut_repeats(tables.documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
