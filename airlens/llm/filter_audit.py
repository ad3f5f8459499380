"""Audit how the filters of a cleaning pipeline interact, for every order they could run in.

Each filter stores the relation of the documents that fail it. All documents are
then followed through these relations: a left-semi join finds those a filter
removes, a left-anti join those it leaves. After the last filter each document
is known by the filters it fails, and one small table of counts gives what any
filter removes, finds already gone or loses, after any other filters.

Words are the text between ASCII white space; null is an empty text. Repeated
rows each count. Rows that share an id are told apart by their texts, and rows
without an id are documents like others. Documents without a language form the
part named by the empty string. An empty table gives no row. Other columns are
not read.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.llm import tables
from airlens.llm.hashing import hash_words, text_bytes

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP = b"#$%&*|"
FILTERS = "ABCDE"  # few words, repetitive, many capitals, markup, copy of an earlier document

# Copies in one group beyond this share of all rows are joined by broadcast; there are at most that many groups.
HOT_GROUPS = 1000


def _failed_alone(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The letters of the filters that each text fails by itself."""
    texts = batch.column("text")
    words, (data, borders) = hash_words(texts), text_bytes(texts)
    n = words.counts()
    owner = np.repeat(np.arange(len(texts)), n)
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    distinct = np.bincount(owner[order][new], minlength=len(texts))

    def holding(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(kind)][borders])

    capitals = holding((data >= 65) & (data <= 90))
    points = holding((data & 0xC0) != 0x80)
    fails = {
        "A": n < MIN_WORDS,
        "B": 100 * distinct < MIN_DISTINCT_PERCENT * n,
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * points,
        "D": holding(np.isin(data, list(MARKUP))) > 0,
    }
    letters = np.full(len(texts), "", dtype=object)
    for name, failed in fails.items():
        letters = letters + np.where(failed, name, "").astype(object)
    rest = batch.drop_columns(["text"])
    return pa.RecordBatch.from_arrays([*rest.columns, pa.array(letters, pa.string())], [*rest.schema.names, "failed"])


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows whose digest also belongs to a smaller doc_id; `docs` has doc_id and digest.

    Groups of more than a thousandth of all rows are fewer than a thousand, so
    their first ids are broadcast. All other groups meet by their digest.
    """
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = materialize(firsts, "copied-texts")
    hot = F.col("n") * HOT_GROUPS > docs.count()
    few = F.broadcast(firsts.where(hot).select("digest", "first"))
    rest = docs.join(few.select("digest"), "digest", "left_anti").join(firsts.where(~hot).select("digest", "first"), "digest")
    return docs.join(few, "digest").unionByName(rest).where("doc_id > first").drop("first")


def measured_documents(docs: DataFrame) -> DataFrame:
    """One pass over the texts: doc_id, part, digest and the filters that the text fails by itself."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest, "text")
    return materialize(tables.map_slices(rows, _failed_alone, tables.widened(rows.drop("text"), "failed string")), "measured-texts")


def failing_documents(measured: DataFrame) -> dict[str, DataFrame]:
    """One stored relation of (doc_id, digest) per filter, holding the documents that fail it."""
    found = {name: measured.where(F.col("failed").contains(name)) for name in FILTERS[:-1]}
    found[FILTERS[-1]] = later_copies(measured.select("doc_id", "digest"))
    return {name: materialize(rows.select("doc_id", "digest").distinct(), f"failing-{name}") for name, rows in found.items()}


def failed_filters(docs: DataFrame, relations: dict[str, DataFrame]) -> DataFrame:
    """Add `failed`, the names of all filters whose relation holds the row's doc_id and digest.

    One filter after the other splits the rows into those it removes and those it leaves.
    """
    rows = docs.withColumn("failed", F.lit(""))
    for name, relation in relations.items():
        failing = relation.select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"))
        same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("digest") == F.col("_digest"))
        removed = rows.join(failing, same, "left_semi").withColumn("failed", F.concat("failed", F.lit(name)))
        rows = materialize(removed.unionByName(rows.join(failing, same, "left_anti")), f"after-{name}")
    return rows


def filter_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, from counts of documents by failed filters.

    `counts` has part, failed, n, good and toxic.
    """
    orders = " ".join("".join(order) for order in permutations(filters))
    steps = (
        counts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed"))
        .withColumn("fails", F.col("failed").contains(F.col("letter")))
    )
    removed = F.col("fails") & ~F.col("gone")

    def total(condition, of: str = "n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    table = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    )
    shares = table.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "letter"]).drop("letter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents kept, removed and lost per part, order and step; `docs` has doc_id, text and lang."""
    measured = measured_documents(docs)
    judged = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    counts = (
        failed_filters(measured.drop("failed"), failing_documents(measured))
        .join(judged, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )
    return filter_orders(materialize(counts, "documents-by-failure"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit over the documents and labels of a folder."""
    table = audit_filters(tables.documents(spark, root), tables.labels(spark, root))
    return table.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
