"""Find benchmark passages in documents with a prefix-filtered join.

An item is cut into windows of `window` consecutive words (an item with fewer
words is one window). A window occurs in a document only if each of its words
does, so it is enough to look for one of them: the word that is rarest in the
documents. That word is the window's prefix in the rarity order. Documents and
windows are joined on it, places where the window would not fit between the
first and the last word of the document are dropped, and the rest are compared
word by word. Everything runs as DataFrame expressions.

Words are runs of digits, letters a to z and characters outside ASCII, after
lower-casing A to Z. Texts that are null or hold no word match nothing.
Repeated items count once per item_id; items without an id still mark words
but are not listed. Repeated documents are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.llm import tables

WINDOW_WORDS = 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text in order, with an empty string where it begins or ends between words."""
    folded = F.translate(text, _UPPER, _UPPER.lower())
    return F.coalesce(F.split(folded, _BETWEEN_WORDS), F.array().cast("array<string>"))


def count_words(words: Column) -> Column:
    """Words in an array made by split_words, without the empty strings at its ends."""
    edges = (F.get(words, F.lit(0)) == "").cast("int") + (F.get(words, F.size(words) - 1) == "").cast("int")
    return F.greatest(F.size(words) - F.coalesce(edges, F.lit(0)), F.lit(0)).cast("long")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items as an array of words, with the ids of the items that hold it."""
    words = items.select("item_id", F.filter(split_words(F.col("text")), lambda w: w != "").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    cut = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("passage"))
    return cut.groupBy("passage").agg(F.collect_set("item_id").alias("holders"))


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word in the documents and its place in the window.

    Windows with a word that no document holds cannot occur and are dropped.
    """
    places = windows.select("passage", F.posexplode("passage").alias("place", "word"))
    vocabulary = tables.broadcast_if_small(places.select("word").distinct())
    counts = (
        docs.select(F.explode(split_words(F.col("text"))).alias("word"))
        .join(vocabulary, "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    rarest = (
        places.join(counts, "word")
        .groupBy("passage")
        .agg(F.count("*").alias("known"), F.min(F.struct("n", "place", "word")).alias("rarest"))
        .where(F.col("known") == F.size("passage"))
        .select("passage", "rarest.place", "rarest.word")
    )
    return windows.join(rarest, "passage")


def candidate_places(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per doc_id, the places where a window's rarest word stands and the window fits."""
    words = docs.select("doc_id", split_words(F.col("text")).alias("w"))
    tokens = words.select("doc_id", F.size("w").alias("length"), F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("place")
    return (
        tokens.join(tables.broadcast_if_small(prefixes), "word")
        .where((start >= 0) & (start + F.size("passage") <= F.col("length")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(start.alias("start"), "passage", "holders")).alias("places"))
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with the words and items that they share with the benchmark.

    Adds n_words, hits (places of the words inside any benchmark window,
    counted from 0, ascending) and item_ids (as strings, ascending) to the
    columns of `docs`.
    """
    prefixes = materialize(with_rarest_word(item_windows(items, window), docs), "benchmark-windows")
    places = candidate_places(docs, prefixes).withColumnRenamed("doc_id", "_doc")
    words = split_words(F.col("text"))
    real = F.filter(
        F.coalesce("_places", F.array()),
        lambda p: F.slice(F.col("_words"), p["start"] + 1, F.size(p["passage"])) == p["passage"],
    )
    first = F.when(F.get("_words", F.lit(0)) == "", 1).otherwise(0)
    covered = F.flatten(F.transform("_real", lambda p: F.sequence(p["start"] - first, p["start"] - first + F.size(p["passage"]) - 1)))
    holders = F.flatten(F.transform("_real", lambda p: F.transform(p["holders"], lambda i: i.cast("string"))))
    return (
        docs.join(places.withColumnRenamed("places", "_places"), F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        .withColumn("_words", words)
        .withColumn("_real", real)
        .withColumns(
            {
                "n_words": count_words(F.col("_words")),
                "hits": F.array_sort(F.array_distinct(covered)),
                "item_ids": F.array_sort(F.array_distinct(holders)),
            }
        )
        .drop("_doc", "_places", "_words", "_real")
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_passages(tables.documents(spark, root).select("doc_id", "text"), tables.benchmark(spark, root))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark, columns unchanged.

    Hits are counted and stored first: a filter on them would be computed per
    candidate place, splitting the text each time.
    """
    row = F.xxhash64("doc_id", "text")  # rows with one id are told apart by their texts
    found = find_passages(docs.select(row.alias("doc_id"), "text"), items, window).select("doc_id", F.size("hits").alias("n"))
    hit = materialize(found, "benchmark-hits").where("n > 0").select(F.col("doc_id").alias("_hit"))
    return docs.join(hit, row == F.col("_hit"), "left_anti").select(*docs.columns)
