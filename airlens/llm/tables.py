"""The text tables of one folder, and helpers that every text operator shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from airlens.config import materialize
from airlens.sources.tables import read_table

# Rows up to which a lookup table is broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000

# Characters beyond which a text is long: a sample takes others first.
LONG_TEXT = 20_000

# Parts of a class that are ranked side by side when a sample is drawn.
SALTS = 64

# Bytes of text that a Python task turns into arrays at once.
SLICE_BYTES = 2_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "benchmark")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a counted small table; a larger one keeps Spark's shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def crc_fold(column: str, folds: int):
    """Remainder of the crc32 of an id written as text: a fixed way to deal rows into folds; -1 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def widened(df: DataFrame, more: str) -> StructType:
    """The schema of `df` with further columns, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about `max_bytes` of text each.

    A longer text forms a run of its own, so memory follows the longest
    text, not the number of rows that Spark happens to send.
    """
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, stop - first)
        first = stop


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Apply an Arrow function to runs of whole rows with a bounded amount of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                yield function(part)

    return df.mapInArrow(run, schema)


def chosen_per_class(rows: DataFrame, column: str, most: int, key: str = "doc_id") -> DataFrame:
    """Keys of at most `most` rows of each class, by a hash of their key; rows without a class are left out.

    `rows` may have `chars`, the lengths of their texts. Then texts beyond `LONG_TEXT`
    characters are taken only where shorter ones don't suffice, and no more of them
    than `most` texts of that length would hold, but one at least. Rows are ranked
    within each of `SALTS` parts of a class first, so that no task sorts a whole class.
    """
    rows = rows.where(F.col(column).isNotNull())
    chars = F.coalesce("chars", F.lit(0)) if "chars" in rows.columns else F.lit(0)
    chosen = rows.select(key, F.col(column).alias("_class"), chars.cast("long").alias("_chars"), F.pmod(F.hash(key), F.lit(SALTS)).alias("_salt"))
    for parts in (["_class", "_salt"], ["_class"]):
        order = Window.partitionBy(*parts).orderBy(F.col("_chars") > LONG_TEXT, F.xxhash64(key), key)
        chosen = chosen.select("*", F.row_number().over(order).alias("_rank"), F.sum("_chars").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"))
        fits = (F.col("_sum") <= most * LONG_TEXT) | (F.col("_rank") == 1)
        chosen = chosen.where((F.col("_rank") <= most) & fits).drop("_rank", "_sum")
    return chosen.select(key).distinct()


def sample_per_class(df: DataFrame, column: str, rows: int, key: str = "doc_id") -> DataFrame:
    """The rows of `df` that `chosen_per_class` names. Only keys, classes and lengths are ranked."""
    sized = df.withColumn("chars", F.length("text")) if "text" in df.columns else df
    names = [c for c in (key, column, "chars") if c in sized.columns]
    return df.join(F.broadcast(chosen_per_class(sized.select(*names), column, rows, key)), key, "left_semi").where(F.col(column).isNotNull())


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int, how: str = "inner", per_value: bool = True) -> DataFrame:
    """Documents with their label `column`, at most `rows` for each of its values or in all.

    The sample is chosen from ids, labels and lengths; only its texts are then
    fetched, by broadcasting the chosen ids, so no text of another document moves.
    With `how="left"` documents without a label are a class too.
    """
    labels = labels.select("doc_id", column).dropDuplicates(["doc_id"])
    sized = docs.select("doc_id", F.length("text").alias("chars")).join(labels, "doc_id", how)
    classes = sized.withColumn("_class_of", F.coalesce(F.col(column).cast("string"), F.lit("")) if per_value else F.lit(""))
    chosen = materialize(chosen_per_class(classes, "_class_of", rows).join(labels, "doc_id", how), "sample")
    return docs.drop(column).join(F.broadcast(chosen), "doc_id")


def train(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Fit a model on a bounded sample in one task and bring only its parameters to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        yield pa.record_batch({"model": pa.array([fit(pa.Table.from_batches(rows)) if rows else b""], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")  # the same model from the same rows
    found = ordered.mapInArrow(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else b""
