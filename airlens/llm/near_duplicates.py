"""Group near-duplicate documents with MinHash and tensored banding.

A document is the set of its distinct runs of five words. Two small
collections of bands, each band a few minimum hashes, are computed for every
set. A hash table is addressed by a pair of bands, one of each collection, so
`bands` squared tables need only 2 * `bands` bands. Two sets with similarity s
miss each other in all tables with a chance of about 2 * (1 - s**rows)**bands:
5 in 10,000 at 0.75 and less than 1 in 10,000 at 0.8 with the defaults.

Equal sets are merged first. Then every table proposes comparisons between one
document and the others in its bucket, comparisons are made on the full sets,
and what is linked becomes one component. Later turns propose other pairs, but
only between components and always with the largest one of a bucket, as long
as at least one comparison in `WORTHWHILE` links. So a group of m copies costs a few times m comparisons,
never all pairs. Bucket mates that are still in different components then meet
by their rarest shingles: sets that are similar enough must share one of these,
so every such pair is compared. Pages that only have a frame in common share
none and cost nothing, however many they are.

Words are the text between white space, A to Z lower-cased. A text with fewer
than five words is one run; one without words, or null, is linked with nothing.
Documents without a doc_id are not linked and always kept. Rows that repeat a
doc_id count as one document, with the links of all of them.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.config import materialize
from airlens.llm import tables
from airlens.llm.hashing import hash_words, mix
from airlens.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 10
ROWS_PER_BAND = 2
PARTNERS = 4  # comparisons that a document asks for in the first turn
WORTHWHILE = 10  # comparisons per link up to which another turn is cheaper than looking up rare shingles
BLOCK_DOCS = 1_000  # documents with one shingle that a join task looks up together


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin."""
    words = hash_words(texts, fold_case=True)
    shingles, begins = words.windows(size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = words.runs(words.firsts[short], words.firsts[short + 1])
    owner = np.concatenate([np.repeat(np.arange(len(counts)), counts)[begins], short])
    shingles = np.concatenate([shingles, whole])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _per_text(function: np.ufunc, values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Reduce each text's values; 0 for a text without any."""
    out = np.zeros(len(firsts) - 1, dtype=values.dtype)
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        out[full] = function.reduceat(values, firsts[full])
    return out


def _signatures(bands: int, rows: int, size: int):
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, firsts = shingle_sets(batch.column("text"), size)
        halves = []
        for band in range(2 * bands):
            key = np.full(batch.num_rows, band, dtype=np.uint64)
            for row in range(rows):
                salt = mix(np.array([band * rows + row + 1], dtype=np.uint64))
                factor = salt | np.uint64(1)
                key = mix(key ^ _per_text(np.minimum, (shingles ^ (shingles >> np.uint64(32))) * factor, firsts))
            halves.append(key.view(np.int64))
        halves = np.stack(halves, axis=1).ravel()
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(np.diff(firsts), pa.int64()),
                "set_a": pa.array(_per_text(np.add, mix(shingles), firsts).view(np.int64)),
                "set_b": pa.array(_per_text(np.add, mix(shingles + np.uint64(1)), firsts).view(np.int64)),
                "halves": pa.ListArray.from_arrays(np.arange(0, len(halves) + 1, 2 * bands, dtype=np.int32), pa.array(halves)),
            }
        )

    return sign


def _sets(size: int):
    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, firsts = shingle_sets(batch.column("text"), size)
        shingles = pa.array(shingles.view(np.int64))
        return pa.record_batch({"doc": batch.column("doc_id"), "set": pa.ListArray.from_arrays(firsts.astype(np.int32), shingles)})

    return collect


def shared_tables(signatures: DataFrame, bands: int = BANDS) -> DataFrame:
    """(key, doc) for every hash table bucket that holds two documents or more.

    A pair of bands can only be shared if both of its bands are, so pairs are
    formed from the bands that another document has too.
    """
    halves = signatures.select("doc", F.posexplode("halves").alias("band", "half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    sides = (
        halves.join(common, "half")
        .groupBy("doc")
        .agg(
            F.collect_list(F.when(F.col("band") < bands, F.col("half"))).alias("left"),
            F.collect_list(F.when(F.col("band") >= bands, F.col("half"))).alias("right"),
        )
    )
    keys = sides.select("doc", "right", F.explode("left").alias("a")).select("doc", "a", F.explode("right").alias("b"))
    keyed = keys.select("doc", F.xxhash64("a", "b").alias("key"))
    full = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return keyed.join(full, "key").select("key", "doc")


def with_mates(buckets: DataFrame) -> DataFrame:
    """Add `mates`: how many documents the buckets of a document hold in all."""
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n"))
    mates = buckets.join(sizes, "key").groupBy("doc").agg(F.sum("n").alias("mates"))
    return buckets.join(mates, "doc")


def propose(buckets: DataFrame, labels: DataFrame, tested: DataFrame, turn: int, partners: int = PARTNERS) -> DataFrame:
    """Pairs of documents to compare next: bucket mates whose components differ.

    In each bucket one document speaks for each component, and the speaker of
    the largest component is compared with all others. Speakers are drawn anew
    for each bucket and turn, those with many bucket mates more often: they
    stand in the middle of their group, so most of it is close to them. In the
    first turn, when every document is its own component, a document only asks
    for the `partners` that share the most buckets with it; later turns ask for
    all, so what the first one leaves out is still compared.
    """
    named = buckets.join(labels, F.col("doc") == F.col("node"), "left")
    chance = (F.pmod(F.xxhash64("doc", "key", F.lit(turn)), F.lit(1 << 30)) + 1) / F.lit(float((1 << 30) + 1))
    named = named.select("key", "doc", F.coalesce("component", "doc").alias("label"), (-F.ln(chance) / F.pow("mates", F.lit(4.0))).alias("draw"))
    speakers = named.groupBy("key", "label").agg(F.min_by("doc", "draw").alias("doc"), F.min("draw").alias("draw"), F.count("*").alias("size"))
    chosen = (
        speakers.groupBy("key")
        .agg(F.min_by("doc", F.struct(-F.col("size"), "draw")).alias("other"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", "other")
    )
    pairs = speakers.join(chosen, "key").where("doc <> other").groupBy("doc", "other").agg(F.count("*").alias("n"))
    if turn == 0:
        rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("n"), "other"))
        pairs = pairs.withColumn("rank", rank).where(F.col("rank") <= partners)
    pairs = pairs.select(F.least("doc", "other").alias("doc"), F.greatest("doc", "other").alias("other")).distinct()
    return pairs.join(tested.select("doc", "other"), ["doc", "other"], "left_anti")


def compare(pairs: DataFrame, sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Add `linked`: whether the full sets of both documents are similar enough."""
    one = sets.withColumnRenamed("set", "one")
    two = sets.select(F.col("doc").alias("other"), F.col("set").alias("two"))
    both = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - both
    return pairs.join(one, "doc").join(two, "other").select("doc", "other", (both * 100 >= union * percent).alias("linked"))


def components(compared: DataFrame) -> DataFrame:
    """(node, component) of the documents that comparisons have linked."""
    links = compared.where("linked").select(F.col("doc").alias("a"), F.col("other").alias("b"))
    return materialize(connected_components(links), "components")


def undecided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc, label) of the documents whose buckets still hold several components and more than one pair."""
    named = buckets.join(labels, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("component", "doc").alias("label"))
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    return named.join(mixed.where("low <> high and n > 2").select("key"), "key").select("doc", "label").distinct()


def pairs_by_rare_shingles(sets: DataFrame, named: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """All pairs of different components that can be similar enough.

    Shingles are ordered by how many documents hold them, the rarest first.
    `rest` counts a document's shingles from one on to its end. The first
    shingle that two sets share bounds what they have in common by the smaller
    `rest`, so only shingles with a large `rest` have to be looked up.
    """
    held = sets.join(named, "doc").select("doc", "label", F.size("set").cast("long").alias("size"), F.explode("set").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("n"), "shingle"))
    rare = held.join(common, "shingle").withColumn("rest", rest).where(F.col("rest") * 100 >= F.col("size") * percent)
    rare = materialize(rare.withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCS)), "rare-shingles")
    # The shorter set of a pair has to hold the shared shingle even earlier.
    one = rare.where(F.col("rest") * (100 + percent) >= F.col("size") * (2 * percent))
    one = one.select("shingle", F.pmod(F.xxhash64("doc"), "blocks").alias("block"), *(F.col(c).alias(f"{c}_1") for c in ("doc", "label", "size", "rest")))
    two = rare.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    near = (
        (F.col("label") != F.col("label_1"))
        & (F.col("size_1") <= F.col("size"))
        & (F.least("rest", "rest_1") * (100 + percent) >= (F.col("size") + F.col("size_1")) * percent)
    )
    met = one.join(two.withColumnsRenamed({"shingle": "shingle_2", "block": "block_2"}), (F.col("shingle") == F.col("shingle_2")) & (F.col("block") == F.col("block_2")) & near)
    return met.select(F.least("doc", "doc_1").alias("doc"), F.greatest("doc", "doc_1").alias("other")).distinct()


def near_duplicate_groups(
    docs: DataFrame, percent: int = MIN_PERCENT, size: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept."""
    text = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, halves array<long>"
    signed = materialize(tables.map_slices(text, _signatures(bands, rows, size), schema), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    copies = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"), F.min_by("halves", "doc_id").alias("halves"))
    copies = materialize(copies, "distinct-sets")
    buckets = materialize(with_mates(shared_tables(copies, bands)), "buckets")

    members = tables.broadcast_if_small(buckets.select(F.col("doc").alias("doc_id")).distinct())
    own = text.join(members, "doc_id", "left_semi")
    sets = materialize(tables.map_slices(own, _sets(size), "doc long, set array<long>"), "shingle-sets")

    spark = docs.sparkSession
    tested = spark.createDataFrame([], "doc long, other long, linked boolean")
    labels = spark.createDataFrame([], "node long, component long")
    for turn in count():
        found = materialize(compare(propose(buckets, labels, tested, turn), sets, percent), "comparisons")
        tested = tested.unionByName(found)
        made, linked = found.agg(F.count("*"), F.count_if("linked")).first()
        if linked:
            labels = components(tested)
        if turn and linked * WORTHWHILE <= made:
            break

    left = materialize(undecided(buckets, labels), "undecided")
    pairs = pairs_by_rare_shingles(sets, left, percent).join(tested.select("doc", "other"), ["doc", "other"], "left_anti")
    found = materialize(compare(pairs, sets, percent), "comparisons")
    if not found.where("linked").isEmpty():
        labels = components(tested.unionByName(found))

    groups = copies.join(labels, F.col("doc") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "doc").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = signed.drop("halves").join(groups, ["set_a", "set_b"], "left")
    return result.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(tables.documents(spark, root))
