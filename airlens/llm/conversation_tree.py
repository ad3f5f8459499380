"""The tree of shared openings of a collection of conversations.

A node stands for a distinct sequence of first turns; the root stands for none.
Turns are known by a 64-bit hash of role and text, so texts are read once and
never shuffled. Spark orders the conversations by their turn ids, over many
tasks even if a third of them are equal. A task takes a stretch of them as a
padded matrix of turn ids: lexsort orders it, changes of columns joined by OR
mark where nodes start, and reduceat sums every depth from the leaves up.

Only nodes on the first and last path of a stretch can go on in the next one.
They are passed on as two paths of partial sums, which are folded again in the
same way until they fit one stretch of a fixed size.

Turns are ordered by number, null first; those with one number by their hash. A
null role or text is empty. Repeated rows are turns like others, and rows without
a conversation id are ignored. An empty table has no tree. Other columns are not
read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.llm.hashing import mix
from airlens.sources.tables import read_table

# Cells of the padded matrix of one stretch; four paths are taken even if they need more.
CELLS = 500_000

PAD = np.iinfo(np.int64).min
NOBODY = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = {"key", "depth", "conv_id", "parent_conv_id", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens"}
# What a path carries for each of its nodes: members, smallest member and, from below, children, leaves and saved words.
_SUMS = ("n", "least", "kids", "leaves", "saved")
_LONGS = pa.list_(pa.int64())
# A returned row is a node, a path to fold again, or conversations that end at a node (`key`) of such a path.
FOLDED = pa.schema(
    [(c, pa.int64()) for c in sorted(_NODE)] + [("ends_sha256", pa.string()), ("members", _LONGS)] + [(c, _LONGS) for c in ("ids", "words", *_SUMS)]
)
_FOLDED_SQL = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long' if f.type == pa.int64() else 'array<long>'}" for f in FOLDED)


def identified_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, turn_id and words (between ASCII white space) of each row with a conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.greatest(F.xxhash64(role, text), F.lit(int(PAD) + 1))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return conversations.where("conv_id is not null").select("conv_id", "turn", turn_id.alias("turn_id"), words.alias("words"))


def _rows(columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    """A batch of FOLDED with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FOLDED], schema=FOLDED)


def _padded(lists: pa.Array, inside: np.ndarray, empty: int) -> np.ndarray:
    """The lists as rows of a matrix, filled up with `empty`."""
    out = np.full(inside.shape, empty, dtype=np.int64)
    out[inside] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _fold(paths: pa.RecordBatch, whole: bool) -> Iterator[pa.RecordBatch]:
    """Nodes of a stretch of ordered paths; unless it is the whole tree, also its first and last path."""
    size = paths.column("ids").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows, width = len(size), int(size.max())
    deep = np.arange(width + 1) <= size[:, None]
    ids, words = (_padded(paths.column(c), deep[:, 1:], PAD) for c in ("ids", "words"))
    own = "conv_id" in paths.schema.names  # conversations, not paths of sums
    if own:
        convs = paths.column("conv_id").to_numpy(zero_copy_only=False)
        sums = {"n": deep.astype(np.int64), "least": np.where(deep, convs[:, None], NOBODY)}
        sums |= {s: np.zeros(deep.shape, dtype=np.int64) for s in _SUMS[2:]}
    else:
        convs = np.arange(rows)
        sums = {s: _padded(paths.column(s), deep, NOBODY if s == "least" else 0) for s in _SUMS}
    order = np.lexsort((convs, *ids.T[::-1]))
    ids, words, size, convs = ids[order], words[order], size[order], convs[order]
    sums = {s: table[order] for s, table in sums.items()}

    new = np.ones((rows, width + 1), dtype=bool)
    new[1:, 0] = False
    new[1:, 1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    new &= np.arange(width + 1) <= size[:, None]
    keys = np.zeros((rows, width + 1), dtype=np.uint64)
    for d in range(width):
        keys[:, d + 1] = mix(keys[:, d] + mix(ids[:, d].view(np.uint64)) + np.uint64(d + 1))

    edges = [{s: np.full(size[r] + 1, NOBODY if s == "least" else 0) for s in _SUMS} for r in sorted({0, rows - 1})]
    found, members, below = [], {"key": [], "members": []}, None
    from_below = {s: np.zeros(rows, dtype=np.int64) for s in _SUMS[2:]}
    for d in range(width, -1, -1):
        starts = np.flatnonzero(new[:, d])
        node = {s: np.add.reduceat(sums[s][:, d] + from_below.get(s, 0), starts) for s in _SUMS if s != "least"}
        node["least"] = np.minimum.reduceat(sums["least"][:, d], starts)
        closed = np.ones(len(starts), dtype=bool)
        going_on = {}  # a node on both paths belongs to the first one
        if not whole and size[0] >= d:
            going_on[0] = edges[0]
        if not whole and size[-1] >= d:
            going_on.setdefault(len(starts) - 1, edges[-1])
        for at, edge in going_on.items():
            closed[at] = False
            for s in _SUMS:
                edge[s][d] = node[s][at]
        if below is not None:  # tell the nodes one step deeper whose children they are
            parent = np.searchsorted(starts, below["start"], side="right") - 1
            below["parent_conv_id"] = np.where(closed[parent], node["least"][parent], NOBODY)
            below["parent_key"] = keys[below["start"], d].view(np.int64)
        ended = np.add.reduceat((size == d).astype(np.int64), starts) if own else np.zeros(len(starts), dtype=np.int64)
        node["leaves"] += closed & (node["kids"] == 0)
        node["saved"] += np.where(closed, (node["n"] - 1) * (words[starts, d - 1] if d else 0), 0)
        digests = np.full(len(starts), NO_ENDS if own else None, dtype=object)
        for i in np.flatnonzero(ended):  # the shortest conversations of a node stand first, by their ids
            last = convs[starts[i] : starts[i] + ended[i]]
            if closed[i]:
                digests[i] = hashlib.sha256(",".join(map(str, last.tolist())).encode()).hexdigest()
            else:
                members["key"].append(keys[starts[i], d].view(np.int64))
                members["members"].append(last)
        below = {"start": starts[closed], "depth": np.full(closed.sum(), d), "key": keys[starts, d].view(np.int64)[closed]}
        names = {"conv_id": "least", "n_convs": "n", "n_children": "kids", "n_leaves": "leaves", "saved_tokens": "saved"}
        below |= {name: node[s][closed] for name, s in names.items()} | {"ends_sha256": digests[closed]}
        found.append(below)
        for s in from_below:
            from_below[s] = np.zeros(rows, dtype=np.int64)
            from_below[s][below["start"]] = 1 if s == "kids" else node[s][closed]
    for batch in found:
        if len(batch.pop("start")):
            missing = batch.get("parent_conv_id", np.full(len(batch["depth"]), NOBODY)) == NOBODY
            batch["parent_conv_id"] = pa.array(batch.get("parent_conv_id", missing), pa.int64(), mask=missing)
            batch["parent_key"] = pa.array(batch.get("parent_key", missing), pa.int64(), mask=~missing | (batch["depth"] == 0))
            yield _rows(batch)
    if members["key"]:
        yield _rows(members)
    if not whole:
        ends = [{"ids": ids[r, : size[r]], "words": words[r, : size[r]], **edge} for r, edge in zip((0, rows - 1), edges)]
        yield _rows({name: [e[name] for e in ends] for name in ends[0]})


def _folder(whole: bool):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if whole and (rows := list(batches)):
            batches = pa.Table.from_batches(rows).combine_chunks().to_batches()
        for batch in batches:
            width = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) + 1
            first = 0
            while first < len(width):
                cells = np.maximum.accumulate(width[first:]) * np.arange(1, len(width) - first + 1)
                n = len(width) if whole else max(4, int(np.searchsorted(cells, CELLS, side="right")))
                yield from _fold(batch.slice(first, n), whole)
                first += n

    return fold


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the members of each key, which arrive key by key in ascending order, without holding them all."""
    key, state = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([key], pa.int64()), pa.array([state.hexdigest()])], ["key", "digest"])

    for batch in batches:
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("members")):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if own == key:
                state.update(b"," + text)
                continue
            if state is not None:
                yield done()
            key, state = own, hashlib.sha256(text)
    if state is not None:
        yield done()


def opening_tree(turns: DataFrame) -> DataFrame:
    """One row per node, from turns as `identified_turns` gives them.

    A conversation with a single row without turn_id has no turns, and counts at the root.
    Returned are conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (words of the subtree that need no second reading if openings
    are shared) and ends_sha256, the hash of the ids of the conversations that end there.
    """
    turn = F.when(F.col("turn_id").isNotNull(), F.struct("turn", "turn_id", "words"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = ordered.select("conv_id", F.col("turns.turn_id").alias("ids"), F.col("turns.words").alias("words"))
    paths = paths.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    levels, whole = [], False
    while not whole:
        levels.append(materialize(paths.mapInArrow(_folder(whole), _FOLDED_SQL), "openings"))
        paths = levels[-1].where("ids is not null").select("ids", "words", *_SUMS)
        count, width = paths.agg(F.count("*"), F.coalesce(F.max(F.size("ids")), F.lit(0)) + 1).first()
        if count * width <= CELLS or count <= 4:
            whole = True
            levels.append(materialize(paths.coalesce(1).mapInArrow(_folder(whole), _FOLDED_SQL), "openings"))
        else:
            parts = min(count * width // CELLS, count // 16) + 1  # several paths each, or they would not get fewer
            paths = paths.repartitionByRange(parts, "ids").sortWithinPartitions("ids")

    nodes = [level.where("depth is not null").select(*sorted(_NODE), "ends_sha256") for level in levels]
    shared = nodes[1]
    for level in nodes[2:]:
        shared = shared.unionByName(level)
    ends = levels[0].where("members is not null").select("key", "members").repartition("key")
    ends = ends.sortWithinPartitions("key", F.col("members")[0]).mapInArrow(_digest_members, "key long, digest string")
    shared = materialize(
        shared.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest"), "shared-openings"
    )
    every = nodes[0].unionByName(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    found = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent")).drop("_parent")
    return every.where("parent_key is null").unionByName(found).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def conversation_openings(spark: SparkSession, root: str) -> DataFrame:
    """The tree of the conversations table of a folder."""
    return opening_tree(identified_turns(read_table(spark, root, "conversations")))
