"""Pack documents into token sequences of a fixed length with linear grouping.

Only documents longer than a sequence are cut. The plan needs nothing but the
number of pieces of each length, at most `capacity` numbers however many
documents there are:

1. Long pieces are sorted and split into groups of equal size, and each length
   is rounded up to the longest of its group.
2. For these few sizes, a linear program over configurations (which sizes share
   a sequence) is solved by generating columns.
3. Actual lengths take the places of the rounded ones.
4. What is left, and all short pieces, go where they leave the least room.

Spark then numbers the pieces of each length and looks up their places.

A null or empty text is a document of one token, its end.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.config import materialize
from airlens.llm import tables
from airlens.llm.tokens import encoder, read_tokenizer

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
GROUPS = 24
LONG_SHARE = 8  # pieces of more than capacity / 8 tokens are long
SALTS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut_ids(definition: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, piece, length, crc = [], [], [], []
        for i, ids in enumerate(encoder(definition).encode(batch.column("text"))):
            ids += end
            for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                owner.append(i)
                piece.append(k)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        piece = np.array(piece, dtype=np.int32)
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())),
                "piece": pa.array(piece),
                "start": pa.array(piece.astype(np.int64) * capacity),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
        )

    return cut


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns (pieces of each size per sequence) and how often to use each, fractional.

    Solves the cutting-stock program: fewest sequences that hold `demand` pieces
    of each size. Each step prices the sizes by the present solution and looks
    for a sequence worth more than one.
    """
    basis = np.diag(capacity // sizes).astype(float)
    deepest = int(capacity // sizes.min())
    for _ in range(50 * len(sizes)):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, choice = np.zeros(capacity + 1), []
        for _ in range(deepest):
            options = np.stack([np.r_[np.full(s, -1.0), best[: capacity + 1 - s] + p] for s, p in zip(sizes, price)])
            pick = options.argmax(axis=0)
            value = options.max(axis=0)
            pick[value <= best + 1e-12] = -1
            choice.append(pick)
            best = np.maximum(best, value)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        for pick in reversed(choice):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        amount, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    return basis.T.astype(int), np.maximum(np.linalg.solve(basis, demand), 0)


class _Plan:
    """Sequences in runs of equal room, and the places given to runs of equal pieces."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.next, self.capacity, self.used = dict(counts), defaultdict(int), capacity, 0
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset

    def open(self, count: int) -> tuple[int, int]:
        self.used += count
        return self.used - count, count

    def put(self, length: int, sequence: int, count: int, room: int) -> None:
        """One piece of this length into each of `count` sequences in a row with this room."""
        self.places.append((length, self.next[length], sequence, self.capacity - room))
        self.next[length] += count
        self.left[length] -= count

    def free(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((sequence, count))

    def fill(self, configuration: list[list[int]], times: int) -> None:
        """Fill `times` new sequences; each slot takes actual lengths from its group, longest first."""
        runs = [(*self.open(times), self.capacity)]
        for group in configuration:
            after = []
            for sequence, count, room in runs:
                while count:
                    while group and not self.left[group[0]]:
                        group.pop(0)
                    if not group:
                        after.append((sequence, count, room))
                        break
                    now = min(count, self.left[group[0]])
                    self.put(group[0], sequence, now, room)
                    after.append((sequence, now, room - group[0]))
                    sequence, count = sequence + now, count - now
            runs = after
        for sequence, count, room in runs:
            self.free(room, sequence, count)

    def best_fit(self, length: int) -> None:
        """Place all pieces of this length where they leave the least room."""
        while self.left[length]:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                self.free(self.capacity, *self.open(-(-self.left[length] // (self.capacity // length))))
                continue
            room = self.rooms[at]
            sequence, count = self.runs[room].pop()
            now = min(count, self.left[length])
            self.put(length, sequence, now, room)
            self.free(room, sequence + now, count - now)
            if not self.runs[room]:
                del self.runs[room]
                self.rooms.remove(room)
            self.free(room - length, sequence, now)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Places for `counts[length]` pieces of each length, as rows sorted by length and rank.

    A row (length, rank, sequence, offset) places the piece of that rank, and the
    following ones up to the next row each one sequence further.
    """
    plan = _Plan(counts, capacity)
    large = sorted((n for n in counts if n > capacity // LONG_SHARE), reverse=True)
    total = sum(counts[n] for n in large)
    members: list[list[int]] = []
    seen = 0
    for length in large:  # one length never spans two groups, so groups are equal up to that
        if not members or seen * groups >= total * len(members):
            members.append([])
        members[-1].append(length)
        seen += counts[length]
    if members:
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(counts[n] for n in m) for m in members], dtype=float)
        for column, amount in zip(*configurations(sizes, demand, capacity)):
            if int(amount + 1e-6) and column.any():
                plan.fill([members[g] for g in np.repeat(np.arange(len(sizes)), column)], int(amount + 1e-6))
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return np.array(sorted(plan.places), dtype=np.int64).reshape(-1, 4)


def _look_up(places: np.ndarray):
    keys = places[:, 0] << 44 | places[:, 1]

    def look_up(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            rest = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(sequence), pa.array(places[at, 3])], [*rest.schema.names, "sequence_id", "offset"]
            )

    return look_up


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a length of 1 to `capacity` tokens."""
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("n")
    # At most capacity * SALTS rows, whatever the input.
    starts = F.broadcast(materialize(counts.withColumn("before", before), "length-counts"))
    totals = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1 + F.col("before")
    ranked = salted.join(starts, ["length", "_salt"]).select(*pieces.columns, rank.cast("long").alias("rank"))
    places = plan_sequences(totals, capacity)
    return ranked.mapInArrow(_look_up(places), tables.widened(pieces, "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and place them: one row per piece with its sequence and offset.

    `tokenizer` is the text of a tokenizer file.
    """
    definition = tokenizer or read_tokenizer(TOKENIZER)
    cut = _cut_ids(definition, capacity, end_id)
    pieces = tables.map_slices(docs.select("doc_id", "text"), cut, PIECES)
    return pack(materialize(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(tables.documents(spark, root))
