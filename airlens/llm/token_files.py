"""Store token ids as compressed blocks, and read them back.

Ids are cut into blocks of `BLOCK` that know nothing of each other. In a block,
three predictions are made for each id: what followed the last two ids before
(order 2), what followed the last one (order 1), and what has been most common
(order 0). How sure orders 2 and 1 have been in their contexts selects two
adaptive distributions over "which prediction is right, if any"; their mixture
drives a range coder. An id that nothing predicts follows in 16 bits. Many
blocks are coded side by side as numpy arrays.

A segment holds whole documents. Its bytes are: the mark "TID1", the number of
ids, the size of each block in 16-bit words, the crc32 of each block's ids, then
the blocks. Reading raises DamagedBlock where a checksum differs. Segments are
written through Spark as Parquet rows beside their doc_ids, in ascending order.

Null and empty texts hold their end id only. Rows without a doc_id come first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.config import new_output_dir
from airlens.llm import tables
from airlens.llm.tokens import encoder, read_tokenizer

BLOCK = 4096
SEGMENT_BYTES = 8_000_000  # text per segment
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"

_MARK = b"TID1"
_SLOTS = 1024
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_STEP = np.uint64(16)


class DamagedBlock(ValueError):
    """A block's ids differ from its checksum."""


class _Predictions:
    """What each of many blocks expects next, and how sure it is."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        self.follower = np.zeros((2, blocks * _SLOTS), dtype=np.uint16)
        self.trust = np.zeros((2, blocks * _SLOTS), dtype=np.uint8)
        self.common, self.lead = np.zeros(blocks, dtype=np.uint16), np.zeros(blocks, dtype=np.int32)
        self.last, self.older = np.zeros(blocks, dtype=np.uint32), np.zeros(blocks, dtype=np.uint32)
        # Chance, of 4096, that order 2, 2 or 1, any order is right, for each degree of trust.
        self.chances = np.tile(np.array([1024, 2048, 3072], dtype=np.int32), (2, blocks * 4, 1))

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """Three guesses per block, and the borders of their shares of 4096."""
        two = (self.last * np.uint32(2654435761) ^ self.older * np.uint32(2246822519)) >> np.uint32(22)
        one = self.last * np.uint32(2654435761) >> np.uint32(22)
        self.at = (self.row * _SLOTS + two, self.row * _SLOTS + one)
        self.level = [self.row * 4 + self.trust[k][self.at[k]] for k in (0, 1)]
        mixed = self.chances[0][self.level[0]] + self.chances[1][self.level[1]] >> 1
        borders = np.zeros((len(self.row), 5), dtype=np.uint64)
        borders[:, 1:4] = mixed - (mixed >> 6) + np.array([16, 32, 48])  # no share is ever empty
        borders[:, 4] = 4096
        return np.stack([self.follower[0][self.at[0]], self.follower[1][self.at[1]], self.common]), borders

    def learn(self, ids: np.ndarray, which: np.ndarray) -> None:
        right = (which[:, None] <= np.arange(3)) * 4096
        for k in (0, 1):
            seen = self.chances[k][self.level[k]]
            self.chances[k][self.level[k]] = seen + (right - seen >> 5)
            held, trust = self.follower[k][self.at[k]], self.trust[k][self.at[k]]
            hit = held == ids
            self.follower[k][self.at[k]] = np.where(hit | (trust > 0), held, ids)
            self.trust[k][self.at[k]] = np.where(hit, np.minimum(trust + 1, 3), trust >> 1)
        same = self.common == ids
        self.common = np.where(same | (self.lead > 0), self.common, ids).astype(np.uint16)
        self.lead = np.maximum(self.lead + np.where(same, 1, -1), 0)
        self.older, self.last = self.last, ids.astype(np.uint32)


class _Ranges:
    """The range coder's interval for each block; settled 16-bit words leave at the top."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, dtype=np.uint64)
        self.width = np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
        self.used = np.zeros(blocks, dtype=np.int64)

    def narrow(self, rows, begin: np.ndarray, end: np.ndarray, bits: int) -> None:
        unit = self.width[rows] >> np.uint64(bits)
        self.low[rows] += unit * begin
        self.width[rows] = unit * (end - begin)

    def settled(self) -> Iterator[np.ndarray]:
        """Blocks whose top word is final; the caller moves a word for each."""
        while True:
            same = (self.low ^ (self.low + self.width)) < _TOP
            rows = np.flatnonzero(same | (self.width < _BOTTOM))
            if not len(rows):
                return
            tight = rows[~same[rows]]
            self.width[tight] = (np.uint64(0) - self.low[tight]) & (_BOTTOM - np.uint64(1))
            yield rows
            self.low[rows] <<= _STEP
            self.width[rows] <<= _STEP
            self.used[rows] += 1


def _by_block(ids: np.ndarray) -> np.ndarray:
    """Ids as rows of blocks, the last one filled up with zeros."""
    blocks = -(-len(ids) // BLOCK)
    return np.concatenate([ids, np.zeros(blocks * BLOCK - len(ids), ids.dtype)]).reshape(blocks, BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """Code ids below 65,536 into a segment's bytes."""
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError("ids must be below 65536")
    held = _by_block(ids.astype(np.uint16))
    blocks = len(held)
    model, coder = _Predictions(blocks), _Ranges(blocks)
    out = np.zeros((blocks, 3 * BLOCK + 8), dtype="<u2")

    def move():
        for rows in coder.settled():
            out[rows, coder.used[rows]] = (coder.low[rows] >> np.uint64(48)).astype(np.uint16)

    for now in held.T:
        guesses, borders = model.guess()
        which = np.where(now == guesses[0], 0, np.where(now == guesses[1], 1, np.where(now == guesses[2], 2, 3)))
        coder.narrow(slice(None), borders[model.row, which], borders[model.row, which + 1], 12)
        move()
        new = np.flatnonzero(which == 3)
        coder.narrow(new, now[new].astype(np.uint64), now[new].astype(np.uint64) + np.uint64(1), 16)
        move()
        model.learn(now, which)
    for _ in range(4 if blocks else 0):
        out[model.row, coder.used] = (coder.low >> np.uint64(48)).astype(np.uint16)
        coder.low <<= _STEP
        coder.used += 1
    sums = np.array([zlib.crc32(block.astype("<u4").tobytes()) for block in held], dtype="<u4")
    body = b"".join(row[:used].tobytes() for row, used in zip(out, coder.used))
    return _MARK + struct.pack("<Q", len(ids)) + coder.used.astype("<u4").tobytes() + sums.tobytes() + body


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids of a segment, as little-endian 32-bit integers."""
    if data[:4] != _MARK:
        raise DamagedBlock("not a token segment")
    count = struct.unpack_from("<Q", data, 4)[0]
    blocks = -(-count // BLOCK)
    sizes = np.frombuffer(data, "<u4", blocks, 12).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, 12 + 4 * blocks)
    words = np.concatenate([np.frombuffer(data, "<u2", -1, 12 + 8 * blocks), np.zeros(8, "<u2")]).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    model, coder = _Predictions(blocks), _Ranges(blocks)
    value = np.zeros(blocks, dtype=np.uint64)
    for _ in range(4):
        value = value << _STEP | words[np.minimum(at, len(words) - 1)]
        at += 1
    ids = np.zeros((BLOCK, blocks), dtype=np.uint16)

    def move():
        for rows in coder.settled():
            value[rows] = value[rows] << _STEP | words[np.minimum(at[rows], len(words) - 1)]
            at[rows] += 1

    for turn in range(BLOCK if blocks else 0):
        guesses, borders = model.guess()
        ahead, unit = value - coder.low, coder.width >> np.uint64(12)
        which = (ahead[:, None] >= unit[:, None] * borders[:, 1:4]).sum(axis=1)
        coder.narrow(slice(None), borders[model.row, which], borders[model.row, which + 1], 12)
        move()
        now = guesses[np.minimum(which, 2), model.row]
        new = np.flatnonzero(which == 3)
        found = np.minimum((value[new] - coder.low[new]) // (coder.width[new] >> _STEP), np.uint64(65535))
        now[new] = found
        coder.narrow(new, found, found + np.uint64(1), 16)
        move()
        model.learn(now, which)
        ids[turn] = now
    held = np.ascontiguousarray(ids.T).astype("<u4")
    for k, block in enumerate(held):
        if zlib.crc32(block.tobytes()) != sums[k]:
            raise DamagedBlock(f"block {k} of {blocks} is damaged")
    return held.ravel()[:count]


_SEGMENT = "shard int, segment int, doc_id array<long>, n_tokens array<long>, tokens long, data binary"


def _segments(definition: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, size, turn = [], [], 0, 0
        for batch in batches:
            for part in tables.text_slices(batch):
                names += part.column("doc_id").to_pylist()
                parts += [ids + end for ids in encoder(definition).encode(part.column("text"))]
                size += part.nbytes
                if size >= SEGMENT_BYTES:
                    yield close(names, parts, turn)
                    names, parts, size, turn = [], [], 0, turn + 1
        if names:
            yield close(names, parts, turn)

    def close(names: list, parts: list[bytes], turn: int) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        return pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "segment": pa.array([turn], pa.int32()),
                "doc_id": pa.array([names], pa.list_(pa.int64())),
                "n_tokens": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                "tokens": pa.array([len(ids)], pa.int64()),
                "data": pa.array([pack_ids(ids)], pa.binary()),
            }
        )

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize documents and store their ids below `path` in ascending doc_id order.

    `tokenizer` is the text of a tokenizer file.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segments(tokenizer or read_tokenizer(TOKENIZER), end_id), _SEGMENT).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = unpack_ids(batch.column("data")[i].as_py())
            counts = batch.column("n_tokens")[i].values.to_numpy()
            ends = np.cumsum(counts)
            view = memoryview(ids.tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id")[i].values,
                    "start": pa.array(batch.column("before")[i].as_py() + ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends, counts)], pa.int64()),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where its ids begin, how many they are, and their crc32."""
    held = spark.read.parquet(path)
    shards = held.groupBy("shard").agg(F.sum("tokens").alias("n"))
    earlier = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))  # a row per file
    inside = F.sum("tokens").over(Window.partitionBy("shard").orderBy("segment")) - F.col("tokens")
    places = held.select("shard", "segment", inside.alias("inside")).join(F.broadcast(earlier), "shard")
    placed = held.join(places, ["shard", "segment"]).withColumn("before", F.col("inside") + F.col("earlier"))
    return placed.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents, and describe what the files hold."""
    path = new_output_dir(spark, "token-files")
    write_tokens(tables.documents(spark, root), path)
    return read_tokens(spark, path)
