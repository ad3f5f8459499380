"""Exact SentencePiece ids of whole texts, segmenting each distinct marked word once.

SentencePiece writes white space as a marker before the word that follows. If no
piece of a model goes on past a word into the next marker, every marked word is
segmented on its own, wherever it stands. So each task cuts its texts into marked
words, keeps a table of the distinct ones with the ids that the library gives
them, and reads the ids of each text off the table by the places of its words.
Nothing is shuffled. The table starts anew when it has grown to a fixed size.

A null text is an empty one and has the end id only. Repeated rows are encoded
like others. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from airlens.llm import tables

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Words in a task's table beyond which it starts anew.
REMEMBERED = 300_000
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(name: str = MODEL_FILE, folder: str | None = None) -> bytes:
    """The content of a model file, from `folder` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    """The library's processor of this worker for a model, made once."""
    return SentencePieceProcessor(model_proto=model)


def check_markers(model: bytes) -> None:
    """Raise ValueError if a piece of the model crosses from a word into the next marker."""
    pieces = processor(model)
    crossing = [p for p in map(pieces.id_to_piece, range(len(pieces))) if re.search(f"[^{MARK}]{MARK}", p)]
    if crossing:
        raise ValueError(f"words cannot be segmented one by one: pieces {crossing[:3]} cross white space")


def marked_words(text: str) -> list[str]:
    """The words of a text with the white space before them; joined, they are the text behind one marker."""
    return _MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []


class WordTable:
    """Distinct marked words and their ids, which stand one after the other in one array."""

    def __init__(self, model: bytes):
        self.library = processor(model)
        self.clear()

    def clear(self) -> None:
        end = self.library.eos_id()
        self.places = {"": 0}  # no marked word is empty: the first entry is the end of a text
        self.sizes, self.ids = np.ones(1, dtype=np.int64), np.array([end], dtype=np.int32)

    def add(self, words: list[str]) -> None:
        """Segment words that the table does not hold yet."""
        # The library puts the first marker back, unless nothing follows it.
        ids = self.library.encode([word[1:].replace(MARK, " ") for word in words], num_threads=1)
        if MARK in words:
            ids[words.index(MARK)] = self.library.encode("a ")[len(self.library.encode("a")) :]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.sizes = np.r_[self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(ids), np.int32)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of whole texts, each with the end id behind."""
        own = [[*marked_words(text), ""] for text in texts]
        self.add(list(set().union(*own).difference(self.places)))
        words = np.fromiter(map(len, own), np.int64, len(own))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(own)), np.int64, words.sum())
        size, first = self.sizes[places], (np.cumsum(self.sizes) - self.sizes)[places]
        ends = np.r_[0, np.cumsum(size)]
        found = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(ends[np.r_[0, np.cumsum(words)]].astype(np.int32), found)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of each document: those of the library for its whole text, then the end id."""
    check_markers(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for part in (part for batch in batches for part in tables.text_slices(batch)):
            ids = table.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.record_batch([part.column("doc_id"), ids], ["doc_id", "ids"])
            if len(table.places) > REMEMBERED:
                table.clear()

    return docs.select("doc_id", "text").mapInArrow(run, tables.widened(docs.select("doc_id"), "ids array<int>"))


def _digester(model: bytes):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [str(i) for i in range(len(processor(model)))]
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in (ids.values.to_pylist() for ids in batch.column("ids")):
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(processor(model).decode(ids).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Ids and decoded text of each document, as digests."""
    model = read_model()
    encoded = encode_pieces(tables.documents(spark, root), model)
    return encoded.mapInArrow(_digester(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
