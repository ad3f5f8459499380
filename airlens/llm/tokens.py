"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

The tokenizers used here never join a letter with the sign or the white space
that follows it. So texts are cut there, all at once on their bytes. Of the
distinct pieces, those seen before come from a table; only new ones are encoded.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airlens.llm.hashing import hash_texts, text_bytes

# Pieces that a worker remembers; the table starts anew beyond that.
REMEMBERED = 1_000_000

# Bytes of the longest piece that is remembered; longer ones seldom come again.
LONGEST = 64

_LETTER, _SIGN, _SPACE = (np.zeros(256, dtype=bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[:128] = ~_LETTER[:128]
_SPACE[[*range(9, 14), 32]] = True
# Next to last bytes of white space beyond ASCII, and of some other characters.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[0x80, 0x81, 0x9A, 0xC2]] = True


def _cuts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where pieces begin, and the end: at each text, at a sign after a plain letter, and at white space after a word."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    space = _SPACE[data]
    cut[1:-1] = (_LETTER[data[:-1]] & _SIGN[data[1:]]) | (space[1:] & ~space[:-1])
    unsure = np.flatnonzero(cut[2:-1] & (data[1:-1] >= 128)) + 2
    cut[unsure[_MAYBE_SPACE[data[unsure - 2]]]] = False
    cut[borders] = True
    return np.flatnonzero(cut)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, from `folder` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts with one tokenizer; ids come as little-endian 32-bit integers in bytes.

    Pieces are remembered by their hash, in order, with the place of their ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; null is empty."""
        data, borders = text_bytes(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        if not len(data):
            return [b""] * len(texts)
        cuts = _cuts(data, borders)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        ids, begins, sizes = self._look_up(pieces.dictionary)
        order = pieces.indices.to_numpy()
        size = sizes[order]
        ends = np.cumsum(size)
        whole = ids[np.repeat(begins[order] - ends + size, size) + np.arange(ends[-1])].tobytes()
        stops = (4 * np.r_[0, ends][np.searchsorted(cuts, borders)]).tolist()
        return [whole[a:b] for a, b in zip(stops, stops[1:])]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it those of each distinct piece begin and how many they are."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        hashes, short = hash_texts(words), pc.binary_length(words).to_numpy() <= LONGEST
        at = np.searchsorted(self.hashes, hashes)
        known = short & (np.r_[self.hashes, np.uint64(0)][at] == hashes) & (at < len(self.hashes))
        begins, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        begins[known], sizes[known] = self.begins[at[known]], self.sizes[at[known]]
        new = np.flatnonzero(~known)
        new = new[np.lexsort((hashes[new], ~short[new]))]  # what is remembered comes first
        texts = words.take(pa.array(new)).to_numpy(zero_copy_only=False).tolist()
        found = [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes[new] = np.fromiter(map(len, found), np.int64, len(found))
        begins[new] = len(self.ids) + np.cumsum(sizes[new]) - sizes[new]
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        kept = new[: np.count_nonzero(short[new])]
        self.ids = ids[: len(self.ids) + sizes[kept].sum()]
        self.hashes, self.begins, self.sizes = (
            np.insert(old, at[kept], more[kept]) for old, more in ((self.hashes, hashes), (self.begins, begins), (self.sizes, sizes))
        )
        return ids, begins, sizes


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder of this worker for a tokenizer, made once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
