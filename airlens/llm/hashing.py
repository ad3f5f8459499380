"""Hash the words of many texts at once, on the raw bytes of an Arrow column.

A running sum of byte values times powers of an odd number gives the hash of
every word as a difference of two sums, so no text is split into Python
strings. The same trick over word hashes gives the hash of every run of k words.
All hashes have 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xD1342543DE82EF95
_GROWN: dict[int, tuple[np.ndarray, np.ndarray]] = {}

SPACES = b" \t\n\r\x0b\x0c"
SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_FACTOR))


def _powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd factor and of its inverse, modulo 2**64."""
    if factor not in _GROWN or len(_GROWN[factor][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for f in (factor, pow(factor, -1, 1 << 64)):
            steps = np.full(size, f, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if size > 1 << 23:  # one huge text must not hold this memory for good
            return both[0][:n], both[1][:n]
        _GROWN[factor] = (both[0], both[1])
    return _GROWN[factor][0][:n], _GROWN[factor][1][:n]


def _run_hashes(values: np.ndarray, factor: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs values[begin:end]; equal runs get equal hashes wherever they stand."""
    powers, inverses = _powers(factor, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverses[begins] + (ends - begins).astype(np.uint64))


@dataclass
class Words:
    """The words of a column of texts: hashes, byte places, and the first word of each text."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # one more than there are texts

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words inside one text, and the word each begins at."""
        last = np.repeat(self.firsts[1:], self.counts()) - size
        begins = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return _run_hashes(self.hashes, _WORD_FACTOR, begins, begins + size), begins

    def runs(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the given runs of words."""
        return _run_hashes(self.hashes, _WORD_FACTOR, begins, ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """One hash for each whole text."""
    data, borders = text_bytes(texts)
    return _run_hashes(_BYTE_VALUES[data], _BYTE_FACTOR, borders[:-1], borders[1:])


def hash_words(texts: pa.Array, fold_case: bool = False, separators: bytes = SPACES) -> Words:
    """Words are the bytes between ASCII separators; `fold_case` lower-cases A to Z first."""
    data, borders = text_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[borders] = True
    begins = np.flatnonzero(word[1:] & (~word[:-1] | breaks))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | breaks))
    hashes = _run_hashes(_BYTE_VALUES[table][data], _BYTE_FACTOR, begins, ends)
    return Words(hashes, begins, ends, np.searchsorted(begins, borders))
