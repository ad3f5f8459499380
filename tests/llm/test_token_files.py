"""Ids come back from the files as they went in, and damage is noticed."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from airlens.llm import token_files as t
from airlens.llm.tokens import read_tokenizer


def test_round_trip():
    rng = np.random.default_rng(0)
    mixed = np.concatenate([rng.integers(0, 65536, 5000), np.tile(rng.integers(0, 50, 37), 300), np.zeros(5000, int), rng.zipf(1.3, 9000) % 50257])
    for ids in (mixed, mixed[:4096], mixed[:4097], mixed[:1], mixed[:0], np.full(9000, 65535)):
        assert t.unpack_ids(t.pack_ids(ids)).tolist() == ids.tolist()
    assert len(t.pack_ids(np.tile(mixed[:40], 1000))) < 0.1 * 2 * 40_000
    with pytest.raises(ValueError):
        t.pack_ids(np.array([65536]))


def test_damage_is_noticed():
    stored = bytearray(t.pack_ids(np.arange(9000) % 700))
    stored[200] ^= 4
    with pytest.raises(t.DamagedBlock):
        t.unpack_ids(bytes(stored))
    with pytest.raises(t.DamagedBlock):
        t.unpack_ids(b"else")


def test_documents_come_back_in_order(spark, docs_of, tmp_path, monkeypatch):
    texts = [(9, "One two"), (3, None), (5, "  é\n\nx "), (None, "#"), (4, ""), (12, "word " * 3000)]
    t.write_tokens(docs_of(texts), str(tmp_path / "tokens"))
    got = t.read_tokens(spark, str(tmp_path / "tokens")).collect()
    plain = Tokenizer.from_str(read_tokenizer(t.TOKENIZER))
    want, start = [], 0
    for doc_id, text in sorted(texts, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    t.write_tokens(docs_of([]), str(tmp_path / "none"))
    assert t.read_tokens(spark, str(tmp_path / "none")).count() == 0
