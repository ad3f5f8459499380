"""Packed sequences hold every token once, overlap nowhere and are about as few as can be."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm.packing import TOKENIZER, pack, pack_documents, plan_sequences
from airlens.llm.tokens import WordEncoder, read_tokenizer


def gapless(rows, capacity):
    """Check (length, sequence, offset) rows; return the number of sequences."""
    sequences = defaultdict(list)
    for length, sequence, offset in rows:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_plan_places_every_piece_once(counts):
    places = [tuple(p) for p in plan_sequences(counts, 64, 6).tolist()]
    rows = []
    for (length, rank, sequence, offset), after in zip(places, places[1:] + [(0, 0, 0, 0)]):
        stop = after[1] if after[0] == length else counts[length]
        rows += [(length, sequence + k, offset) for k in range(stop - rank)]
    assert len(rows) == sum(counts.values())
    gapless(rows, 64)


def test_pairs_that_must_meet(spark):
    """Lengths that only fill sequences in exact pairs: rounding may cost a few in a hundred."""
    rng = random.Random(1)
    lengths = [x for _ in range(2000) for n in [rng.randint(1, 4095)] for x in (n, 4096 - n)] + [4096] * 50
    rows = [(i, 0, n) for i, n in enumerate(lengths)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long")).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    assert gapless([(r.length, r.sequence_id, r.offset) for r in packed], 4096) <= 2050 * 1.05


TEXTS = ["It's a  test, isn't it? ", None, "", " ", "Ärger!!\n\nÉté… 12,5 <|endoftext|>", "a\xa0b c\x1cd cœur é́ x　 ", "don't'VE 's…", "one two " * 60]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = True
    texts = [t or "" for t in TEXTS]
    for _ in range(300):
        rng = random.Random(_)
        texts.append("".join(rng.choice("aB é'st.1 \n\t—\xa0œ!Σ") for _ in range(40)))
    want = [array("I", plain.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert WordEncoder(read_tokenizer(name)).encode(texts) == want


def test_pieces_are_encoded_once(monkeypatch):
    """Columns of later tasks only ask for pieces that are new, or too long to be remembered."""
    monkeypatch.setattr("airlens.llm.tokens.REMEMBERED", 5)
    words = WordEncoder(read_tokenizer(TOKENIZER))
    plain, asked = words.tokenizer, []

    class Asked:
        def encode_batch_fast(self, texts, **options):
            asked.append(sorted(texts))
            return plain.encode_batch_fast(texts, **options)

    words.tokenizer = Asked()
    long = "é" * 40
    for text in ("one two, one", f"two one {long}", f" two, {long}", "a b c d", "one"):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert words.encode(pa.array([None, text, ""])) == [b"", array("I", ids).tobytes(), b""]
    assert asked == [[" one", " two", ",", "one"], [" " + long, "two"], [" " + long], [" b", " c", " d", "a"], ["one"]]


def test_documents_are_cut_only_when_too_long(spark, docs_of):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id")]
    plain = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    plain.encode_special_tokens = True
    want = []
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 50)):
            want.append((doc_id, k, at, len(ids[at : at + 50]), zlib.crc32(array("I", ids[at : at + 50]).tobytes())))
    packed = pack_documents(docs_of(rows), capacity=50).collect()
    assert sorted((r[:5] for r in packed), key=str) == sorted(want, key=str)
    gapless([(r.length, r.sequence_id, r.offset) for r in packed], 50)
    assert pack_documents(docs_of([])).count() == 0
