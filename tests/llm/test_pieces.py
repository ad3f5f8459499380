"""Ids equal those of the library for whole texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from airlens.llm import pieces


def test_equals_the_library_on_whole_texts(spark, docs_of):
    rng = random.Random(5)
    parts = [" ", "  ", "   ", "\t", "\n", "\r\n", "▁", " ", "　", "a", "the", "The", "été", "ß", "數據", "🙂", "\x00", "<s>", "</s>",
             "<unk>", "<0x0A>", "0x", "1234", "...", "''", "word", "ing", "é", "​", "http://x.y/z?q=1"]
    texts = [None, "", " ", "  ", "▁", "\n", "a", " a", "a ", "x" * 5000, "the " * 5000, " ".join(map(str, range(70000)))]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)] + ["same text here"] * 3
    model = pieces.read_model()
    library = pieces.processor(model)
    want = [library.encode(t or "", add_eos=True) for t in texts]
    rows = sorted(pieces.encode_pieces(docs_of(texts).selectExpr("*", "'x' as ids", "1 as block"), model).collect())
    assert [list(r.ids) for r in rows] == want
    assert pieces.encode_pieces(docs_of([(1, "a")]).limit(0), model).count() == 0


def test_digests_of_a_folder(spark, docs_of, tmp_path):
    texts = ["Hello  world", None, " é\n▁z"]
    docs_of([*enumerate(texts), (None, "no id")]).write.parquet(str(tmp_path / "documents.parquet"))
    library = pieces.processor(pieces.read_model())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(None, sha(library.decode(library.encode("no id"))))} | {(i, sha(library.decode(library.encode(t or "")))) for i, t in enumerate(texts)}
    rows = pieces.piece_digests(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.decoded_sha256) for r in rows} == want
    ids = library.encode(texts[0], add_eos=True)
    assert [(r.n_tokens, r.ids_sha256) for r in rows if r.doc_id == 0] == [(len(ids), sha(" ".join(map(str, ids))))]


def test_refuses_pieces_that_cross_white_space(monkeypatch):
    class Crossing:
        def __len__(self):
            return 2

        def id_to_piece(self, i):
            return ["▁a", "a▁b"][i]

    monkeypatch.setattr(pieces, "processor", lambda model: Crossing())
    with pytest.raises(ValueError, match="cross white space"):
        pieces.check_markers(b"")
