"""Word and window hashes agree with comparing the words themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm.hashing import hash_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAb é\t\n\x0b\x1c ", max_size=30)), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_equal_words_and_windows_have_equal_hashes(texts, size, fold):
    own = [((t or "").replace("A", "a") if fold else t or "").encode().split() for t in texts]
    found = hash_words(pa.array(["x y", *texts], pa.string()).slice(1), fold)
    assert found.counts().tolist() == [len(w) for w in own]
    pairs = {(w, int(h)) for w, h in zip((w for ws in own for w in ws), found.hashes)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
    hashes, begins = found.windows(size)
    windows = [tuple(ws[i : i + size]) for ws in own for i in range(len(ws) - size + 1)]
    assert len(windows) == len(hashes)
    assert len({*zip(windows, hashes.tolist())}) == len({*windows}) == len({*hashes.tolist()})
    assert np.all(np.diff(begins) > 0)
