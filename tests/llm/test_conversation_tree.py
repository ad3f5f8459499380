"""The tree equals one built from every opening of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from airlens.llm import conversation_tree as ct


def grown(conversations):
    """Nodes as tuples, from a dictionary of conversation ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        leaves = sum(p not in children for p in below)
        out.append((own[0], len(path), parent, len(own), len(children[path]) if path in children else 0, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [100, ct.CELLS])
def test_equals_the_tree_of_all_openings(spark, monkeypatch, cells):
    monkeypatch.setattr(ct, "CELLS", cells)
    rng = random.Random(cells)
    words = ["a", "b c", "d  e f\n", "", None]  # turns made up for the test
    conversations = {c: [(rng.choice(["user", None]), rng.choice(words)) for _ in range(rng.randint(1, 6))] for c in range(0, 300, 3)}
    conversations |= {c: [("user", "a"), ("user", "b c")] for c in range(1, 200, 3)}
    conversations[-7] = [("user", str(i)) for i in range(20)]
    rows = [(c, None if t == 0 else t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, ids string")
    turns = ct.identified_turns(frame)
    silent = spark.createDataFrame([(1000,), (-9,)], "conv_id long").selectExpr("conv_id", "null as turn", "null as turn_id", "null as words")
    conversations |= {1000: [], -9: []}
    want = grown({c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()})
    assert sorted(map(tuple, ct.opening_tree(turns.unionByName(silent)).collect()), key=str) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert ct.opening_tree(ct.identified_turns(empty)).count() == 0
