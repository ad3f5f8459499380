"""Components of small graphs, checked by hand and against a search over the edges."""

from __future__ import annotations

import random

from airlens.operators.components import connected_components


def components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(frame).collect()}


def searched(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    ids = list(range(100, 160))
    rng.shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    star = [(5, n) for n in range(20, 60)]
    loose = [(rng.randint(1000, 1060), rng.randint(1000, 1060)) for _ in range(35)]
    loose = [e for e in loose if e[0] != e[1]]
    edges = chain + star + loose + chain[:3]
    assert components(spark, edges) == searched(edges)


def test_nulls_loops_and_no_edges(spark):
    assert components(spark, [(None, 1), (2, 2), (3, 4)]) == {3: 3, 4: 3}
    assert components(spark, []) == {}
