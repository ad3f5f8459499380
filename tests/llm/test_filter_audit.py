"""The audit equals applying the filters one by one in every order."""

from __future__ import annotations

import re
from itertools import permutations

from airlens.llm.filter_audit import FILTERS, audit_filters


def one_by_one(docs, good, toxic):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    fails = {
        "A": lambda d, t: len(words(t)) < 200,
        "B": lambda d, t: 100 * len(set(words(t))) < 50 * len(words(t)),
        "C": lambda d, t: 100 * len(re.findall("[A-Z]", t or "")) > 3 * len(t or ""),
        "D": lambda d, t: bool(re.search(r"[#$%&*|]", t or "")),
        "E": lambda d, t: d is not None and any(e is not None and e < d and (t or "") == (u or "") for e, u, _ in docs),
    }
    out = {}
    for part in {lang or "" for *_, lang in docs}:
        own = [(d, t) for d, t, lang in docs if (lang or "") == part]
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, name in enumerate(order, 1):
                failing = [x for x in own if fails[name](*x)]
                gone = [x for x in left if fails[name](*x)]
                left = [x for x in left if not fails[name](*x)]
                only = [x for x in failing if not any(fails[f](*x) for f in FILTERS if f != name)]
                lost = [sum(d in ids for d, _ in gone) for ids in (good, toxic)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), len(only), *lost]
        for name in FILTERS:
            share = sum(v[1] for (p, order, step), v in out.items() if p == part and order[step - 1] == name)
            for order in map("".join, permutations(FILTERS)):
                out[part, order, order.index(name) + 1].append(share)
    return out


def test_equals_filtering_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(210))
    docs = [
        (1, long, "en"), (2, long, "de"), (3, long, None), (4, long + " A|B", "en"), (5, "so so so so so", "en"),
        (6, "SHOUT & more", "de"), (7, None, "en"), (8, "", ""), (9, "so so so so so", "en"), (10, "É" * 40 + " A", "en"),
        (11, " ".join(["Ab cd"] * 150), "de"), (None, long, "en"), (None, "so so so so so", "de"), (12, "\x0b\x0c \n", "en"),
        (13, long + " é#", "en"), (5, "so so so so so", "en"), (5, long, "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (5, 0, 1), (9, 1, None), (9, 1, 0), (4, None, 1), (99, 1, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, lang string, part string, failed int")
    judged = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {
        (r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
        for r in audit_filters(frame, judged).collect()
    }
    assert got == one_by_one(docs, {1, 2, 9}, {2, 5, 4})
    assert audit_filters(frame.limit(0), judged).count() == 0


def test_many_copies_of_one_text(spark):
    frame = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('text ', id div 2)) as text", "'en' as lang")
    row = audit_filters(frame, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1")
    texts = {"same" if i % 3 == 0 else f"text {i // 2}" for i in range(3000)}
    assert [r.removed for r in row.collect()] == [3000 - len(texts)]
