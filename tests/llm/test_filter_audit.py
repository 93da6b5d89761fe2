"""The filter audit against filters applied one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import filter_audit as A


def one_by_one(rows, filters, marks):
    """Every order of the filters, applied to ``rows`` of (part, failed filters, marks)."""
    out = set()
    for part in {r[0] for r in rows}:
        mine, steps, total = [r for r in rows if r[0] == part], [], Counter()
        for order in permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone, fails = [r for r in left if name in r[1]], [r for r in mine if name in r[1]]
                left = [r for r in left if name not in r[1]]
                total[name] += len(gone)
                steps.append((name, (part, "".join(order), step, len(left), len(gone), len(fails) - len(gone),
                                     sum(r[1] == {name} for r in fails), *(sum(m in r[2] for r in gone) for m in marks))))
        out |= {(*row, total[name]) for name, row in steps}
    return out


def test_all_orders_equal_filters_applied_in_turn(spark, monkeypatch):
    monkeypatch.setattr(A, "RANGE_BITS", 4)
    random = np.random.default_rng(3)
    rows = [("ab"[int(random.random() < 0.2)], {f for f, p in zip("XYZ", (0.5, 0.3, 0.05)) if random.random() < p},
             {m for m in ("good",) if random.random() < 0.5}) for _ in range(500)] + [("clean", set(), set())]
    flags = spark.createDataFrame([(p, "X" in f, "Y" in f or None, "Z" in f, "good" in m) for p, f, m in rows],
                                  "part string, X boolean, Y boolean, Z boolean, good boolean")
    found = A.audit_filters(flags, "XYZ", ["good"])
    assert {tuple(r) for r in found.collect()} == one_by_one(rows, "XYZ", ["good"])
    assert found.count() == 3 * 6 * 3


def test_common_filters_on_odd_texts(spark):
    many = " ".join(f"w{i}" for i in range(100))
    rows = [(1, many, "en"), (3, many, None), (2, many, "en"), (None, many, ""), (4, None, "en"), (5, "", "en"), (6, many + " $", "en"),
            (7, "é " * 100, "fr"), (8, "ABC", "en"), (9, "x y", "en"), (9, "x y", "en"), (10, many.upper(), "en")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, part int")
    found = Counter((r.doc_id, r.part, "".join(f for f in "ABCDE" if r[f])) for r in A.common_filters(docs).collect())

    def failed(doc_id, text, lang):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [i for i, t, _ in rows if (t or "") == text and i is not None]
        later = bool(same) if doc_id is None else min(same) < doc_id
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                  100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), later]
        return doc_id, lang or "", "".join(f for f, bad in zip("ABCDE", checks) if bad)

    assert found == Counter(failed(*r) for r in rows)


def test_no_documents(spark):
    flags = A.common_filters(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert A.audit_filters(flags, "ABCDE").collect() == []


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_sorted_lists(a, b):
    one, two = (np.array(sorted(x), np.int64) for x in (a, b))
    assert set(one[A.is_in(one, two)].tolist()) == a & b
    assert A.merged(one, two).tolist() == sorted(a | b)
