"""Fill-in-the-middle against a plain version on code points, and the way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.llm import fill_in_middle as M

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\n", "one", " one two  ", "Ünïcode wörds — 東京 \U0001F600 x", "a<P>b c", "a <S b <M", "x y z",
         "long " * 20_000, "語" * 5_000, "tab\tand\x0bmore\x85end"]


def expected(doc_id, text, unit):
    text = text or ""
    units = WORD.findall(text) if unit == "words" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    late = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if late else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if late else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_equals_plain_version_and_can_be_undone(spark, unit):
    rows = [(n * 100 + i, text) for n in range(8) for i, text in enumerate(TEXTS)] + [(None, "no id here"), (5, "id twice"), (5, "id twice")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, form string, n int")
    moved = M.fill_in_middle(docs, unit)
    found = moved.withColumn("again", M.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] or -1, r[5])
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted((expected(*r, unit) for r in rows), key=key)
    texts = {(i, t or "") for i, t in rows}
    assert all((r.doc_id, r.again) in texts for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert M.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_unknown_unit(spark):
    with pytest.raises(ValueError):
        M.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), "lines")


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=40))
def test_positions_convert_both_ways(text):
    index = M.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    for at in range(len(text) + 1):
        byte = len(text[:at].encode())
        assert index.characters(byte) == at and index.bytes(at) == byte
