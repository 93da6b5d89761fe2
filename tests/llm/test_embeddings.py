"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starhouse.llm import embedding_dedup as E

COLUMNS = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, threshold):
    """Links and smallest reachable id of every vector, by comparing each with each."""
    ids = [r[0] for r in rows]
    values = np.array([r[1] for r in rows], np.float32).astype(float)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    lowest = np.array(ids)
    while True:
        reached = np.minimum(lowest, np.where(near, lowest[None, :], max(ids)).min(axis=1))
        if (reached == lowest).all():
            return {(i, int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), lowest)}
        lowest = reached


def planted(groups=40, dims=16):
    """Made-up vectors: a dense group with many copies, close pairs, chains and single vectors."""
    random = np.random.default_rng(5)
    rows, center = [], random.standard_normal(dims)
    rows += [center + 0.02 * random.standard_normal(dims) for _ in range(60)]
    rows += [center] * 20
    for _ in range(groups):
        start = random.standard_normal(dims)
        step = random.standard_normal(dims)
        rows += [start, start * 3, start + 0.1 * step, start + 0.2 * step, random.standard_normal(dims)]
    order = random.permutation(len(rows)) + 1
    return [(int(i), [float(x) for x in row], 0) for i, row in zip(order, rows)]


def test_every_link_is_found(spark):
    rows = planted()
    expected = all_pairs(rows, 0.95)
    found = E.near_duplicate_vectors(spark.createDataFrame(rows, COLUMNS), 0.95)
    assert {tuple(r) for r in found.collect()} == expected


def test_buckets_cut_into_tiles_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(E, "TILE_ROWS", 16)
    monkeypatch.setattr(E, "BUCKET_ROWS", 40)
    rows = planted()
    found = E.near_duplicate_vectors(spark.createDataFrame(rows, COLUMNS), 0.95, recall=0.999999)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, 0.95)


def test_vectors_that_cannot_be_compared(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 2), (3, None, 1), (4, [], 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [1.0], 1), (10, [1e-30, 0.0], None),
            (None, [0.0, 1.0], 1), (None, [5.0, 0.1], 1), (2, [2.0, 0.0], 2)]
    found = E.near_duplicate_vectors(spark.createDataFrame(rows, COLUMNS)).collect()
    alone = {(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, None)}
    linked = {(1, 4, 1, True), (2, 4, 1, False), (10, 4, 1, False), (None, 4, 1, False)}
    assert {tuple(r) for r in found} == alone | linked and len(found) == len(rows)


def test_no_vectors(spark):
    assert E.near_duplicate_vectors(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("rows", [100, 50_000, 10**9])
def test_recall_at_the_threshold_holds_at_every_size(rows):
    bits, tables = E.table_sizes(rows, 0.95)
    agree = (1 - np.arccos(0.95) / np.pi) ** bits
    assert 1 - (1 - agree) ** tables >= E.RECALL and rows / 2**bits <= max(E.BUCKET_ROWS, rows / 2)
