from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweld.llm import hard_negatives as H

NAN, INF = float("nan"), float("inf")


def brute_force(rows, anchor):
    want = []
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    for a in np.flatnonzero(anchor(ids)):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10], 1)]
    return sorted(tuple(map(int, w)) for w in want)


@pytest.fixture(scope="module")
def rows():
    """Random vectors of few values, so that ties are common; one vector makes up a third of all rows."""
    rng = np.random.default_rng(8)
    found = [(i - 50, (rng.integers(-4, 12, 6) / 16).tolist(), int(rng.integers(3))) for i in range(400)]
    return found + [(400 + i, [0.5] * 6, i % 3) for i in range(200)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, rows, small, monkeypatch):
    if small:  # many tiles and slices
        monkeypatch.setattr(H, "TILE_NUMBERS", 40)
        monkeypatch.setattr(H, "GROUP_ROWS", 20)
    odd = [(900, None, 1), (901, [NAN] * 6, 1), (902, [None] + [1.0] * 5, 1), (903, [INF] * 6, 1), (904, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    repeated = rows[:5]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + repeated], "vec_id long, embedding array<double>, label int, anchors int")
    got = H.mine(table, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda ids: ids % 10 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, got)) == want


def test_large_numbers_and_other_lengths(spark):
    rows = [(0, [3.0e5, 1.0], 0), (1, [3.0e5, 1.5], 0), (2, [1.5e5, 7.0], 1), (3, [1.5e5, 7.0], 1), (4, [1.0], 1), (5, [], 1), (6, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, H.mine(table, F.lit(True)).collect()))
    assert [g for g in got if g[0] < 4] == brute_force(rows[:4], lambda ids: ids >= 0)
    assert H.mine(table.limit(0), F.lit(True)).count() == 0
