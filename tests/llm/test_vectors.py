from __future__ import annotations

import numpy as np
import pytest

from tabweld.llm import ann, cap_filters

NAN, INF = float("nan"), float("inf")
ODD = [None, [0.0] * 16, [NAN] * 16, [INF] + [0.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark):
    """Random vectors, near copies in chains, exact copies, and vectors that take no part."""
    rng = np.random.default_rng(11)
    base = rng.standard_normal((300, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    for i in range(60):
        rows.append((300 + i, (base[i % 5] + 0.09 * rng.standard_normal(16)).tolist(), i % 2))
    rows += [(400 + i, base[7].tolist(), 1) for i in range(9)] + [(410, base[7].tolist(), None)]
    rows += [(500 + i, v, 1) for i, v in enumerate(ODD)] + [(None, base[3].tolist(), 1)]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank string")


def clean(table):
    rows = [r for r in table.collect() if r.vec_id is not None and r.embedding and len(r.embedding) == 16]
    rows = [r for r in rows if all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]), [r.label for r in rows]


def test_nearest(spark, table):
    ids, x, _ = clean(table)
    got = ann.nearest(table, table.where("vec_id % 5 = 0 or vec_id > 400"), k=10).collect()
    hits = total = 0
    for q in set(ids[(ids % 5 == 0) | (ids > 400)].tolist()):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        scores = x @ x[ids == q][0]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert q not in {r.vec_id for r in mine}
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert np.allclose([scores[ids == r.vec_id][0] for r in mine], [r.score for r in mine], rtol=1e-12)
        scores[ids == q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:10]]
        hits, total = hits + len(set(best.tolist()) & {r.vec_id for r in mine}), total + 10
    assert {r.query_id for r in got} <= set(ids.tolist())
    assert hits / total >= 0.9


def test_nearest_with_few_rows(spark, table):
    few = table.where("vec_id < 4")
    assert sorted((r.query_id, r["rank"]) for r in ann.nearest(few, few, k=10).collect()) == [(q, k) for q in range(4) for k in (1, 2, 3)]
    assert ann.nearest(table.limit(0), table, k=3).count() == 0


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors(spark, table, block, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK_ROWS", block)
    ids, x, labels = clean(table)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a == b and a is not None for a in labels] for b in labels])
    linked = (units @ units.T >= 0.93) & same & ~np.eye(len(ids), dtype=bool)
    reach = ids.copy()
    for _ in range(len(ids)):
        reach = np.minimum(reach, np.where(linked, reach[None, :], 1 << 40).min(axis=1))
    rows = cap_filters.near_vectors(table, 0.93).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(rows) == table.count()
    assert linked.sum() > 300
    wanted = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), reach, strict=True)}
    assert {i: got[i] for i in wanted} == wanted
    assert all(got[i] == (0, i, True) for i in set(got) - set(wanted) - {None})


def test_filters_find_pairs_at_the_threshold():
    rng = np.random.default_rng(5)
    a, b = (cap_filters.unit_rows(rng.standard_normal((1000, 64))) for _ in range(2))
    b = cap_filters.unit_rows(b - (a * b).sum(axis=1, keepdims=True) * a)
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * b
    met = [len(np.intersect1d(x, y)) > 0 for x, y in zip(cap_filters.filters_of(a, 113), cap_filters.filters_of(b, 113), strict=True)]
    assert np.mean(met) >= 0.99
