from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from tabweld.llm import minhash


def brute_force(rows, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, parent = defaultdict(list), {d: d for d in sets}
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for d, s in sets.items():
        for e, both in Counter(e for x in s for e in holders[x] if e < d).items():
            if 100 * both >= percent * (len(s) + len(sets[e]) - both):
                a, b = root(d), root(e)
                parent[max(a, b)] = min(a, b)
    return {d: (len(s), root(d)) for d, s in sets.items()}


def check(spark, rows, percent):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, band string")
    got = minhash.near_copies(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one two"), (1004, "ONE\x0btwo"), (1005, "one two three"), (1006, "é é é é é é")]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 30, 200]))
        for i in range(rng.choice([1, 2, 40])):
            text = base[:]
            for _ in range(rng.choice([0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((group * 50 + i, " ".join(text)))
    rows.append((2000, "long " + " ".join(rng.choices(vocabulary, k=60_000))))
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 8)  # groups of near-copies span several tasks
    check(spark, rows, 85)


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in docs.collect()], 80)


def test_repeated_rows_and_null_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (4, text), (4, "other words stand here now")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in minhash.near_copies(docs).collect())
    assert got == [(0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False), (4, 4, True)]
    assert minhash.near_copies(docs.limit(0)).count() == 0


def test_estimate_is_close():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 800, np.uint64)
    errors = []
    for _ in range(40):
        a, b = (np.concatenate([common, rng.integers(0, 1 << 63, 100, np.uint64)]) for _ in range(2))
        x, y = (minhash.pack_low_bits(minhash.minima(s)) for s in (a, b))
        errors.append(minhash.estimate(x, y[None, :])[0] - 0.8)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.06
