from __future__ import annotations

import random

import pytest

from tabweld.llm import repeats


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choices(b"abc", k=rng.randint(1, 70)))
        assert repeats.suffix_array(text, 99).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("most", [512, 3])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)  # 3: anchors shared by more texts are cut into blocks
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(20, 90))) for _ in range(12)]
    texts: list[str | None] = [None, "", "x" * 29, "y" * 31, "ab" * 40, "z" * 500]
    for _ in range(120):
        parts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 5))]
        texts.append("".join(p + rng.choice(["", *passages]) for p in parts))
    texts += texts[10:14] + ["".join(passages) * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    out = repeats.remove_repeats(docs, 30)
    assert out.columns == ["doc_id", "text", "spans", "n_bytes", "n_removed", "n_spans", "kept"]
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.orderBy("doc_id").collect()]
    assert got == brute_force(texts, 30)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" * 5 + "abcdefgh"), (1, "q" * 5 + "abcdefgh"), (None, "abc")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs, 6).collect()) == [(3, 0), (13, 13), (13, 13)]
    assert repeats.remove_repeats(docs.limit(0), 6).count() == 0


def test_row_without_an_id_shares_a_passage(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=60))
    docs = spark.createDataFrame([(None, "x" * 9 + passage), (1, passage + "y" * 9), (None, "z" * 20)], "doc_id long, text string")
    assert sorted((r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs, 60).collect()) == [(0, b"z" * 20), (60, b"x" * 9), (60, b"y" * 9)]
