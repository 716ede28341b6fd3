from __future__ import annotations

import random

import pytest

from tabweld.llm import toxicity as X


def machine(symbols):
    """What the composed grammar writes for one clause."""
    state, out = 0, []
    for s in [*symbols, X.STOP]:
        state, written = X.GRAMMAR[state, s]
        out += written
    assert state == 0
    return out


@pytest.mark.parametrize(("clause", "kinds"), [
    ([X.ABUSE], [X.ABUSE]),
    ([X.PERSON, X.ABUSE], [X.AIMED]),
    ([X.ABUSE, X.PERSON], [X.AIMED]),
    ([X.NOT, X.ABUSE, X.PERSON], [X.DENIED]),
    ([X.NOT, X.NOT, X.ABUSE], [X.ABUSE]),
    ([X.PERSON, X.SAYS, X.PERSON, X.ABUSE], [X.REPORTED]),
    ([X.PERSON, X.COMMA, X.ABUSE], [X.ABUSE]),
    ([X.NOT, X.COMMA, X.THREAT, X.PERSON], [X.THREAT]),
    ([X.ABUSE, X.THREAT, X.PERSON, X.ABUSE], [X.ABUSE, X.THREAT, X.AIMED]),
    ([], []),
])
def test_grammar(clause, kinds):
    assert machine(clause) == kinds


def test_composition_equals_running_one_after_the_other():
    def run(arcs, symbols):
        state, out = 0, []
        for s in symbols:
            state, written = arcs.get((state, s), (state, (s,)))
            out += written
        return out

    rng = random.Random(3)
    for _ in range(500):
        symbols = [rng.randint(1, 7) for _ in range(rng.randint(0, 12))] + [X.STOP]
        assert run(X.GRAMMAR, symbols) == run(X.AIM, run(X.REPORT, run(X.DENIAL, symbols)))


def test_weights_follow_their_clauses(monkeypatch):
    symbols = X._Symbols({"grobl": 3.0, "snark-": 2.0})
    text = "Grobl! You snarkish thing, not grobl. He said snarking"
    whole = X.clause_weights(text, symbols)
    assert [round(2.718281828 ** w - 1, 3) for w in whole] == [3.0, 2.0, 0.0, 3.0, 2.0]
    monkeypatch.setattr(X, "PIECE", 5)
    assert X.clause_weights(text, symbols) == whole
    assert X.clause_weights(f"{text}. " * 3000, symbols)[0] == pytest.approx(9.1, abs=0.1)


def test_held_out_accuracy(spark):
    """Texts of invented words; toxic ones hold two of ten invented insults."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(400)]
    insults = ["zork", "blix", "quag", "vrunk", "glop"]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 4 == 0:
            text[1:1] = rng.sample(insults, 2)
        rows.append((i, " ".join(text) + ".", "x", i))
    rows += [(None, "zork blix", "x", 0), (1000, None, "x", 0), (1001, "", "x", 0), (4, rows[4][1], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = X.score(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.toxicity <= 1 for r in got)
    for r in got:
        assert (r.toxicity >= 0.7) == (r.doc_id is None or (r.doc_id < 1000 and r.doc_id % 4 == 0))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "zork"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxicity for r in X.score(docs, none).collect()} == {0.5}
    assert X.score(docs.limit(0), none).count() == 0
