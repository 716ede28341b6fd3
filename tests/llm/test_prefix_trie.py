from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tabweld.llm import prefix_trie

COLUMNS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in talks.items():
        ends[tuple(said)].append(c)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    rows = []
    for node, own in members.items():
        under = [k for k in members if k[: len(node)] == node]
        inner = {k[:-1] for k in members if k}
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in under if k)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        children = sum(len(k) == len(node) + 1 for k in under)
        above = min(members[node[:-1]]) if node else -1
        rows.append((len(node), min(own), above, len(own), children, sum(k not in inner for k in under), saved, digest))
    return sorted(rows)


def nodes(trie):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in trie.collect())


@pytest.fixture(scope="module")
def talks():
    """Conversations over few invented turns; a third are the same, one is long, some are silent."""
    rng = random.Random(4)
    turns = [("user", "grüß"), ("user", ""), ("", "user"), ("bot", "ja"), ("bot", "no " * 40)]
    found = {i: [rng.choice(turns[: 2 + i % 4]) for _ in range(rng.randint(0, 6))] for i in range(80)}
    return found | {100_000 + i * 7: turns[:3] for i in range(40)} | {-5: [turns[0]] * 70}


@pytest.mark.parametrize("run_turns", [1 << 17, 9])
def test_equals_brute_force(spark, talks, run_turns, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", run_turns)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 64)
    rows = [(c, d or None, role or None, text or None, "x") for c, said in talks.items() for d, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, key string")
    conversations = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    assert nodes(prefix_trie.build(turns, conversations)) == brute_force(talks)


def test_empty_and_repeated(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    assert nodes(prefix_trie.build(turns)) == brute_force({1: [("user", "a")] * 2})
    assert prefix_trie.build(turns.limit(0)).count() == 0
