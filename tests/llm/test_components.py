from __future__ import annotations

import random

from tabweld.llm.components import pair_tasks
from tabweld.operators import components
from tabweld.operators.components import connected_components


def test_components_of_a_random_graph(spark):
    rng = random.Random(8)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(5001, 5300)] + [(None, 3), (9999, 9999)]
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: root(x) for x in parent}
    assert len(got) == len(parent)


def test_every_two_members_meet_once(spark):
    rows = [("big", i) for i in range(50)] + [("small", i) for i in range(100, 103)]
    tasks = pair_tasks(spark.createDataFrame(rows, "g string, n long"), ["g"], "n", 8).collect()
    by_task: dict[int, list] = {}
    for r in tasks:
        by_task.setdefault(r.task, []).append(r)
    met = []
    for own in by_task.values():
        across = any(r.half for r in own)
        met += [(a.n, b.n) for a in own for b in own if a.n < b.n and (a.half != b.half or not across)]
    wanted = [(a, b) for g, a in rows for h, b in rows if g == h and a < b]
    assert sorted(met) == sorted(wanted)
    assert max(len(own) for own in by_task.values()) < 40


def test_edges_are_never_broadcast(spark, monkeypatch):
    plans, save = [], components.materialize

    def record(session, df, made=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(session, df, made)

    monkeypatch.setattr(components, "materialize", record)
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")).collect()
    assert any("SortMergeJoin" in p for p in plans)
    assert not [p for p in plans if "Broadcast" in p]
