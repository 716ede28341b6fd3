from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabweld.llm import suffix_tree_lm


def test_counts_and_held_out_gain(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "The  the\x0bTHE"), (-3, "The  the\x0bTHE")], "doc_id long, text string")
    rows = docs.union(odd)
    got = suffix_tree_lm.score(rows, F.col("doc_id") % 5 != 1).collect()
    words = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in rows.collect()]
    seen = Counter(w for d, own in words if d % 5 != 1 for w in own)
    total, distinct = sum(seen.values()), len(seen)
    wanted = sorted(
        (d, len(own), sum(seen[w] > 0 for w in own), round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), 5))
        for d, own in words
    )
    found = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got)
    assert [f[:3] for f in found] == [w[:3] for w in wanted]
    assert [f[3] for f in found] == pytest.approx([w[3] for w in wanted], abs=1e-4)
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if not r.training]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)


def test_chances_after_a_context_sum_to_one(spark):
    rng, words = random.Random(9), ["a", "b", "c"]
    follow = {"a": "b", "b": "c", "c": "a"}
    texts = []
    for _ in range(300):
        text = [rng.choice(words)]
        while len(text) < 30:
            text.append(follow[text[-1]] if rng.random() < 0.8 else rng.choice(words))
        texts.append((" ".join(text),))
    model = suffix_tree_lm.train(spark.createDataFrame(texts, "text string"))
    assert model.distinct == 4  # three words and the end
    roots = [10**r.base for r in model.weights().where("base is not null").collect()]
    assert math.isclose(sum(roots) + 0.5 / model.below, 1)  # the rest is for unknown words
    contexts = {r.code: r for r in model.orders[0].contexts.collect()}
    assert len(contexts) == 3
    for code, context in contexts.items():
        own = model.orders[0].entries.where(F.col("context") == code).collect()
        assert math.isclose(sum((r.n - suffix_tree_lm.DISCOUNT) / context.n for r in own) + context.rest, 1)
        before = sum(r.chance / 10**r.more / context.rest for r in own)
        assert math.isclose(sum(r.chance for r in own) + context.rest * (1 - before), 1)
        assert max((r.n - suffix_tree_lm.DISCOUNT) / context.n for r in own) > 0.75


@pytest.mark.parametrize("sent", [1 << 22, 5])
def test_rare_and_long_contexts_count(spark, monkeypatch, sent):
    """What follows "k? x? y" depends on all three words, however rare they are among all words."""
    monkeypatch.setattr(suffix_tree_lm, "SENT", sent)  # 5: nearly all sequences are joined
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(300)]
    texts += [f"k{i} x{i % 5} y z{i}" for i in range(40) for _ in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "k7 x2 y z7"), (-2, "k7 x2 y z12")], "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree_lm.score(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert math.isclose(got[-1].base_score, got[-2].base_score)
    assert got[-1].score > got[-2].score + 1


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    got = suffix_tree_lm.score(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(2, 0, 0), (3, 0, 0)]
    assert suffix_tree_lm.score(docs.limit(0), F.lit(True)).count() == 0


def test_repeated_codes_are_found_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "CHUNK", 500)
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(100)) for _ in range(60)]
    seen = Counter(w for t in texts for w in t.split())
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    bits = suffix_tree_lm.repeat_filter(docs, lambda ids, first: (ids,), 6060)

    def told(words):
        ids, _ = next(suffix_tree_lm.tokens(pa.array([" ".join(words)])))
        return suffix_tree_lm.may_repeat(bits, ids[:-1])

    assert told([w for w, n in seen.items() if n > 1]).all()
    assert told([w for w, n in seen.items() if n == 1]).mean() < 0.15


def _plain_score(training: list[list[str]], text: list[str]) -> float:
    """The same tree by plain counting, with words for codes."""
    least, discount = suffix_tree_lm.LEAST, suffix_tree_lm.DISCOUNT
    seen = Counter(w for t in training for w in t)
    below = sum(seen.values()) + 0.5 * (len(seen) + 1)
    chance = {(w,): (n + 0.5) / below for w, n in seen.items()}
    known = {k: c for k, c in chance.items() if seen[k[0]] >= least}
    more, kept, length = {}, {()}, 0
    while kept:
        length += 1
        sizes, pairs = Counter(), Counter()
        for t in training:
            for i in range(length, len(t)):
                context = tuple(t[i - length : i])
                if context[1:] in kept:
                    sizes[context] += 1
                    pairs[context, t[i]] += 1
        own = {}
        for (context, word), n in pairs.items():
            if n >= least and (*context[1:], word) in known:
                own.setdefault(context, {})[word] = n
        kept, longer = set(), {}
        for context, after in own.items():
            size, told = sizes[context], sum(after.values())
            rest = 1 - (told - discount * len(after)) / size
            mixed = {w: (n - discount) / size + rest * known[(*context[1:], w)] for w, n in after.items()}
            gain = sum(n * math.log(mixed[w] / known[(*context[1:], w)]) for w, n in after.items()) + (size - told) * math.log(rest)
            if gain > len(after) * math.log(size) / 2:
                kept.add(context)
                more[context] = (rest, mixed)
                longer |= {(*context, w): c for w, c in mixed.items()}
        known = longer

    def predicted(context: tuple, word: str) -> float:
        if not context:
            return chance.get((word,), 0.5 / below)
        if context not in more:
            return predicted(context[1:], word)
        rest, mixed = more[context]
        return mixed.get(word) or rest * predicted(context[1:], word)

    deepest = max(map(len, more), default=0)
    return sum(math.log10(predicted(tuple(text[max(0, i - deepest) : i]), w)) for i, w in enumerate(text))


def test_scores_equal_a_plain_tree(spark):
    rng, texts = random.Random(11), []
    for _ in range(250):
        text = ["a", "b"]
        while len(text) < 40:
            usual = "abcdefgh"[(ord(text[-1]) * 3 + ord(text[-2])) % 8]
            text.append(usual if rng.random() < 0.7 else rng.choice("abcdefghijkl"))
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree_lm.score(docs, F.col("doc_id") % 5 != 1).collect()}
    closed = [[*t, ""] for t in texts]
    training = [t for i, t in enumerate(closed) if i % 5 != 1]
    assert [got[i] for i in range(40)] == pytest.approx([_plain_score(training, closed[i]) for i in range(40)], abs=1e-6)
