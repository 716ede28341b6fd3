"""Mixing a corpus to target weights by soft domain membership.

Labelled documents train a classifier of domains.  Each document then belongs
to every domain to some degree.  Non-negative rates, one per document, are
fitted by projected gradient steps so that the expected tokens of each domain
meet their targets.  A step needs only one sum per domain over all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm import text_classifier
from tabweld.llm.arrow import with_batch_columns
from tabweld.llm.shingles import hashed_words
from tabweld.sources.tables import materialize

MOST_STEPS = 30
ROOM = 1.02  # with rates of at least one, the total lies this far above the smallest possible one
CLOSE = 5e-4  # largest miss of a domain's target, as a share of all tokens


def _rate(members: Column, steps: list[list[float]], least: float) -> Column:
    """A document's rate after the steps so far, each projected onto ``least`` or more."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((members[k] * float(v) for k, v in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate + change)
    return rate


def fit_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0, total: float | None = None) -> DataFrame:
    """Fit how often each document should be used to meet target shares of tokens.

    ``labelled`` has ``doc_id, domain`` for some documents; ``targets`` gives each
    domain's share (shares are scaled to sum to one).  ``least`` is the smallest
    allowed rate.  ``total`` is the wanted number of tokens; by default, if ``least``
    is 1, just above the smallest total at which no domain must shrink, else the
    present number.

    Returns ``doc_id``, ``n_tokens`` (words), ``domains`` (map of posteriors) and
    ``rate`` for every row.  Null and empty texts have no tokens; they get a rate
    like any other text of their posteriors.  Labels of other domains are left out.
    """
    spark = docs.sparkSession
    names = sorted(targets)
    shares = np.array([targets[n] for n in names], float)
    shares /= shares.sum()
    number = F.element_at(F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)]), F.col("domain"))
    model = text_classifier.fit(docs, labelled.select("doc_id", number.alias("label")), len(names))
    shared = spark.sparkContext.broadcast(model)

    def weigh(texts: pa.Array) -> list[pa.Array]:
        counts = [np.diff(first) for _, first in hashed_words(texts)]
        found = shared.value.posteriors(texts)
        return [pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64)), pa.array(list(found), pa.list_(pa.float64()))]

    added = [T.StructField("n_tokens", T.LongType()), T.StructField("members", T.ArrayType(T.DoubleType()))]
    rows = materialize(spark, with_batch_columns(docs.select("doc_id", "text"), ["text"], added, weigh).drop("text"))

    k, m = len(names), F.col("members")
    pairs = [F.sum(F.col("n_tokens") * m[i] * m[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(k)]
    sums = [F.sum(F.col("n_tokens") * m[i]).alias(f"s{i}") for i in range(k)]
    first = rows.agg(*pairs, *sums).first()
    now = np.array([first[f"s{i}"] or 0.0 for i in range(k)])
    if not now.sum():
        steps: list[list[float]] = []
    else:
        if total is None:
            total = ROOM * float(np.max(now / shares)) if least >= 1 else float(now.sum())
        wanted = shares * total
        overlap = np.array([[first[f"g{i}_{j}"] for j in range(k)] for i in range(k)])
        # Steps are scaled by how much the domains overlap, which makes them long and safe.
        scale = np.linalg.pinv(overlap + 1e-9 * np.trace(overlap) * np.eye(k))
        steps = []
        while np.abs(wanted - now).max() > CLOSE * total and len(steps) < MOST_STEPS:
            steps.append((scale @ (wanted - now)).tolist())
            rate = _rate(m, steps, least)
            row = rows.agg(*[F.sum(F.col("n_tokens") * m[i] * rate).alias(f"s{i}") for i in range(k)]).first()
            now = np.array(list(row), float)
    domains = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), m)
    return rows.select("doc_id", "n_tokens", domains.alias("domains"), _rate(m, steps, least).alias("rate"))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean over many keys is ``rate``; the same key gives the same number."""
    chance = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat or leave out the rows of ``docs`` by the rates of their ``doc_id``.

    Rows without an id or a rate are used once.
    """
    uses = rates.where("doc_id is not null").groupBy("doc_id").agg(F.max(copies(F.col("rate"), F.col("doc_id"))).alias("__uses"))
    joined = docs.join(uses.where("__uses <> 1"), "doc_id", "left").select(docs["*"], F.coalesce("__uses", F.lit(1)).alias("__uses"))
    return joined.withColumn("__use", F.explode(F.array_repeat(F.lit(0), F.col("__uses").cast("int")))).drop("__uses", "__use")
