"""Scoring texts with a probabilistic suffix tree over words.

The tree holds contexts of varying length.  A context is kept when what
follows it differs from what follows its shorter suffix by more than its
parameters cost.  Scoring finds the longest kept context before each word and
mixes its distribution with those of its suffixes, down to single word counts.

The tree grows with the training texts: contexts and their next words are rows
of tables, keyed by hashes of word sequences, and only the test ends a context.
In logarithms, a word's chance is a sum with one part for each sequence that
ends at the word or just before it, so scoring looks up sequences one by one.
The most frequent ones travel to all tasks, the others are found by a join.

Most word sequences occur once and teach nothing.  So each length is counted in
two passes: the first sends three bytes for each sequence to learn which occur
again, the second sends and counts only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweld.llm.shingles import hashed_words, mix
from tabweld.session import ship_package
from tabweld.sources.tables import materialize, remove_made

LEAST = 2  # times that a context, and a next word after it, must occur: one occurrence shows no habit
DISCOUNT = 0.5
CHUNK = 1 << 21
SENT = 1 << 20  # sequences that travel to every task; the others are joined
MOST_FILTER_WORDS = 1 << 21
BUCKET_BITS = 12  # leading bits of a code that say where its fingerprint goes
MOST_REPEAT_BITS = 29  # power of two of the bits that tell repeated sequences, 64 MB at most
END = np.uint64(1)  # the token that closes a text
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Order:
    """The contexts of one length.

    ``contexts`` has ``code, n, rest`` (the share left to the shorter context).
    ``entries`` has their next words: ``code`` of context and word together,
    ``context``, ``n``, ``chance`` and ``more`` (log10 of what the entry adds to
    the share of the shorter context).
    """

    contexts: DataFrame
    entries: DataFrame


@dataclass
class Model:
    vocabulary: DataFrame  # code, n: how often each word occurred
    total: int
    distinct: int
    orders: list[Order] = field(default_factory=list)

    @property
    def below(self) -> float:
        """What a smoothed count is divided by; one share is left for all unknown words."""
        return self.total + 0.5 * (self.distinct + 1)

    def weights(self) -> DataFrame:
        """``code, n, base, more``: what each sequence adds to a score; ``base`` is set for words."""
        none = F.lit(None).cast("double").alias("base")
        parts = [self.vocabulary.select("code", "n", F.log10((F.col("n") + 0.5) / self.below).alias("base"), F.lit(0.0).alias("more"))]
        for order in self.orders:
            parts.append(order.contexts.select("code", "n", none, F.log10("rest").alias("more")))
            parts.append(order.entries.select("code", "n", none, "more"))
        return reduce(DataFrame.union, parts)


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes (words, then one end for each text) and where each text begins."""
    for words, first in hashed_words(texts):
        yield np.insert(words, first[1:], END), first + np.arange(len(first))


def sequences(ids: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from one on, the codes of the token sequences that end at each place.

    Where a text has fewer tokens up to a place, the code there means nothing.
    """
    code = ids
    while True:
        yield code
        code = np.append(code[:1], mix(code[:-1] * _STEP + ids[1:]))


def depths(first: np.ndarray) -> np.ndarray:
    """How many tokens of its text stand before each token."""
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def code_filter(codes: DataFrame) -> np.ndarray:
    """Bits that are set for every ``code``, and for few others while the codes are not too many.

    The size is bounded, so the filter only saves work; joins decide.
    """
    size = min(MOST_FILTER_WORDS, 1 << max(4, (codes.count() // 4).bit_length()))
    place = F.shiftrightunsigned("code", 65 - size.bit_length()).alias("place")
    rows = codes.groupBy(place).agg(F.expr("bit_or(shiftleft(1L, cast(code & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(size, np.int64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (bits[codes >> np.uint64(65 - len(bits).bit_length())] >> (codes & np.uint64(63)) & np.uint64(1)).astype(bool)


def fingerprints(codes: np.ndarray) -> pa.RecordBatch:
    """The first 36 bits of all codes by ``bucket``; what occurs more than twice stands there twice."""
    codes = np.sort(codes)
    codes = codes[np.append(np.ones(min(2, len(codes)), bool), codes[2:] != codes[:-2])]
    buckets, first = np.unique(codes >> np.uint64(64 - BUCKET_BITS), return_index=True)
    ends = 3 * np.append(first, len(codes)).astype(np.int32)
    low = (codes >> np.uint64(28)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3]
    packed = pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(ends), pa.py_buffer(low.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), packed], names=["bucket", "low"])


def unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """The 36-bit fingerprints in rows that :func:`fingerprints` made."""
    low = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, 3)
    sizes = pc.binary_length(batch.column(1)).to_numpy() // 3
    value = np.zeros((len(low), 8), np.uint8)
    value[:, :3] = low
    return value.view("<u8").ravel() | np.repeat(batch.column(0).to_numpy().astype(np.uint64), sizes) << np.uint64(24)


def repeat_filter(texts: DataFrame, codes, total: int) -> np.ndarray:
    """Bytes whose bits are set for every code that occurs twice in ``texts``, and for few others.

    There are about eight bits for each of ``total`` tokens, up to a bound; the
    filter only saves work, exact counts decide.
    """
    size = min(MOST_REPEAT_BITS, max(BUCKET_BITS + 3, (8 * total).bit_length()))
    width = size - BUCKET_BITS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _chunks(batches, lambda ids, first: codes(ids, first)[:1]):
            yield fingerprints(found[0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.empty(0, np.uint64)
        for batch in batches:
            held = np.sort(np.append(before, unpacked(batch)))
            before = held[held >> np.uint64(24) == held[-1:] >> np.uint64(24)]  # its bucket may go on in the next batch
            again = held[1:][held[1:] == held[:-1]] >> np.uint64(36 - size)
            buckets, own = np.unique(again >> np.uint64(width), return_inverse=True)
            bits = np.zeros((len(buckets), 1 << width), bool)
            bits[own, again & np.uint64((1 << width) - 1)] = True
            rows = [row.tobytes() for row in np.packbits(bits, axis=1, bitorder="little")]
            yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(rows, pa.binary())], names=["bucket", "bits"])

    schema = "bucket int, {} binary"
    sent = texts.select("text").mapInArrow(send, schema.format("low"))
    dealt = sent.repartition("bucket").sortWithinPartitions("bucket")
    found = dealt.mapInArrow(compare, schema.format("bits")).toArrow()
    bits = np.zeros((1 << BUCKET_BITS, 1 << width - 3), np.uint8)
    for bucket, row in zip(found["bucket"].to_pylist(), found["bits"], strict=True):
        bits[bucket] |= np.frombuffer(row.as_buffer(), np.uint8)
    return bits.ravel()


def may_repeat(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes >> np.uint64(65 - (8 * len(bits)).bit_length())
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch], codes) -> Iterator[list[np.ndarray]]:
    """What ``codes`` gives for texts, joined to chunks of bounded size."""
    parts, size = [], 0
    for batch in batches:
        for ids, first in tokens(batch.column(0)):
            parts.append(codes(ids, first))
            size += len(parts[-1][0])
            if size >= CHUNK:
                yield [np.concatenate(c) for c in zip(*parts, strict=True)]
                parts, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*parts, strict=True)]


def _summed(columns: list[np.ndarray]) -> pa.RecordBatch:
    _, at, counts = np.unique(columns[0], return_index=True, return_counts=True)
    values = [pa.array(c[at].view(np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays([*values, pa.array(counts)], names=["code", "context", "shorter"][: len(values)] + ["n"])


def _counted(texts: DataFrame, codes, names: list[str]) -> DataFrame:
    """Total counts of what ``codes`` gives for batches of texts; the first column decides the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _chunks(batches, codes):
            yield _summed(found)

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    return texts.select("text").mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def grow(texts: DataFrame, model: Model) -> bool:
    """Add the contexts that are one word longer; False if there are none.

    A divergence test compares how well a context and its suffix predict what follows the context.
    """
    spark, length = texts.sparkSession, len(model.orders) + 1
    if model.orders:
        shorter = model.orders[-1].entries.select("code", "chance")
        suffixes = code_filter(model.orders[-1].contexts)
    else:
        shorter = model.vocabulary.where(F.col("n") >= LEAST).select("code", ((F.col("n") + 0.5) / model.below).alias("chance"))
        suffixes = None
    shared = spark.sparkContext.broadcast((suffixes, code_filter(shorter)))

    def longer(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each context by itself (with 0 as its shorter sequence), then with its next word."""
        kept, known = shared.value
        *lower, same, whole = islice(sequences(ids), length + 1)
        at = np.flatnonzero(depths(first) >= length)
        if lower:
            at = at[may_hold(kept, lower[-1][at - 1])]
        alone = same[at - 1]
        at = at[may_hold(known, same[at])]
        # A context's own row must differ from that of the same words as an entry.
        return np.append(~alone, whole[at]), np.append(alone, same[at - 1]), np.append(np.zeros_like(alone), same[at])

    again = spark.sparkContext.broadcast(repeat_filter(texts, longer, model.total))

    def repeated(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        found = longer(ids, first)
        at = np.flatnonzero(may_repeat(again.value, found[0]))
        return tuple(c[at] for c in found)

    made: list[str] = []
    counted = _counted(texts, repeated, ["code", "context", "shorter"]).where(F.col("n") >= LEAST)
    counted = materialize(spark, counted, made)
    shared.destroy()
    again.destroy()
    sizes = counted.where("shorter = 0").select("context", F.col("n").alias("size"))
    before = shorter.select(F.col("code").alias("shorter"), F.col("chance").alias("before"))
    entries = counted.where("shorter <> 0").join(before, "shorter").drop("shorter")

    told = entries.groupBy("context").agg(F.count("*").alias("words"), F.sum("n").alias("told"))
    rest = 1 - (F.col("told") - DISCOUNT * F.col("words")) / F.col("size")
    mixed = entries.join(told.join(sizes, "context").withColumn("rest", rest), "context")
    mixed = mixed.withColumn("chance", (F.col("n") - DISCOUNT) / F.col("size") + F.col("rest") * F.col("before"))
    mixed = materialize(spark, mixed, made)

    # All other next words get the share that is left of what the suffix gives them.
    gain = F.sum(F.col("n") * F.log(F.col("chance") / F.col("before"))) + (F.col("size") - F.col("told")) * F.log("rest")
    judged = mixed.groupBy("context", "size", "told", "words", "rest").agg(gain.alias("gain"))
    kept = judged.where(F.col("gain") > F.col("words") * F.log("size") / 2)
    contexts = materialize(spark, kept.select(F.col("context").alias("code"), F.col("size").alias("n"), "rest"))
    if contexts.isEmpty():
        remove_made(spark, made)
        return False
    own = mixed.join(contexts.select(F.col("code").alias("context")), "context", "left_semi")
    more = F.log10(F.col("chance") / F.col("before") / F.col("rest"))
    model.orders.append(Order(contexts, materialize(spark, own.select("code", "context", "n", "chance", more.alias("more")))))
    remove_made(spark, made)
    return True


def train(texts: DataFrame) -> Model:
    """Count all tokens of ``text`` and grow a tree of contexts."""
    spark = texts.sparkSession
    ship_package(spark)
    vocabulary = materialize(spark, _counted(texts, lambda ids, first: (ids,), ["code"]))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = Model(vocabulary, total, distinct)
    while total and grow(texts, model):
        pass
    return model


def _most_frequent(weights: DataFrame) -> tuple[int, tuple[np.ndarray, ...]]:
    """The count from which sequences travel to all tasks, and their codes, ``base`` (NaN if unset) and ``more``."""
    sizes = weights.groupBy("n").agg(F.count("*").alias("rows")).toArrow()
    n, rows = sizes["n"].to_numpy(), sizes["rows"].to_numpy()
    by_size = np.argsort(-n)
    fits = n[by_size][np.cumsum(rows[by_size]) <= SENT]
    limit = int(fits[-1]) if len(fits) else int(n.max(initial=0)) + 1
    top = weights.where(F.col("n") >= limit).select("code", "base", "more").toArrow()
    # A sequence can have one row as a context and one as an entry.
    codes, at = np.unique(top["code"].to_numpy().view(np.uint64), return_inverse=True)
    base, own = np.full(len(codes), np.nan), top["base"].to_numpy()
    words = ~np.isnan(own)
    base[at[words]] = own[words]
    return limit, (codes, base, np.bincount(at, top["more"].to_numpy(), len(codes)))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of the texts for which ``training`` holds.

    Tokens are the words of a text with A-Z lowered, then one end.  Returns
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (all tokens in training), ``base_score`` (log10
    probability from smoothed single word counts) and ``score`` (log10
    probability from the suffix tree).

    Null and empty texts hold only the end.  Repeated rows are scored one by
    one.  Without training texts every token is equally unknown.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = train(rows.where("training"))
    weights, longest = learned.weights(), len(learned.orders) + 1
    limit, top = _most_frequent(weights)
    shared = spark.sparkContext.broadcast((code_filter(weights), *top))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, codes, bases, mores = shared.value
        for batch in batches:
            sums: list[np.ndarray] = []
            rare: list[np.ndarray] = []
            sizes: list[np.ndarray] = []
            for ids, first in tokens(batch.column(2)):
                n, depth = len(first) - 1, depths(first)
                text = np.repeat(np.arange(n), np.diff(first))
                seen, base, more = np.zeros((3, n))
                others, owners = [], []
                for before, code in enumerate(islice(sequences(ids), longest)):
                    at = np.flatnonzero((depth >= before) & may_hold(known, code))
                    place = find(codes, code[at])
                    hit, own = place[place >= 0], text[at[place >= 0]]
                    more += np.bincount(own, mores[hit], n)
                    if not before:
                        seen += np.bincount(own, minlength=n)
                        base += np.bincount(own, bases[hit], n)
                    others.append(code[at[place < 0]])
                    owners.append(text[at[place < 0]])
                owner = np.concatenate(owners)
                rare.append(np.concatenate(others)[np.argsort(owner, kind="stable")])
                sizes.append(np.bincount(owner, minlength=n))
                sums.append(np.stack([np.diff(first), seen, base, more]))
            if sums:
                length, seen, base, more = np.concatenate(sums, axis=1)
                ends = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(3), pa.array(length.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(more), lists],
                    names=["row_id", "doc_id", "training", "n_tokens", "seen", "base", "more", "rare"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row_id long, doc_id {id_type}, training boolean, n_tokens long, seen long, base double, more double, rare array<long>"
    numbered = rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", "training")
    scored = materialize(spark, numbered.mapInArrow(measure, schema))
    looked_up = scored.select("row_id", F.explode("rare").alias("code")).join(weights.where(F.col("n") < limit).drop("n"), "code")
    found = looked_up.groupBy("row_id").agg(F.count("base").alias("rare_seen"), F.sum("base").alias("rare_base"), F.sum("more").alias("rare_more"))
    none = F.lit(0.0)
    summed = scored.drop("rare").join(found, "row_id", "left").withColumn("n_known", F.col("seen") + F.coalesce("rare_seen", F.lit(0)))
    unknown = (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(0.5 / learned.below))
    summed = summed.withColumn("base_score", F.col("base") + F.coalesce("rare_base", none) + unknown)
    return summed.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(learned.total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("base_score") + F.col("more") + F.coalesce("rare_more", none)).alias("score"),
    )
