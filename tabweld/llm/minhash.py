"""Near-copies of documents by b-bit MinHash, confirmed on full shingle sets.

1. One pass over the texts gives each document its number of shingles, a key
   of the whole set, one key for each band of minima, and the low bits of all
   minima in a packed signature.
2. Documents with equal sets form a class with one representative.
3. Representatives that share a band key form candidate groups.
4. Inside a group, bit counts on the signatures estimate the similarity of
   two documents, corrected for low bits that agree by chance.  Pairs whose
   estimate could belong to a link are compared on their full sets, unless
   other links connect them already.  Only a spanning tree of links leaves
   the task, never all pairs.

All these tables grow with the documents, so they are joined by merging shuffled
parts; a broadcast would bring them to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm.arrow import with_batch_columns
from tabweld.llm.components import pair_tasks
from tabweld.llm.shingles import mix, shingle_sets
from tabweld.operators.components import connected_components
from tabweld.sources.tables import materialize

MINIMA = 128
LOW_BITS = 4
BAND_ROWS = 5  # 25 bands: at similarity 0.8 one pair in 20,000 shares none, at 0.85 one in two million
BLOCK_ROWS = 512
_LANES = np.uint64(0x1111111111111111)
_rng = np.random.default_rng(104729)
_FACTORS = _rng.integers(1, 1 << 63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, (MINIMA, 1), np.uint64)
_BANDS = MINIMA // BAND_ROWS


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, at : at + 4096] * _FACTORS + _SHIFTS).min(axis=1))
    return least


def _set_key(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 16 to a 64-bit word."""
    low = (mix(least) & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, 16)
    return np.bitwise_or.reduce(low << (np.arange(16, dtype=np.uint64) * np.uint64(LOW_BITS)), axis=1)


def estimate(packed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one signature to others, from bit counts."""
    x = packed ^ others
    x = (x | (x >> np.uint64(1)) | (x >> np.uint64(2)) | (x >> np.uint64(3))) & _LANES
    agree = 1 - np.bitwise_count(x).sum(axis=1) / MINIMA
    chance = 0.5**LOW_BITS
    return (agree - chance) / (1 - chance)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, signature`` of every document."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, keys, bands, packed = [], [], [], []
        for shingles in shingle_sets(texts, width):
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), packed.append(None)
                continue
            least = minima(shingles)
            rows = least[: _BANDS * BAND_ROWS].reshape(_BANDS, BAND_ROWS)
            band = np.arange(_BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + rows[:, k])
            keys.append(_set_key(shingles.tobytes()))
            bands.append(band.astype(np.int64))
            packed.append(pack_low_bits(least).tobytes())
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())]

    added = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("signature", T.BinaryType()),
    ]
    return with_batch_columns(docs.select("doc_id", "text"), ["text"], added, compute).drop("text")


def spanning_links(ids: list[int], halves: np.ndarray, packed: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect everything that links among these documents connect.

    A pair is left out only when its estimate lies five standard deviations
    below the threshold, when the links found so far connect it, or when both
    are in the same of two blocks, which another task compares.
    """
    limit = percent / 100
    floor = limit - 5 * (limit * (1 - limit) / MINIMA) ** 0.5 / (1 - 0.5**LOW_BITS)
    sizes = np.array([len(s) for s in sets])
    across = halves.any()
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        near = estimate(packed[i], packed[rest])
        fits = np.minimum(sizes[rest], sizes[i]) * 100 >= np.maximum(sizes[rest], sizes[i]) * percent
        near[~fits] = -1
        if across:
            near[halves[rest] == halves[i]] = -1
        near[group[rest] == group[i]] = -1
        while len(near) and near[j := int(near.argmax())] >= floor:
            k = i + 1 + j
            both = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
            if both * 100 >= percent * (sizes[i] + sizes[k] - both):
                links.append((ids[i], ids[k]))
                group[group == group[k]] = group[i]
                near[group[rest] == group[i]] = -1
            near[j] = -1
    return links


def near_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents that are linked by near-equal word shingle sets.

    Two documents are linked when their ``width``-word shingle sets have a
    Jaccard similarity of at least ``percent`` hundredths (80 or more).
    Returns, for every row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (``doc_id = component_id``).

    Texts that are null, empty or without words link with nothing.  A row
    without an id links with nothing, has no component and is kept.  Repeated
    rows share their component.
    """
    spark = docs.sparkSession
    signed = materialize(spark, signatures(docs, width))
    classes = (
        signed.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    classes = materialize(spark, classes)

    in_band = classes.select("rep", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(in_band.join(shared.hint("merge"), "band").select(F.col("rep").alias("a"), F.col("hub").alias("b")))

    members = classes.join(groups.withColumnRenamed("node", "rep").hint("merge"), "rep").select("rep", "set_key", "signature", "component")
    links = materialize(spark, _confirmed(docs, members, percent, width))
    linked = connected_components(links).withColumnRenamed("node", "rep")

    # Only classes that differ from "a document of its own" need to reach the result.
    found = (
        classes.select("set_key", "rep", "copies")
        .join(linked.hint("merge"), "rep", "left")
        .where("copies > 1 or component is not null")
        .select("set_key", F.coalesce("component", "rep").alias("component"))
    )
    return signed.select("doc_id", "n_shingles", "set_key").join(found.hint("merge"), "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def _confirmed(docs: DataFrame, members: DataFrame, percent: int, width: int) -> DataFrame:
    """Links ``a, b`` between candidate documents, confirmed on full shingle sets."""

    def sets(texts: pa.Array) -> list[pa.Array]:
        whole = [s.tobytes() for s in shingle_sets(texts, width)]
        return [pa.array(whole, pa.binary()), pa.array([_set_key(s) for s in whole], pa.binary())]

    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(members.hint("merge"), "rep")
    added = [T.StructField("shingles", T.BinaryType()), T.StructField("own_key", T.BinaryType())]
    # The key tells apart different texts that share an id.
    whole = with_batch_columns(texts, ["text"], added, sets).drop("text").where("own_key = set_key")
    tasks = pair_tasks(whole, ["component"], "rep", BLOCK_ROWS)
    rows = tasks.select("task", "component", "half", "rep", "signature", "shingles")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(6)), strict=True))
        for _, own in groupby(stream, key=lambda r: r[:2]):
            _, _, halves, ids, packed, shingles = zip(*own, strict=True)
            found = spanning_links(
                list(ids), np.array(halves), np.frombuffer(b"".join(packed), np.uint64).reshape(len(ids), -1),
                [np.frombuffer(s, np.uint64) for s in shingles], percent,
            )
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task", "component").mapInArrow(link, "a long, b long")
