"""Near-equal embeddings by spherical-cap filters.

A filter is a direction; a vector passes the filters whose directions lie
closer than a fixed angle.  Vectors that are close to each other pass many
common filters.  Directions are sums of two codewords, one for each half of
the (randomly rotated) coordinates, so all filters that a vector passes are
listed from two short score tables instead of being tested one by one.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweld.llm.components import pair_tasks
from tabweld.llm.vectors import rotation, to_matrix, usable
from tabweld.operators.components import connected_components
from tabweld.session import ship_package
from tabweld.sources.tables import materialize

CODES = 3  # independent sets of filters: a pair that one misses can meet in another
FILTERS_PER_VECTOR = 8  # on average, in each code
LEAST_FILTERS = 8  # vectors that pass fewer take their nearest ones
BLOCK_ROWS = 1024


@cache
def codewords(dims: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit codewords for the two halves of the coordinates."""
    rng, half = np.random.default_rng(dims * 1_000_003 + size), dims // 2
    books = [rng.standard_normal((size, max(1, n))) for n in (half, dims - half)]
    return tuple(b / np.linalg.norm(b, axis=1, keepdims=True) for b in books)


@cache
def cap_height(dims: int, share: float) -> float:
    """The inner product that a ``share`` of all directions reaches with a given one."""
    x = np.linspace(-1, 1, 200_001)
    density = np.maximum(1 - x * x, 0) ** ((dims - 3) / 2) if dims > 2 else np.ones_like(x)
    tail = np.cumsum(density[::-1])[::-1] / density.sum()
    return float(x[np.searchsorted(-tail, -share)])


def filters_of(units: np.ndarray, size: int) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of the filters that it passes in any code."""
    if units.shape[1] < 2:
        return [np.array([int(v[0] > 0)], np.int32) for v in units]
    codes = [_listed(units @ rotation(units.shape[1], code), size, code * size**2) for code in range(CODES)]
    return [np.concatenate(own) for own in zip(*codes, strict=True)]


def _listed(turned: np.ndarray, size: int, base: int) -> list[np.ndarray]:
    """The filters of one code, numbered from ``base``, that each rotated vector passes."""
    dims = turned.shape[1]
    first, second = codewords(dims, size)
    left = turned[:, : first.shape[1]] @ first.T
    right = turned[:, first.shape[1] :] @ second.T
    need = cap_height(dims, min(0.5, FILTERS_PER_VECTOR / size**2)) * 2**0.5
    found = []
    for a, b in zip(left, right, strict=True):
        order = np.argsort(-b)
        falling = -b[order]
        rows = np.flatnonzero(a >= need - b[order[0]])
        counts = np.searchsorted(falling, a[rows] - need, "right")
        if counts.sum() >= LEAST_FILTERS:
            ends = np.cumsum(counts)
            place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            own = np.repeat(rows, counts) * size + order[place]
        else:
            top, best = np.argsort(-a)[:LEAST_FILTERS], order[:LEAST_FILTERS]
            sums = (a[top][:, None] + b[best]).ravel()
            pick = np.argsort(-sums)[:LEAST_FILTERS]
            own = (top[:, None] * size + best).ravel()[pick]
        found.append((np.sort(own) + base).astype(np.int32))
    return found


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in doubles, also where squares would overflow."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def links_in(units: np.ndarray, halves: np.ndarray, copies: np.ndarray, lists: list[np.ndarray], bucket: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the vectors that pass one filter.

    Returns for each vector how many rows it links to, counting a pair only at
    the first filter that both pass, and the first row it can reach.
    """
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if halves.any():
        linked &= halves[:, None] != halves[None, :]
    reach, own = np.arange(len(units)), np.flatnonzero(linked.any(axis=1))
    counts = np.zeros(len(units), np.int64)
    if len(own):
        linked = linked[np.ix_(own, own)]
        earlier = [x[: np.searchsorted(x, bucket)] for x in (lists[i] for i in own)]
        names, at = np.unique(np.concatenate(earlier), return_inverse=True)
        passes = np.zeros((len(own), len(names)), np.float32)
        passes[np.repeat(np.arange(len(own)), [len(x) for x in earlier]), at] = 1
        fresh = linked & (passes @ passes.T == 0)
        counts[own] = fresh @ copies[own]
        label, before = np.arange(len(own)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(own)).min(axis=1))
        reach[own] = own[label]
    return counts, reach


def near_vectors(vectors: DataFrame, least: float = 0.93, vector: str = "embedding") -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Returns for every row: ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (``vec_id = component_id``).

    Rows with a null id or label, and vectors that are null, zero or hold null
    or non-finite components, link with nothing; so do vectors of different
    lengths.  Equal vectors are compared once for all their copies.  A filter
    that very many vectors pass is compared in blocks by several tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "label", F.col(vector).alias("vector"))
    classes = (
        rows.where(usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    classes = materialize(spark, classes)
    size = int(min(4096, max(16, np.ceil(classes.count() ** 0.5 / 2))))

    number = np.float32 if rows.schema["vector"].dataType.elementType.typeName() == "float" else np.float64

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for n in np.unique(lengths):
                own = pa.array(np.flatnonzero(lengths == n))
                part = batch.take(own)
                whole = to_matrix(part.column(1))
                lists = filters_of(unit_rows(whole), size)
                packed = [x.tobytes() for x in whole.astype(number)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lists, pa.list_(pa.int32())), pa.array([x.tobytes() for x in lists]), pa.array(packed, pa.binary())],
                    names=["rep", "filters", "list", "packed"],
                )

    decoded = classes.select("rep", "vector").mapInArrow(decode, "rep long, filters array<int>, list binary, packed binary")
    known = classes.select("rep", F.xxhash64("label", F.size("vector")).alias("kind"), "copies")
    passed = materialize(spark, decoded.join(known, "rep"))
    members = passed.withColumn("filter", F.explode("filters")).drop("filters")
    tasks = pair_tasks(members, ["kind", "filter"], "rep", BLOCK_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for (_, _, bucket), own in groupby(stream, key=lambda r: r[:3]):
            _, _, _, halves, reps, copies, lists, packed = zip(*own, strict=True)
            if len(reps) == 1:
                continue
            counts, reach = links_in(
                unit_rows(np.frombuffer(b"".join(packed), number).reshape(len(reps), -1)), np.array(halves), np.array(copies),
                [np.frombuffer(x, np.int32) for x in lists], bucket, least,
            )
            reps, hit = np.array(reps), np.flatnonzero((counts > 0) | (reach != np.arange(len(reps))))
            if len(hit):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reps[hit]), pa.array(counts[hit]), pa.array(reps[reach[hit]])], names=["rep", "links", "reach"]
                )

    dealt = tasks.select("task", "kind", "filter", "half", "rep", "copies", "list", "packed")
    dealt = dealt.repartition("task").sortWithinPartitions("task", "kind", "filter")
    found = materialize(spark, dealt.mapInArrow(compare, "rep long, links long, reach long"))

    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("reach").alias("b"))).withColumnRenamed("node", "rep")
    linked = found.groupBy("rep").agg(F.sum("links").alias("links")).join(groups, "rep")
    marked = (
        classes.join(linked, "rep", "left")
        .where("copies > 1 or links is not null")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(marked, ["label", "vector"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
