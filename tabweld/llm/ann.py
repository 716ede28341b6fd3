"""Nearest neighbours by inner product with an adaptive scan over dimensions.

Vectors are dealt to lists around centres.  A query scans its nearest lists.
All vectors are rotated at random, so any first few coordinates tell much
about the whole distance.  A scan goes through blocks of coordinates; after each
block a test on the partial distance abandons every candidate that would
hardly reach the query's best ones.  Candidates that survive all blocks are
scored exactly on their original components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweld.llm.vectors import rotation, to_matrix, usable
from tabweld.session import ship_package
from tabweld.sources.tables import materialize

SAMPLE_ROWS = 20_000  # rows that the centres and the number of lists to scan are fitted on
SAMPLE_QUERIES = 200
FITTED_RECALL = 0.97
MOST_LISTS = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 512
SLACK = 2.1  # standard errors that a partial distance may lie above the bound


def fit_lists(sample: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, int]:
    """Centres of the lists, and how many lists a query must scan.

    The number is the smallest that finds ``FITTED_RECALL`` of the true nearest
    sample rows of ``SAMPLE_QUERIES`` sample rows.
    """
    rng = np.random.default_rng(23)
    n_lists = int(min(MOST_LISTS, max(1, rows**0.5 / 2), len(sample)))
    centres = sample[rng.choice(len(sample), n_lists, replace=False)]
    for _ in range(8):
        own = np.argmax(sample @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=n_lists)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    own = np.argmax(sample @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
    at = rng.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)
    scores = sample[at] @ sample.T
    scores[np.arange(len(at)), at] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : max(1, min(k, len(sample) - 1))]
    place = np.argsort(np.argsort(-(sample[at] @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(place, own[best], axis=1)
    return centres, int(min(n_lists, np.quantile(needed, FITTED_RECALL, method="higher") + 1))


def scan(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a list for each query: places in both, and exact scores."""
    dims, turn = rows.shape[1], rotation(rows.shape[1])
    q, x = queries @ turn, rows @ turn
    edges = [*(e for e in (dims // 4, dims // 2) if e), dims]
    alive = query_ids[:, None] != ids[None, :]
    q2, x2 = (q**2).sum(axis=1), (x**2).sum(axis=1)
    dots, seen, start, bound = np.zeros(alive.shape), np.zeros(alive.shape), 0, None
    for end in edges:
        part_q, part_x = q[:, start:end], x[:, start:end]
        dots += part_q @ part_x.T
        seen += (part_q**2).sum(axis=1)[:, None] + (part_x**2).sum(axis=1)[None, :]
        start = end
        if end == dims or len(ids) <= 2 * k:
            continue
        partial = seen - 2 * dots
        if bound is None:  # exact scores of the most promising rows bound the k-th best score from below
            guess = np.where(alive, (q2[:, None] + x2[None, :] - partial * dims / end) / 2, -np.inf)
            first = np.argpartition(-guess, k, axis=1)[:, : k + 1]
            exact = np.einsum("qd,qkd->qk", q, x[first])
            exact[~np.take_along_axis(alive, first, axis=1)] = -np.inf
            bound = np.sort(exact, axis=1)[:, -k]
        farthest = q2[:, None] + x2[None, :] - 2 * bound[:, None]
        alive &= partial <= np.maximum(farthest, 0) * (end / dims) * (1 + SLACK / end**0.5) ** 2 + 1e-9
        live_rows = alive.any(axis=0)
        if live_rows.mean() < 0.5:  # go on with the rows that some query still wants
            found = scan_rest(queries, rows[live_rows], alive[:, live_rows], ids[live_rows], k)
            return found[0], np.flatnonzero(live_rows)[found[1]], found[2]
    return scan_rest(queries, rows, alive, ids, k, dots)


def scan_rest(queries, rows, alive, ids, k, dots=None):
    """Exact scores of the surviving pairs, cut to the best ``k`` of each query, ties to smaller ids."""
    near = np.where(alive, queries @ rows.T if dots is None else dots, -np.inf)
    if near.shape[1] > k:
        kth = -np.partition(-near, k - 1, axis=1)[:, k - 1 : k]
        alive = alive & (near >= kth - 1e-9 * (1 + np.abs(np.where(np.isfinite(kth), kth, 0))))
    at, to = np.nonzero(alive)
    score = (queries[at] * rows[to]).sum(axis=1)
    order = np.lexsort((ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    keep = rank < k
    return at[keep], to[keep], score[keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, nearest first, ties to the smaller id.
    A row is never its own neighbour.  Rows with a null id, and vectors that are
    null, zero or hold null or non-finite components, take no part; nor do
    vectors whose length differs from that of the most rows.  The index is
    fitted on a bounded sample and holds every row; the scan is approximate.

    Lists and query sets are cut into blocks, so that a list which holds much
    of the table is scanned by many tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")]
    clean = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select(*columns)
    wanted = queries.where(usable(vector) & F.col("vec_id").isNotNull()).select(*columns)
    lengths = clean.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    out = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], out)
    dims, rows = lengths
    share = min(1.0, 1.2 * SAMPLE_ROWS / rows)
    sample = clean.where(F.size("v") == dims).sample(share, seed=5).limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    if not len(sample):
        sample = clean.where(F.size("v") == dims).limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    centres, n_scanned = fit_lists(to_matrix(sample), rows, k)
    squares = (centres**2).sum(axis=1) / 2

    def deal(scanned: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = to_matrix(batch.column(1))
                near = whole @ centres.T
                lists = np.argmax(near - squares, axis=1)[:, None] if not scanned else np.argsort(-near, axis=1)[:, :scanned]
                packed = pa.array([v.tobytes() for v in whole], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), packed, pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32()))], names=["vec_id", "v", "lists"]
                )

        return run

    schema = "vec_id long, v binary, lists array<int>"
    index = materialize(spark, clean.where(F.size("v") == dims).mapInArrow(deal(0), schema))
    asked = materialize(spark, wanted.where(F.size("v") == dims).mapInArrow(deal(n_scanned), schema))
    in_list = index.withColumn("list", F.col("lists")[0]).drop("lists")
    at_list = asked.select("vec_id", "v", F.explode("lists").alias("list"))
    blocks = (
        in_list.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
        .join(at_list.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("query_blocks")), "list")
    )

    def dealt(side: DataFrame, own: str, other: str, kind: int) -> DataFrame:
        """Give each row a place among its own side's blocks and a copy for each block of the other side."""
        placed = side.join(blocks, "list").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
        every = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = ("own", "other") if kind else ("other", "own")
        return every.select(F.xxhash64("list", *pair).alias("task"), F.lit(kind).alias("kind"), "vec_id", "v")

    tasks = dealt(at_list, "query_blocks", "row_blocks", 0).union(dealt(in_list, "row_blocks", "query_blocks", 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, own in groupby(stream, key=lambda r: r[0]):
            sides: tuple[list, list] = ([], [])
            for _, kind, i, v in own:
                sides[kind].append((i, v))
            if not all(sides):
                continue
            (q_ids, q), (ids, x) = ((np.array([i for i, _ in s]), np.frombuffer(b"".join([v for _, v in s])).reshape(len(s), -1)) for s in sides)
            at, to, score = scan(q, q_ids, x, ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(q_ids[at]), pa.array(ids[to]), pa.array(score)], names=["query_id", "vec_id", "score"])

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
