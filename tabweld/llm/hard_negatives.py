"""Hard negatives for contrastive training.

An anchor's positives are the nearest rows of its own label.  Its hard negatives
are rows of other labels that come close, but not too close, to a positive: their
score lies in a window below the positive's score.

Anchors meet all rows in tiles.  A tile holds a bounded group of anchors in memory,
streams a group of rows past them and keeps only what can still be among the first
of a window.  What the tiles keep is then sorted by anchor and falling score while it is
shuffled.  One pass over that order opens a window at each positive and hands out
negatives until the window is full, so no anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweld.llm.vectors import to_matrix
from tabweld.session import ship_package
from tabweld.sources.tables import materialize

TILE_NUMBERS = 1 << 22  # vector components of all anchors in a tile
GROUP_ROWS = 1 << 22  # rows that stream past them
SLICE_BITS = 13
NONE = np.iinfo(np.int64).min
ALL = 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63


class _Tile:
    """Anchors of one tile, and for each of their windows the first rows seen so far."""

    def __init__(self, key: tuple, same: bool, first: int):
        self.key, self.same, self.first, self.parts, self.ids = key, same, first, [], None

    def _start(self) -> None:
        part = pa.concat_batches(self.parts)
        self.ids, self.labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
        self.x = to_matrix(part.column("values"))
        windows = part.column("windows").to_pylist()
        width = max(map(len, windows))
        self.bounds = np.array([[(w["low"], w["high"]) for w in own] + [(1, 0)] * (width - len(own)) for own in windows]).reshape(len(windows), width, 2)
        self.scores = np.full((len(windows), width, self.first), NONE)
        self.found = np.zeros_like(self.scores)

    def take(self, part: pa.RecordBatch) -> None:
        anchors = int((part.column("side").to_numpy() == 0).sum())
        if anchors:
            self.parts.append(part.slice(0, anchors))
        if not self.parts:
            return
        for at in range(anchors, part.num_rows, 1 << SLICE_BITS):
            self._meet(part.slice(at, 1 << SLICE_BITS))

    def _meet(self, rows: pa.RecordBatch) -> None:
        if self.ids is None:
            self._start()
        ids = rows.column("vec_id").to_numpy()
        order = np.argsort(ids)  # so that the place among the rows breaks ties
        ids, labels, x = ids[order], rows.column("label").to_numpy()[order], to_matrix(rows.column("values"))[order]
        n = len(ids)
        if x.size and np.abs(x).max() * np.abs(self.x).max() * x.shape[1] >= 2**53:  # doubles would round
            x = x.astype(np.int64)
        place = np.arange(n - 1, -1, -1)
        step = max(1, TILE_NUMBERS // n)
        for a in range(0, len(self.ids), step):
            own = slice(a, a + step)
            scores = (self.x[own].astype(x.dtype) @ x.T).astype(np.int64)
            allowed = ((self.labels[own, None] == labels) == self.same) & (self.ids[own, None] != ids)
            heights = scores
            if np.abs(scores).max() >= 1 << (62 - SLICE_BITS):  # too large to pack: their order is enough
                heights = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
            packed = (heights << SLICE_BITS) + place
            for w in range(self.bounds.shape[1]):
                low, high = self.bounds[own, w, :1], self.bounds[own, w, 1:]
                fits = np.where(allowed & (100 * scores >= low) & (100 * scores <= high), packed, NONE)
                best = np.partition(fits, n - self.first, axis=1)[:, n - self.first :] if n > self.first else fits
                there = best != NONE
                at = np.where(there, n - 1 - (best & ((1 << SLICE_BITS) - 1)), 0)
                new = np.where(there, np.take_along_axis(scores, at, 1), NONE)
                which = np.where(there, ids[at], 0)
                new, which = np.hstack([self.scores[own, w], new]), np.hstack([self.found[own, w], which])
                ranked = np.lexsort((which, ~new), axis=1)[:, : self.first]
                self.scores[own, w] = np.take_along_axis(new, ranked, 1)
                self.found[own, w] = np.take_along_axis(which, ranked, 1)

    def kept(self) -> Iterator[pa.RecordBatch]:
        if self.ids is None:
            return
        anchor = np.broadcast_to(self.ids[:, None, None], self.scores.shape)
        rows = np.column_stack([x[self.scores != NONE] for x in (anchor, self.scores, self.found)])
        rows = np.unique(rows, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=["anchor_id", "score", "vec_id"])


def _scan(batches: Iterator[pa.RecordBatch], same: bool, first: int) -> Iterator[pa.RecordBatch]:
    tile = None
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("dims", "anchors", "rows")])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(keys)]):
            if b > a:
                if tile is None or tile.key != tuple(keys[a]):
                    if tile is not None:
                        yield from tile.kept()
                    tile = _Tile(tuple(keys[a]), same, first)
                tile.take(batch.slice(a, b - a))
    if tile is not None:
        yield from tile.kept()


def _own(groups: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")


def _each(groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))


def _first_in_windows(anchors: DataFrame, rows: DataFrame, groups: tuple[int, int], same: bool, first: int) -> DataFrame:
    """For each anchor, at least the first rows of each of its windows: ``anchor_id, score, vec_id``."""
    by_anchor, by_row = groups
    left = anchors.select(F.lit(0).alias("side"), "vec_id", "label", "values", "windows", _own(by_anchor).alias("anchors"), _each(by_row).alias("rows"))
    right = rows.select(
        F.lit(1).alias("side"), "vec_id", "label", "values", F.lit(None).cast("array<struct<low:bigint,high:bigint>>").alias("windows"),
        _each(by_anchor).alias("anchors"), _own(by_row).alias("rows"),
    )
    tiles = left.union(right).withColumn("dims", F.size("values"))
    met = tiles.repartition("dims", "anchors", "rows").sortWithinPartitions("dims", "anchors", "rows", "side")
    return met.mapInArrow(partial(_scan, same=same, first=first), "anchor_id long, score long, vec_id long")


def _packed(row) -> tuple[bytes, None]:
    """A key that sorts by anchor, falling score, positives first, then id."""
    return _KEY.pack(row.anchor_id + _SIGN, _SIGN - 1 - row.score, row.negative, row.vec_id + _SIGN), None


def _by_anchor(key: bytes) -> int:
    return hash(int.from_bytes(key[:8], "big") * 0x9E3779B97F4A7C15 >> 20)


def _open_windows(rows: Iterator[tuple[bytes, None]], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Read keys in order: a positive opens a window, and negatives go to every open window they fit."""
    current, windows = None, []
    for key, _ in rows:
        anchor, score, negative, row = _KEY.unpack(key)
        score, row = _SIGN - 1 - score, row - _SIGN
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, best, given = window
            if given < negatives and low * best <= 100 * score <= high * best:
                window[2] += 1
                yield anchor - _SIGN, positive, given + 1, row, best, score


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives of all anchors, ranked for each of an anchor's positives.

    ``vectors`` has ``vec_id, embedding, label``; rows for which ``is_anchor`` holds are
    anchors.  Components are scaled and rounded down to whole numbers, and a score is
    their exact inner product (up to 2**56).  Higher scores come first, then smaller ids.
    A positive of score ``p`` takes the first ``negatives`` rows of other labels that score
    between ``low`` and ``high`` percent of ``p``.

    Rows without id, label or vector take no part, nor do those with a null or infinite
    component.  Vectors of different lengths never meet.  Of rows with one id the one with the
    smallest label and vector counts.  An anchor without a positive, or a positive without
    a fitting negative, gives no row.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding").cast("array<double>")
    usable = "vec_id is not null and label is not null and embedding is not null"
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    marked = vectors.where(usable).where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"), whole.alias("values"), is_anchor.alias("anchor")).alias("row"),
    )
    rows = materialize(spark, marked.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    anchors = rows.where("anchor")
    n_rows, numbers = rows.agg(F.count("*"), F.sum(F.when(F.col("anchor"), F.size("values")))).first()
    groups = (numbers or 0) // TILE_NUMBERS + 1, max(2 * spark.sparkContext.defaultParallelism, n_rows // GROUP_ROWS + 1)

    anywhere = F.array(F.struct(F.lit(-ALL).alias("low"), F.lit(ALL).alias("high")))
    near = _first_in_windows(anchors.withColumn("windows", anywhere), rows, groups, same=True, first=positives)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = materialize(spark, near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))

    window = F.struct((F.col("score") * low).alias("low"), (F.col("score") * high).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    others = _first_in_windows(anchors.join(windows, "vec_id"), rows, groups, same=False, first=negatives)
    pairs = near.withColumn("negative", F.lit(0)).union(others.withColumn("negative", F.lit(1)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = pairs.rdd.map(_packed).repartitionAndSortWithinPartitions(parts, _by_anchor)
    mined = ordered.mapPartitions(partial(_open_windows, negatives=negatives, low=low, high=high))
    return spark.createDataFrame(mined, RESULT)
