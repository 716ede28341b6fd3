"""A small text classifier fitted on a bounded sample of labelled documents.

Half of the sample gives, for every class, the log-odds of short byte strings
(hashed into a fixed number of buckets).  The other half fits a softmax
regression on a few figures per document: how much evidence for each class its
text holds, and its share of capitals, punctuation and repeated words.
Whole texts are read, about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweld.llm.arrow import free
from tabweld.llm.shingles import hashed_words, text_parts
from tabweld.session import ship_package

SAMPLE_DOCUMENTS = 20_000
GRAM = 6
BUCKET_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the byte string that starts at each place (the last ones wrap around)."""
    lower = _LOWER[data].astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(GRAM):
        packed |= np.roll(lower, -k) << np.uint64(8 * k)
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class Classifier:
    evidence: np.ndarray  # log-odds, classes x buckets
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # (1 + figures) x classes

    def figures(self, texts: pa.Array) -> np.ndarray:
        return document_figures(texts, self.evidence)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """The probability of each class for each text."""
        x = (self.figures(texts) - self.centre) / self.scale
        return softmax(self.weights[0] + x @ self.weights[1:])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def document_figures(texts: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """Per text: mean and strong evidence for each class, then four figures of form."""
    rows = []
    for (data, offsets), (words, first) in zip(text_parts(texts), hashed_words(texts), strict=True):
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        out = np.zeros((len(sizes), 2 * len(evidence) + 4))
        if len(full):
            starts, n = offsets[full], sizes[full]
            at = buckets(data)
            for c, odds in enumerate(evidence):
                own = odds[at]
                out[full, 2 * c] = np.add.reduceat(own, starts, dtype=np.float64) / n
                out[full, 2 * c + 1] = np.log1p(np.add.reduceat(np.maximum(own - 2, 0), starts, dtype=np.float64))
            out[full, -4] = np.add.reduceat(_CAPITAL[data], starts, dtype=np.int64) / n
            out[full, -3] = np.add.reduceat(_MARK[data], starts, dtype=np.int64) / n
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if b > a:
                out[i, -2] = len(np.unique(words[a:b])) / (b - a) ** 0.9
                out[i, -1] = np.log(b - a)
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, 2 * len(evidence) + 4))


def fit(docs: DataFrame, labelled: DataFrame, n_classes: int, sample: int = SAMPLE_DOCUMENTS) -> Classifier:
    """Fit on at most ``sample`` rows of ``labelled (doc_id, label)``.

    ``label`` is a class number from 0; rows with nulls are left out.  The sample is
    picked by a hash of the id, so it does not depend on the order of rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = labelled.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` pairs of numbers, so sending them to every task is cheap.
    chosen = docs.select("doc_id", "text").join(F.broadcast(rows.select("doc_id", "label")), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        counts = np.zeros((n_classes, 1 << BUCKET_BITS), np.int32)
        seen = np.zeros(n_classes, np.int64)
        for batch in batches:
            labels, at = batch.column(1).to_pylist(), 0
            for data, offsets in text_parts(batch.column(0)):
                found = buckets(data) if len(data) else data
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    counts[labels[at], np.unique(found[a:b]).astype(np.int64)] += 1
                    seen[labels[at]] += 1
                    at += 1
        label, bucket = np.nonzero(counts)
        n = np.append(counts[label, bucket], seen)
        label, bucket = np.append(label, np.arange(n_classes)), np.append(bucket, np.full(n_classes, -1))
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(n.astype(np.int64))], names=["label", "bucket", "n"])

    table = chosen.where(half == 0).select("text", "label").mapInArrow(count, "label long, bucket long, n long")
    table = table.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    label, bucket, n = (table[c].to_numpy() for c in ("label", "bucket", "n"))
    seen, counts = np.zeros((n_classes, 1)), np.zeros((n_classes, 1 << BUCKET_BITS), np.float32)
    seen[label[bucket < 0], 0] = n[bucket < 0]
    counts[label[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    evidence = np.zeros_like(counts)
    every, rows_seen = counts.sum(axis=0), seen.sum()
    for c in range(n_classes):
        inside = (counts[c] + 0.5) / (seen[c] + 1)
        outside = (every - counts[c] + 0.5) / (rows_seen - seen[c] + 1)
        expected = every * (seen[c] / max(rows_seen, 1))
        clear = np.abs(counts[c] - expected) > 3 * np.sqrt(expected + 0.5)
        evidence[c] = np.where(clear, np.log(inside / outside), 0)

    shared = spark.sparkContext.broadcast(evidence)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_figures(batch.column(0), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(found), pa.list_(pa.float64()))], names=["label", "x"])

    second = chosen.where(half == 1).select("text", F.col("label").cast("long").alias("label"))
    table = second.mapInArrow(measure, "label long, x array<double>").toArrow()
    width = 2 * n_classes + 4
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return _regress(evidence, x, table["label"].to_numpy(), n_classes)


def _regress(evidence: np.ndarray, x: np.ndarray, labels: np.ndarray, n_classes: int) -> Classifier:
    """Softmax regression with a small penalty, by gradient steps with momentum."""
    if not len(x):
        return Classifier(evidence, np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros((1 + x.shape[1], n_classes)))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    design = np.column_stack([np.ones(len(x)), np.clip((x - centre) / scale, -8, 8)])
    wanted = np.eye(n_classes)[labels]
    weights, pace = np.zeros((design.shape[1], n_classes)), np.zeros((design.shape[1], n_classes))
    step = 2.0 / np.linalg.eigvalsh(design.T @ design / len(x))[-1]
    for _ in range(1500):
        slope = design.T @ (softmax(design @ weights) - wanted) / len(x) + 1e-4 * weights
        pace = 0.95 * pace - step * slope
        weights += pace
    return Classifier(evidence, centre, scale, weights)
