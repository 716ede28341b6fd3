"""Removing long byte strings that occur more than once in a corpus.

A repeated string of ``length`` bytes can start anywhere, so all suffixes of
all texts would have to be sorted.  Two facts keep that local:

* In every window of ``length`` bytes, the smallest hash of the short strings
  inside marks an anchor.  Equal windows have equal anchors, so only windows
  around anchors that occur twice need sorting, and only with each other.
* Equal pieces around an anchor (inside a long copied passage) are sorted once.

The pieces of an anchor are sorted in two stages: suffixes that are smaller
than their successor are sorted directly, all others take their place in scans
over the buckets of first bytes.  Common prefixes of neighbours then show the
repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm.arrow import with_batch_columns
from tabweld.llm.shingles import mix, power_tables
from tabweld.sources.tables import materialize

MOST_PIECES = 512  # pieces of one anchor that are sorted together; see _across_blocks
SORT_BYTES = 1 << 18
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE = np.random.default_rng(31337).integers(1, 1 << 63, 256, np.uint64)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes that start at each place."""
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    n = len(data) - size + 1
    return mix((sums[size:] - sums[:n]) * down[:n])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hashes of the strings that mark windows, the first and last window start of each, and its places.

    Every window of a text belongs to exactly one anchor.  Where a text repeats
    itself at once, neighbouring anchors are equal and count as one with several places.
    """
    if len(data) < length:
        return np.empty(0, np.int64), *(np.empty(0, np.int32) for _ in range(3))
    size = anchor_size(length)
    hashes = string_hashes(data, size)
    window, place_bits = length - size + 1, np.uint64(max(1, int(len(hashes)).bit_length()))
    # The place fills the low bits, so equal hashes give way to the first in the window.
    least = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    moved = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    at = (least[moved] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    marks = hashes[at]
    new = np.append(0, np.flatnonzero(marks[1:] != marks[:-1]) + 1)
    first = moved[new]
    last, places = np.append(first[1:], len(least)) - 1, np.diff(np.append(new, len(marks)))
    return marks[new].astype(np.int64), *(x.astype(np.int32) for x in (first, last, places))


def anchor_size(length: int) -> int:
    return max(1, length // 3)


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Start places of all suffixes in the order of their first ``depth`` bytes."""
    s = np.frombuffer(text, np.uint8)
    n = len(s)
    # A suffix compares to its successor as its first byte does to the next other byte.
    ends = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    rises = np.append(s[ends[:-1]] < s[ends[1:]], False)
    rising = np.repeat(rises, np.diff(ends, prepend=-1))
    direct = np.array(sorted(np.flatnonzero(rising).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    firsts = s[direct]
    waiting: dict[int, list[np.ndarray]] = {int(s[-1]): [np.array([n - 1])]}
    order = []
    for c in np.unique(s).tolist():
        wave = np.concatenate(waiting.pop(c, [np.empty(0, np.int64)]))
        own = direct[np.searchsorted(firsts, c) : np.searchsorted(firsts, c, "right")]
        scanned = []
        while len(wave):
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(s[before] == c) & ~rising[before]]
        scanned.append(own)
        block = np.concatenate(scanned)
        order.append(block)
        before = block[block > 0] - 1
        first = s[before]
        later = (first > c) & ~rising[before]
        before, first = before[later], first[later]
        by_first = np.argsort(first, kind="stable")
        before, first = before[by_first], first[by_first]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting.setdefault(int(s[part[0]]), []).append(part)
    return np.concatenate(order)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several different pieces, where strings start that also start elsewhere in them."""
    text = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    whole = np.concatenate([np.arange(b, b + n) <= b + n - length for b, n in zip(begins, sizes, strict=True)])
    order = suffix_array(text, length)
    order = order[whole[order]]
    places = order.tolist()
    same = np.array([text[a : a + length] == text[b : b + length] for a, b in zip(places, places[1:], strict=False)], bool)
    hit = np.zeros(len(order), bool)
    hit[:-1] |= same
    hit[1:] |= same
    found = np.sort(order[hit])
    cuts = np.searchsorted(found, begins[1:])
    return [part - b for part, b in zip(np.split(found, cuts), begins, strict=True)]


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges that strings of ``length`` bytes at sorted ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist(), strict=True))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start more than once.

    Returns ``text_key`` (md5 of a text) and ``spans`` (array of ``start, end``,
    which can overlap) for each distinct text that has any.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))

    def mark(column: pa.Array) -> list[pa.Array]:
        found = [anchors(np.frombuffer(t.as_buffer(), np.uint8), length) for t in column.cast(pa.binary())]
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.int32()
        return [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate(kinds)]

    added = [T.StructField("anchors", T.ArrayType(T.LongType()))]
    added += [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("firsts", "lasts", "places")]
    long_texts = texts.where(F.octet_length("text") >= length).withColumn("n_bytes", F.octet_length("text"))
    marked = with_batch_columns(long_texts, ["text"], added, mark).drop("text")
    distinct = marked.groupBy("text_key").agg(
        F.count("*").alias("copies"),
        F.first("n_bytes").alias("n_bytes"),
        F.min("doc_id").alias("doc_id"),
        F.first("anchors").alias("anchors"),
        F.first("firsts").alias("firsts"),
        F.first("lasts").alias("lasts"),
        F.first("places").alias("places"),
    )
    distinct = materialize(spark, distinct)

    each = distinct.select("text_key", "doc_id", F.explode(F.arrays_zip("anchors", "firsts", "lasts", "places")).alias("a"))
    names = {"anchors": "anchor", "firsts": "start", "lasts": "last", "places": "places"}
    each = each.select("text_key", "doc_id", *[F.col(f"a.{a}").alias(b) for a, b in names.items()])
    shared = each.groupBy("anchor").agg(F.count("*").alias("members"), F.sum("places").alias("n")).where("n > 1").drop("n")
    cuts = each.join(shared, "anchor").groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("anchor", "start", "last", "members")).alias("cuts"))
    own = F.expr("t.text_key = c.text_key and t.doc_id <=> c.doc_id")
    found = materialize(spark, _in_blocks(_pieces(texts.alias("t").join(cuts.alias("c"), own).select("t.*", "c.cuts"), length), length))
    spans = found.where("text_key is not null").select("text_key", "start", "end")
    met = _across_blocks(found.where("text_key is null").select("anchor", "part", "strings"), length)
    copied = distinct.where("copies > 1").select("text_key", F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end"))
    every = spans.union(met).union(copied)
    return every.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Cut out the windows of each shared anchor; anchors with very many pieces get several blocks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, cuts in zip(*(batch.column(i) for i in range(3)), strict=True):
                data, key, rows = text.as_py().encode(), key.as_py(), []
                for c in cuts.as_py():
                    blocks = -(-c["members"] // MOST_PIECES)
                    block = int.from_bytes(key[:4], "little") % blocks
                    rows.append((c["anchor"], block, blocks, key, c["start"], data[c["start"] : c["last"] + length]))
                kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["anchor", "block", "blocks", "text_key", "offset", "piece"],
                )

    schema = "anchor long, block int, blocks int, text_key binary, offset int, piece binary"
    return texts.select("text_key", "text", "cuts").mapInArrow(cut, schema)


_FOUND = pa.schema([("text_key", pa.binary()), ("start", pa.int32()), ("end", pa.int32()), ("anchor", pa.int64()), ("part", pa.int32()), ("strings", pa.binary())])
_STRING = np.dtype([("hash", "<u8"), ("start", "<i4"), ("alone", "?"), ("text_key", "V16")])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), _FOUND, strict=True)], schema=_FOUND)


def _in_blocks(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the pieces of each block of an anchor, by suffix sorting.

    Gives ranges of bytes.  Where an anchor has several blocks, it also gives the
    hashes of a block's different strings, packed and dealt by their values, so
    that strings which meet only across blocks are found next.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        waiting: dict[bytes, tuple[bytes, int]] = {}
        size = 0
        for (anchor, _, blocks), own in groupby(stream, key=lambda r: r[:3]):
            alike: dict[bytes, list[tuple[bytes, int]]] = {}
            for *_, key, offset, piece in own:
                alike.setdefault(piece, []).append((key, offset))
            rows = [(k, o, o + len(p), None, None, None) for p, places in alike.items() if len(places) > 1 for k, o in places]
            if rows:
                yield _batch(rows)
            if blocks > 1:
                yield from hot(anchor, blocks, alike)
            else:  # equal strings have equal anchors, so several anchors can be sorted at once
                for piece, places in alike.items():
                    waiting[piece] = places[0]
                    size += len(piece)
                if size >= SORT_BYTES:
                    yield from ranges(waiting, repeated_starts(list(waiting), length))
                    waiting, size = {}, 0
        if waiting:
            yield from ranges(waiting, repeated_starts(list(waiting), length))

    def ranges(places: dict[bytes, tuple[bytes, int]], starts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = [(k, o + a, o + b, None, None, None) for (k, o), own in zip(places.values(), starts, strict=True) for a, b in runs(own, length)]
        if rows:
            yield _batch(rows)

    def hot(anchor: int, blocks: int, alike: dict[bytes, list[tuple[bytes, int]]]) -> Iterator[pa.RecordBatch]:
        starts = repeated_starts(list(alike), length)
        yield from ranges({p: places[0] for p, places in alike.items()}, starts)
        strings = []
        for (piece, places), again in zip(alike.items(), starts, strict=True):
            hashes = string_hashes(np.frombuffer(piece, np.uint8), length)
            own = np.empty(len(hashes), _STRING)
            own["hash"], own["start"] = hashes, np.arange(len(hashes)) + places[0][1]
            own["alone"], own["text_key"] = len(places) == 1, np.void(places[0][0])
            own["alone"][again] = False
            strings.append(own)
        every = np.concatenate(strings)
        every = every[np.unique(every["hash"], return_index=True)[1]]
        part = every["hash"] % np.uint64(blocks)
        yield _batch([(None, None, None, anchor, i, every[part == i].tobytes()) for i in range(blocks)])

    dealt = pieces.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
    return dealt.mapInArrow(search, "text_key binary, start int, end int, anchor long, part int, strings binary")


def _across_blocks(strings: DataFrame, length: int) -> DataFrame:
    """Strings that stand alone in their block but occur in another block of the anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, own in groupby(stream, key=lambda r: r[:2]):
            every = np.frombuffer(b"".join([r[2] for r in own]), _STRING)
            _, at, counts = np.unique(every["hash"], return_inverse=True, return_counts=True)
            late = every[(counts[at] > 1) & every["alone"]]
            if len(late):
                starts = late["start"].astype(np.int32)
                keys = pa.array([k.tobytes() for k in late["text_key"]], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts), pa.array(starts + np.int32(length))], names=["text_key", "start", "end"])

    dealt = strings.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return dealt.mapInArrow(search, "text_key binary, start int, end int")


def _passages(text: bytes, spans: list[dict[str, int]], words: int) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each passage of ``words`` words that lies inside the spans."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(np.concatenate([[True], _BLANK[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)
    n = max(0, len(starts) - words + 1)
    starts, ends = starts[:n], ends[words - 1 :]
    open_spans = np.zeros(len(data) + 1, np.int64)
    np.add.at(open_spans, [s["start"] for s in spans], 1)
    np.add.at(open_spans, [s["end"] for s in spans], -1)
    outside = np.append(0, np.cumsum(np.cumsum(open_spans[:-1]) == 0))
    inside = outside[starts] == outside[ends]
    starts, ends = starts[inside], ends[inside]
    up, down = power_tables(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * down[starts]).view(np.int64), starts.astype(np.int32), ends.astype(np.int32)


def repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """Byte ranges of passages of ``words`` words that occur more than once, as ``text_key`` and ``spans``.

    Such a passage has a byte for each word and one between any two, so all of it
    lies in repeated strings of that length.  Passages are compared only there.
    """
    spans = repeated_spans(docs, 2 * words - 1)
    texts = docs.select(F.unhex(F.md5("text")).alias("text_key"), "text").join(spans, "text_key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*batch.columns, strict=True):
                codes, starts, ends = _passages(text.as_py().encode(), found.as_py(), words)
                if len(codes):
                    keys = pa.array([key.as_py()] * len(codes), pa.binary())
                    yield pa.RecordBatch.from_arrays([keys, pa.array(codes), pa.array(starts), pa.array(ends)], names=["text_key", "code", "start", "end"])

    found = texts.select("text_key", "text", "spans").mapInArrow(search, "text_key binary, code long, start int, end int")
    found = materialize(docs.sparkSession, found)
    again = found.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    return found.join(again, "code", "left_semi").groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_passages(docs: DataFrame, words: int) -> DataFrame:
    """Cut every passage of ``words`` words or more that occurs more than once; columns as in :func:`remove_repeats`.

    Words are runs of bytes other than ASCII white space.
    """
    return _without(docs, repeated_passages(docs, words))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers.

    Texts count as UTF-8 bytes, matches never cross documents, and strings are
    judged on the input, overlaps included.  Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed ranges) and ``kept`` (the remaining bytes) to every row
    and keeps all other columns; existing columns of these names are replaced.
    Null texts count as empty.  Repeated rows are copies of each other.
    """
    return _without(docs, repeated_spans(docs, length))


def _without(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut the spans of each text."""
    keyed = docs.withColumn("__key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    joined = keyed.join(spans.select(F.col("text_key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left").drop("__key")

    def cut(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        rows = []
        for text, own in zip(texts, found, strict=True):
            data, parts, at, n = (text.as_py() or "").encode(), [], 0, 0
            reached = -1
            for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or []):
                if start > reached:
                    n += 1
                    parts.append(data[at:start])
                reached = at = max(reached, end)
            parts.append(data[at:])
            kept = b"".join(parts)
            rows.append((len(data), len(data) - len(kept), n, kept))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        return [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]

    added = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    return with_batch_columns(joined, ["text", "__spans"], added, cut).drop("__spans")
