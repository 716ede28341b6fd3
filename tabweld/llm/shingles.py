"""Hashes of word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_rng = np.random.default_rng(7919)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = 0x9E3779B97F4A7C15 | 1
_PLACE = _rng.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers.clear()
        for factor in (_STEP, pow(_STEP, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in joined texts, and where each text's words begin.

    ``data`` holds the UTF-8 bytes, text ``i`` at ``offsets[i]:offsets[i+1]``.
    Words are runs of bytes other than ASCII white space.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), np.searchsorted(starts, offsets)


def text_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of texts, about a megabyte at a time, and where each text begins among them.

    One more entry closes the last text of a part.  Null counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
        yield data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of the same parts, and where each text begins among them."""
    for data, offsets in text_parts(texts):
        yield word_hashes(data, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle;
    a null text or one without words has none.
    """
    for words, first in hashed_words(texts):
        n = max(0, len(words) - width + 1)
        full = np.zeros(n, np.uint64)
        for k in range(width):
            full += words[k : k + n] * _PLACE[k]
        full = mix(full)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(full[a : b - width + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield full[:0]
