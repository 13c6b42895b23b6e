"""Vectorised views of a batch of texts: bytes, words and 64-bit word hashes.

Text operators that run in Arrow batches share these helpers.  A batch of
texts is one byte array plus the position where each text starts, so words of
all texts are found and hashed with a handful of NumPy passes instead of a
Python loop per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 text boundaries.

    A null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with the letters A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and
    for each text the index of its first word (n + 1 entries)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True  # a word never crosses from one text into the next
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    The words' polynomial values come from one running sum over all bytes;
    dividing by the base's power at a word's start makes the value the same
    wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    block = 1 << 18  # powers repeat per block, so they are computed once
    power, inverse = _powers(min(len(data), block))
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(int(np.searchsorted(ends, origin + block, side="right")), first + 1)
        stop = ends[last - 1]
        if stop - origin > len(power):
            power, inverse = _powers(int(stop - origin))
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum((data[origin:stop].astype(np.uint64) + np.uint64(1)) * power[: stop - origin], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    return mix(out)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    power[:1] = inverse[:1] = 1
    return np.cumprod(power), np.cumprod(inverse)
