"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These functions run inside Spark tasks, on one block
of documents at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """The words of a block: byte ranges in ``data``, hashes, row and position in the row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    position: np.ndarray
    row_starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        bases = (_BASE, pow(_BASE, -1, 2**64))
        steps = (np.full(max(n, CHUNK_BYTES), b, np.uint64) for b in bases)
        _powers = tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(s)]) for s in steps)
    return _powers


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap.

    Polynomial hashes come from running sums over chunks of about 1 MB, so the
    scratch memory doesn't grow with the length of a text.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        lo, hi = starts[i], ends[j - 1]
        power, inverse = _powers_to(hi - lo)
        running = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[lo:hi]] * power[: hi - lo], out=running[1:])
        s = starts[i:j] - lo
        out[i:j] = (running[ends[i:j] - lo] - running[s]) * inverse[s]
        i = j
    return mix(out)


def split_words(texts: pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of a binary column, one text per row; a null is an empty text."""
    parts = [x or b"" for x in texts.to_pylist()]
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    row_starts = np.cumsum([1, *(len(x) + 1 for x in parts)])
    if lower:
        data = LOWER[data]
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    row = np.searchsorted(row_starts, starts, "right") - 1
    first = np.searchsorted(starts, row_starts[:-1])
    position = np.arange(len(starts)) - first[row]
    return Words(data, starts, ends, hash_ranges(data, starts, ends), row, position, row_starts)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k : k + n]
    return mix(out)
