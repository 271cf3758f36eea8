"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than white space (``\\x20`` and ``\\x09`` to
``\\x0D``).  Words are compared by 64-bit hashes that ignore the case of A to Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21  # texts are handled together up to this size; a longer text alone
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20260105)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]  # one random value per byte
BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after the other, and where each begins (one more entry for the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]), bounds - bounds[0]


def chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``utf8`` of consecutive texts that together stay near ``CHUNK_BYTES``."""
    data, bounds = utf8(column)
    first, texts = 0, len(bounds) - 1
    while first < texts:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), texts)
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    power, back = np.full(size, BASE), np.full(size, inverse)
    power[0] = back[0] = 1
    return np.cumprod(power), np.cumprod(back)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses from one text into the next."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]  # first bytes of texts that are not empty
    begins[edges] = inside[edges]
    before = edges[edges > 0] - 1
    ends[before] = inside[before]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal for words that differ only in the case of A to Z."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    power, back = _powers(1 << max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[begins]) * back[begins])
