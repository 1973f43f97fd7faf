"""Words and their hashes for a batch of texts, as numpy arrays."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts handled at once; longer ones are handled alone
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)
LOOPED = 48  # bytes of a word hashed side by side; the rest of longer words follows alone


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` of a batch: their bytes (A-Z lowered) and where each begins."""

    first: int
    last: int
    raw: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Parts of a batch that fit in little memory; a null text counts as an empty one."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.binary())], np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        raw = np.frombuffer("".join(t or "" for t in texts[first:last].to_pylist()).encode(), np.uint8)
        yield Slice(first, last, raw, LOWER[raw], np.concatenate(([0], ends[first:last] - done)))
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of the first word of each text (one more at the end)."""
    data, n = part.data, len(part.data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(part.bounds), np.int64)
    inside = ~SPACE[data]
    opens = np.ones(n + 1, bool)
    opens[1:n] = ~inside[:-1]
    opens[part.bounds] = True
    start = np.flatnonzero(inside & opens[:n])
    closes = np.ones(n, bool)
    closes[:-1] = ~inside[1:]
    closes[part.bounds[part.bounds > 0] - 1] = True
    end = np.flatnonzero(inside & closes) + 1
    length = end - start
    h = length.astype(np.uint64)
    rows, at, value = np.arange(len(start)), start, h.copy()
    for j in range(LOOPED):
        more = length[rows] > j
        if not more.all():
            h[rows[~more]] = value[~more]
            rows, at, value = rows[more], at[more], value[more]
        if not len(rows):
            break
        value = (value + data[at + j]) * STEP
        value ^= value >> np.uint64(29)
    for r, v in zip(rows, value):
        h[r] = v + np.uint64(zlib.crc32(data[start[r] + LOOPED:end[r]].tobytes()))
    return mix(h), np.searchsorted(start, part.bounds)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; fewer words make one run."""
    if len(words) < k:
        return mix(np.array([np.bitwise_xor.reduce(words * np.arange(3, 3 + 2 * len(words), 2, np.uint64))],
                            np.uint64)) if len(words) else words
    n = len(words) - k + 1
    out = words[:n].copy()
    for j in range(1, k):
        out = out * STEP + words[j:j + n]
    return mix(out)
