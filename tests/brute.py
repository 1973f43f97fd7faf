"""Plain-Python models of the featurizer and scoring, for brute-force checks."""

from __future__ import annotations

import json

import numpy as np

_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def _mix_k1(k1: int) -> int:
    k1 = (k1 * 0xCC9E2D51) & _MASK
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & _MASK


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & _MASK


def spark_string_hash(term: str, seed: int = 42) -> int:
    """Spark's hash() of a string: Murmur3 x86-32 whose tail bytes are
    sign-extended and mixed one by one."""
    data = term.encode("utf-8")
    h1 = seed
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[whole:]:
        signed = b - 256 if b > 127 else b
        h1 = _mix_h1(h1, _mix_k1(signed & _MASK))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & _MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & _MASK
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 >= 1 << 31 else h1


def bucket(term: str, width: int = 1000) -> int:
    return spark_string_hash(term) % width


def bigrams(text: str) -> list[str]:
    if len(text) == 1:
        return [text]
    return [text[i:i + 2] for i in range(len(text) - 1)]


def vector(text: str, width: int = 1000) -> np.ndarray:
    v = np.zeros(width)
    for t in bigrams(text):
        v[bucket(t, width)] += 1
    return v


def nearest(v: np.ndarray, centres: np.ndarray) -> tuple[int, float]:
    d = ((centres - v) ** 2).sum(axis=1)
    j = int(np.argmin(d))
    return j, float(d[j])


def strict_object(line: str | None):
    """The parsed object when ``line`` is exactly one JSON object, else None."""
    if line is None:
        return None
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None
