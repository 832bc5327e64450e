"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from weblake.llm.texts import utf8

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others; different numbers stay different."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHashes:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""

    def __init__(self, body: np.ndarray):
        self.upto = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(_BYTES[body] * powers(_BASE, len(body)), out=self.upto[1:], dtype=np.uint64)
        self.back = powers(_BACK, len(body) + 1)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.upto[ends] - self.upto[begins]) * self.back[begins] + (ends - begins).astype(np.uint64))

    def of_length(self, size: int) -> np.ndarray:
        """Of the spans of ``size`` bytes from every place where one fits."""
        return mix((self.upto[size:] - self.upto[:-size]) * self.back[:-size] + np.uint64(size))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of each text's first word (one more entry than texts)."""
    body, starts = utf8(texts)
    body = _LOWER[body] if lower else body
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = ~WHITE[body]
    first_byte = np.zeros(len(body) + 1, bool)
    first_byte[starts] = True
    begins = inside[1:] & (~inside[:-1] | first_byte)
    ends = inside[:-1] & (~inside[1:] | first_byte)
    before = np.concatenate([[0], np.cumsum(begins[:-1])])
    return SpanHashes(body).of(np.flatnonzero(begins), np.flatnonzero(ends)), before[starts]


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the number of its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n, h = len(words) - size + 1, np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + words[i : i + n]
    crosses = np.zeros(len(words) + size, bool)
    for i in range(1, size):
        crosses[np.maximum(first - i, 0)] |= first >= i
    at = np.flatnonzero(~crosses[:n])
    return mix(h[at]), at
