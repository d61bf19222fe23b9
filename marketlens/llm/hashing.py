"""Hashes of words and of fixed-length substrings for many texts at once.

A block of texts is one numpy array of UTF-8 bytes.  With ``P[i]`` the running
sum of ``byte * BASE**position`` modulo 2**64, the hash of any substring is a
difference of two entries of ``P`` shifted back to position 0, so all words, or
all substrings of one length, are hashed by a few array operations.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: everything in ASCII but letters; bytes of other scripts count as letters
NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[:128] = True
NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for ``i < size``."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class TextBlock:
    """UTF-8 bytes of several texts, one zero byte after each; NULL is empty."""

    def __init__(self, texts: Sequence[str | None], lower: bool = False):
        raw = [(t or "").encode() for t in texts]
        self.sizes = np.array([len(r) for r in raw], np.int64)
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.starts = self.ends - self.sizes
        self.bytes = np.frombuffer(b"\0".join([*raw, b""]), np.uint8)
        folded = LOWER[self.bytes] if lower else self.bytes
        size = 1 << max(12, int(len(folded)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[:len(folded)], out=self._sums[1:])

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and how many words each text has."""
        inside = ~separators[self.bytes]
        inside[self.ends] = False
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.diff(np.searchsorted(starts, self.ends), prepend=0)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each substring; it depends on nothing but the bytes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position on (they may run over a text's end)."""
        n = len(self.bytes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out
