"""Words of texts, and hashes of runs of words computed for a whole batch at once.

Hashes are 64-bit polynomials over the UTF-8 bytes of the words, finished with a mixing
step, so equal runs of words hash alike on every machine. Two different runs of words of one
corpus share a hash with a probability of about n^2 / 2^65 for n distinct runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

U = np.uint64
BYTE_BASE, WORD_BASE = U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F)
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finishing step of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BYTE_BASE)


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown as longer texts need them."""

    def __init__(self, base: np.uint64):
        self.bases = int(base), pow(int(base), -1, 1 << 64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            grown = []
            for base in self.bases:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                grown.append(np.cumprod(steps, dtype=np.uint64))
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


class Words(NamedTuple):
    """The words of some documents: ``bounds[i]:bounds[i + 1]`` are those of document i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


class WordHasher:
    """Splits documents into words and hashes runs of ``k`` consecutive words."""

    def __init__(self, lower: bool = False):
        self.lower = lower
        self.byte_powers, self.word_powers = Powers(BYTE_BASE), Powers(WORD_BASE)

    def words(self, texts: list[bytes]) -> Words:
        data = b"\n".join(texts)
        if self.lower:
            data = data.translate(LOWER)
        raw = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~IS_SPACE[raw]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = self.byte_powers.upto(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        return Words(data, starts, ends, bounds, hashes)

    def runs(self, hashes: np.ndarray, k: int) -> np.ndarray:
        """Hash of each run of k word hashes; entry i covers words i to i + k - 1."""
        n = len(hashes)
        if n < k:
            return np.zeros(0, np.uint64)
        up, down = self.word_powers.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * up[:n], out=sums[1:])
        return mix((sums[k:] - sums[: n - k + 1]) * down[: n - k + 1] + U(k))


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``most`` bytes (a longer document stands alone)."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if size:
        yield first, len(texts)
