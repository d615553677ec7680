"""Vectorised 64-bit hashes of byte ranges and of numbers."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of ``x`` over the whole number (splitmix64)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _raised(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2 ** 64."""
    found = np.full(count, base % (1 << 64), np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class Powers:
    """Powers of one base from two small tables, whatever the exponent."""

    BITS = 12
    STEP = 1 << BITS

    def __init__(self, base: int):
        self.jump = pow(base, self.STEP, 1 << 64)
        self.fine = _raised(base, self.STEP)
        self.coarse = _raised(self.jump, 1)

    def _reach(self, end: int) -> None:
        if len(self.coarse) * self.STEP < end:
            self.coarse = _raised(self.jump, 1 + (end - 1) // self.STEP)

    def first(self, count: int) -> np.ndarray:
        self._reach(count)
        return np.outer(self.coarse[:-(-count // self.STEP)], self.fine).reshape(-1)[:count]

    def of(self, exponents: np.ndarray) -> np.ndarray:
        self._reach(int(exponents.max(initial=0)) + 1)
        return self.coarse[exponents >> self.BITS] * self.fine[exponents & (self.STEP - 1)]


FORTH, BACK = Powers(BASE), Powers(pow(BASE, -1, 1 << 64))


class RangeHash:
    """Hashes of any byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        terms = FORTH.first(len(data))
        terms *= BYTES[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per range, equal for equal bytes wherever they lie."""
        return mix((self.sums[end] - self.sums[start]) * BACK.of(start))
