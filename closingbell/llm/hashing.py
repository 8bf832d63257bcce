"""Vectorised 64-bit hashes of byte ranges, equal wherever the same bytes stand."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
# A random value per byte, so that the sums below do not follow the bytes' own arithmetic.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            n = max(n + 1, 1 << 16)
            self.up = np.cumprod(np.r_[_U(1), np.full(n, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[_U(1), np.full(n, _INVERSE)], dtype=np.uint64)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A hash of data[start:end] for every pair of bounds."""
    powers.reach(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers.up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * powers.down[starts] + (ends - starts).astype(np.uint64))
