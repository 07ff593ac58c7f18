"""Sequences of words as arrays of numbers: hashes of windows and equality of stretches."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PRIMES = ((2_147_483_629, 1_000_003), (2_147_483_587, 998_244_353))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, for words hashed to 64 bits."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length if len(hashes) else 0):
        hashes *= np.uint64(_BASE)
        hashes += words[k:k + len(hashes)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    span = 1
    while span < width and len(values):
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values


class Comparison:
    """Equality of any two stretches of a sequence in constant time, by hashes of 62 bits."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in _PRIMES:
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                step = np.uint64(pow(base, len(power), prime))
                power = np.append(power, power * step % np.uint64(prime))
            terms = words.astype(np.uint64) % np.uint64(prime) * power[:len(words)] % np.uint64(prime)
            self.tables.append((np.uint64(prime), power, np.append(np.uint64(0), np.cumsum(terms))))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` on equal those from ``b`` on, for ``a <= b``."""
        same = np.ones(len(a), bool)
        for prime, power, sums in self.tables:
            left = (sums[a + length] - sums[a]) % prime * power[b - a] % prime
            same &= left == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, or before them, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle, b - middle, middle) if back else self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low
