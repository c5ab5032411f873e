"""Hashes of many spans of one array: polynomial ones for any spans, and keyed ones for strings of one length."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


class Rolling:
    def __init__(self, symbols: np.ndarray):
        """``symbols`` are unsigned 64-bit numbers; zero symbols count as nothing."""
        powers = np.multiply.accumulate(np.full(len(symbols) + 1, BASE))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:-1], out=self.sums[1:])
        self.shift = np.multiply.accumulate(np.full(len(symbols) + 1, BACK))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.shift[starts]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * BASE + b)


def string_hashes(data: np.ndarray, length: int, key: int) -> np.ndarray:
    """The hash of every string of ``length`` bytes in ``data``, built from those of half the length.

    Each step mixes all bits, so unlike those of a polynomial, strings of equal hashes can't be
    worked out, least of all for a key drawn at random.
    """
    known = np.random.default_rng(key).integers(0, 1 << 64, 256, np.uint64)[data]
    size, done, result = 1, 0, None
    while True:
        if length & size:
            result = known if result is None else _joined(result[: max(len(known) - done, 0)], known[done:])
            done += size
        if 2 * size > length:
            return result
        known = _joined(known[:-size], known[size:]) if len(known) > size else known[:0]
        size *= 2
