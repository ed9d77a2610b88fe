"""A compressed full-text index over numbers, searched for many patterns at once.

The index holds the last column of the sorted rotations of a sequence as a
wavelet matrix: one bit per symbol and bit of its number, with a running count
every 64 bits.  Backward search narrows the range of rotations that start with a
pattern, one symbol at a time from its end.
"""

from __future__ import annotations

import numpy as np


def sorted_rotations(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all rotations in order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        key = rank * n + np.roll(rank, -length)
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        length *= 2
        if length >= n or new[-1] == n - 1:
            return order


class BitVector:
    """Bits with a fast count of the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, position: np.ndarray) -> np.ndarray:
        word = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Index of a sequence of symbols from 0 to ``size - 1``."""

    def __init__(self, symbols: np.ndarray, size: int):
        # One symbol that occurs nowhere else ends the sequence.
        symbols = np.append(symbols, size)
        self.positions = sorted_rotations(symbols)
        column = symbols[self.positions - 1]
        counts = np.bincount(column, minlength=size + 1)
        self.levels = []
        for bit in range(int(size).bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(size + 1)
        self.start = np.concatenate([[0], np.cumsum(counts)])
        self.shift = self.start[:-1] - self._walk(every, np.zeros_like(every))

    def _walk(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for bit, vector in self.levels:
            ones = vector.ones(position)
            position = np.where(symbol >> bit & 1, vector.zeros + ones, position - ones)
        return position

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``positions`` at which each pattern (one per row) starts."""
        low, high = self.start[patterns[:, -1]], self.start[patterns[:, -1] + 1]
        for k in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, k]
            low, high = (self.shift[symbol] + self._walk(symbol, x) for x in (low, high))
        return low, high
