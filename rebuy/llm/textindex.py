"""FM-index of a sequence of numbers: finds patterns without reading the sequence again."""

from __future__ import annotations

import numpy as np

# Every so many positions one suffix position is stored; the others are found by walking.
SAMPLE = 8


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, length = len(sequence), 1
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - length] = rank[length:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        grown = np.empty(n, np.int64)
        grown[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
        rank, length = grown, length * 2
        if not n or rank[order[-1]] == n - 1:
            return order


class WaveletRanks:
    """Counts of a symbol before any place of a sequence, by one bit of the symbol at a time."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, len(ones) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            place = np.where(up, zeros + ones[place], place - ones[place])
        return place - start


class TextIndex:
    """Index of a sequence whose last number is 0 and stands nowhere else."""

    def __init__(self, sequence: np.ndarray):
        order = suffix_order(sequence)
        self.last = sequence[order - 1]
        self.ranks = WaveletRanks(self.last, max(1, int(sequence.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self.sampled = order % SAMPLE == 0
        self.samples, self.nth = order[self.sampled], np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each pattern (one a row),
        matched from its last number back."""
        # Numbers above the sequence's largest are nowhere in it.
        here = (patterns < len(self.before) - 1).all(1)
        patterns = np.where(here[:, None], patterns, 0)
        low = np.zeros(len(patterns), np.int64)
        high = np.where(here, len(self.last), 0)
        for symbol in patterns.T[::-1]:
            low = self.before[symbol] + self.ranks.rank(symbol, low)
            high = self.before[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffixes given by row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (walking := np.flatnonzero(~self.sampled[rows])).size:
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.samples[self.nth[rows]] + steps
