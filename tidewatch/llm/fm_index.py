"""An FM-index over sequences of small integers, searched for many phrases at once.

The text is a sequence of symbols from 1 up, cut into runs that each end with a 0; phrases never
reach over a 0.  The index holds the Burrows-Wheeler transform in a wavelet tree, which counts a
symbol in any prefix with one look-up per bit, and the position of every few suffixes.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; each 0 is smaller than all later ones, so ties end there."""
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    step = 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        if step < n:
            ahead[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + np.where(ends, 0, ahead)
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Ranks in a sequence: how often a symbol occurs before a position."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.bits = range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (sequence >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(one))))
            self.zeros.append(len(sequence) - int(self.ones[-1][-1]))
            sequence = np.concatenate((sequence[one == 0], sequence[one == 1]))
        self.first = self._down(np.arange(symbols), np.zeros(symbols, dtype=np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            before = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(symbol, at) - self.first[symbol]


class FMIndex:
    """Index of ``text``, whose symbols lie in 0..symbols-1 and whose last one is 0."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 8):
        order = suffix_order(text)
        self.transform = text[order - 1]
        self.tree = WaveletTree(self.transform, symbols)
        counts = np.bincount(text, minlength=symbols)
        self.before = np.concatenate(([0], np.cumsum(counts)[:-1]))
        # A run's first suffix is always sampled, so that no walk goes back over a 0.
        self.sampled = (order % sample == 0) | (self.transform == 0)
        self.order = np.where(self.sampled, order, -1)[self.sampled]
        self.slot = np.cumsum(self.sampled) - 1

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, at)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase; rows of ``phrases`` are right-aligned."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.transform), dtype=np.int64)
        width = phrases.shape[1]
        for j in range(width):
            live = np.flatnonzero((lengths > j) & (low < high))
            symbol = phrases[live, width - 1 - j]
            low[live], high[live] = self._back(symbol, low[live]), self._back(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the next sampled one."""
        found, steps = np.full(len(rows), -1, dtype=np.int64), 0
        open_, at = np.arange(len(rows)), rows.copy()
        while len(open_):
            done = self.sampled[at]
            found[open_[done]] = self.order[self.slot[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            at = self._back(self.transform[at], at)
            steps += 1
        return found
