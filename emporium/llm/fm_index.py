"""An FM-index over a sequence of symbols, with searches for many patterns at once.

Symbol 0 separates runs of text and never occurs in a pattern.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(sequence), 1
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - step] = rank[step:] + 1
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """How often a symbol occurs before a position, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for digit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> digit) & 1
            ones = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(bits, out=ones[1:])
            self.levels.append((digit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.bases = self._place(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for digit, ones, zeros in self.levels:
            before = ones[positions]
            positions = np.where((symbols >> digit) & 1, zeros + before, positions - before)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._place(symbols, positions) - self.bases[symbols]


class FMIndex:
    def __init__(self, sequence: np.ndarray, n_symbols: int):
        """``sequence`` starts with a 0 and holds symbols below ``n_symbols``."""
        order = suffix_order(sequence)
        self.last = sequence[order - 1]
        self.tree = WaveletTree(self.last, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_symbols))])
        separators = np.flatnonzero(sequence == 0)
        run = separators[np.searchsorted(separators, order, side="right") - 1]
        #: Every run's first symbol is sampled, so that walking back never crosses a separator.
        self.sampled = np.where((order - run - 1) % SAMPLE_EVERY == 0, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range (first, end) of each pattern; rows are right-aligned."""
        width = patterns.shape[1]
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for i in range(width):
            live = np.flatnonzero((lengths > i) & (low < high))
            symbols = patterns[live, width - 1 - i]
            low[live] = self.smaller[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.smaller[symbols] + self.tree.rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to the next sampled position are counted."""
        found, steps, open_rows = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_rows):
            here = self.sampled[rows]
            done = here >= 0
            found[open_rows[done]] = here[done] + steps
            open_rows, rows = open_rows[~done], rows[~done]
            symbols = self.last[rows]
            rows = self.smaller[symbols] + self.tree.rank(symbols, rows)
            steps += 1
        return found
