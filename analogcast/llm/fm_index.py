"""An FM-index over a sequence of symbols: wavelet-matrix ranks and sampled positions."""

from __future__ import annotations

import numpy as np

from analogcast.llm.suffixes import sorted_suffixes

SAMPLE = 8


class FMIndex:
    """Counts and locates many patterns at once in a sequence of small non-negative integers."""

    def __init__(self, text: np.ndarray, largest: int):
        text = np.r_[text + 1, 0]  # an end below all symbols keeps the steps back in order
        order, _ = sorted_suffixes(text)
        self.size = len(text)
        self.last = text[order - 1]  # the Burrows-Wheeler transform
        self.levels = max(1, (largest + 1).bit_length())
        counts = np.bincount(text, minlength=1 << self.levels)
        self.below = np.r_[0, np.cumsum(counts)][:-1]
        self.ones, self.zeros, symbols = [], [], self.last
        for level in range(self.levels - 1, -1, -1):
            bit = symbols >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bit)])
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.r_[symbols[bit == 0], symbols[bit == 1]]
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the rows of the transform before ``row``."""
        start = np.zeros_like(row)
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = symbol >> (self.levels - 1 - i) & 1
            start, row = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (start, row))
        return row - start

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: rows ``[low, high)`` of the suffixes that begin with each pattern.

        Patterns are the rows of a matrix, flush right, with symbols up to the largest.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        for step in range(1, patterns.shape[1] + 1):
            on = np.flatnonzero((lengths >= step) & (low < high))
            symbol = patterns[on, -step] + 1
            low[on] = self.below[symbol] + self._rank(symbol, low[on])
            high[on] = self.below[symbol] + self._rank(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``, by steps back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[on]]
            rows[on] = self.below[symbol] + self._rank(symbol, rows[on])
            steps[on] += 1
        return self.position[self.sample_at[rows]] + steps
