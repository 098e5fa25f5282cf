"""Order of all suffixes of a sequence, and hashes of its substrings, as numpy arrays."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any substrings of a buffer, from one running sum modulo 2**64."""

    _up = _down = np.zeros(0, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if n > len(Hashes._up):
            Hashes._up, Hashes._down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, x, np.uint64)])
                for x in (_STEP, pow(_STEP, -1, 1 << 64)))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * Hashes._up[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * Hashes._down[:len(self.sums)][start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        return h


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start of every suffix of a sequence of numbers, 0 or greater, in sorted order, and the ranks on the way.

    Suffixes are ranked by their first 4, 8, 16, ... letters until no two are equal. Two
    places agree in ``2**i`` letters where ``levels[i]`` holds the same number for both. The
    end of the sequence sorts below all letters.
    """
    n = len(text)
    bits, place = max(1, n.bit_length()), np.arange(n)
    # Four letters fit in one key, so the first two doublings need no sorting.
    present = np.zeros(int(text.max()) + 1, bool)
    present[text] = True
    key = np.cumsum(present)[text]
    letter, levels, width = int(key.max()).bit_length(), [], 1
    while width < 4 and 2 * letter * width <= 62:
        levels.append(key)
        later = np.zeros(n, np.int64)
        later[:max(0, n - width)] = key[width:]
        key, width = key << letter * width | later, 2 * width
    order = np.argsort(key)
    ranks = np.empty(n, np.int64)
    ranks[order] = np.cumsum(np.r_[0, key[order[1:]] != key[order[:-1]]])
    while True:
        levels.append(ranks.astype(np.int32))
        if ranks[order[-1]] == n - 1:
            return order, levels
        later = np.zeros(n, np.int64)
        later[:max(0, n - width)] = ranks[width:] + 1
        pair = ranks * (n + 1) + later
        if 3 * bits <= 62:  # the place fits beside the pair, and plain sorting is faster
            packed = np.sort(pair << bits | place)
            order, pair = packed & ((1 << bits) - 1), packed >> bits
        else:
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.r_[0, pair[1:] != pair[:-1]])
        width *= 2
