"""A compressed set of offsets that finds its n-th member without listing them all.

Offsets are filed by their upper bits. Each 65,536 places share a container of the
smallest fitting kind: runs, a sorted array or a bitmap. Counts of the members before
each container lead to the right one, which then finds the member by itself.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

BITS = 16
BITMAP_BYTES = (1 << BITS) // 8


class Runs:
    """Members in unbroken runs, by first member and count of members before."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.starts, self.before = low[first].tolist(), first.tolist()

    def select(self, n: int) -> int:
        run = bisect_right(self.before, n) - 1
        return self.starts[run] + n - self.before[run]


class Array:
    """Members one by one, in order."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype("<u2")

    def select(self, n: int) -> int:
        return int(self.low[n])


class Bitmap:
    """One bit for each place, with the count of members before every 64 places."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits).reshape(-1, 8)
        self.before = np.r_[0, np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))[:-1]]

    def select(self, n: int) -> int:
        word = int(np.searchsorted(self.before, n, "right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[n - self.before[word]])


def container(low: np.ndarray) -> Runs | Array | Bitmap:
    """The container that stores these places, all below 65,536, in the fewest bytes."""
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1] + 1])
    if 4 * len(first) < min(2 * len(low), BITMAP_BYTES):
        return Runs(low, first)
    return Array(low) if 2 * len(low) <= BITMAP_BYTES else Bitmap(low)


class BoundarySet:
    """A set of offsets, given in ascending order."""

    def __init__(self, offsets: np.ndarray):
        upper = offsets >> BITS
        first = np.flatnonzero(np.r_[True, upper[1:] != upper[:-1]])[:len(offsets)]
        self.size, self.before, self.upper = len(offsets), first.tolist(), upper[first].tolist()
        low = offsets & ((1 << BITS) - 1)
        self.containers = [container(low[a:b]) for a, b in zip(self.before, [*self.before[1:], self.size])]

    def select(self, n: int) -> int:
        """The member with ``n`` others below it."""
        if not 0 <= n < self.size:
            raise IndexError(n)
        at = bisect_right(self.before, n) - 1
        return self.upper[at] << BITS | self.containers[at].select(n - self.before[at])
