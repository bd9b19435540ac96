"""Order suffixes by hashes of their beginnings."""

from __future__ import annotations

import numpy as np

from corpuslab.llm.window_runs import prefix_hashes


class Suffixes:
    """Suffixes of a byte array, compared over their first ``width`` bytes.

    How far two suffixes agree is found by binary search over hashes of their
    beginnings, so a comparison takes a logarithmic number of steps.
    """

    def __init__(self, data: np.ndarray, width: int) -> None:
        self.data, self.width = data, width
        self._hashes, self._powers = prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of leading bytes, ``width`` at most, that the suffixes at a and b share."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.width)
        power_a, power_b, hash_a, hash_b = self._powers[a], self._powers[b], self._hashes[a], self._hashes[b]
        for _ in range(self.width.bit_length()):
            middle = (low + high + 1) // 2
            same = (self._hashes[a + middle] - hash_a) * power_b == (self._hashes[b + middle] - hash_b) * power_a
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        n = self.common(a, b)
        at = np.minimum(n, self.width - 1)
        return np.where(n == self.width, or_equal, self.data[a + at] < self.data[b + at])

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether all ``width`` bytes are the same; equal hashes are confirmed byte by byte."""
        same = self.common(a, b) == self.width
        for i in range(self.width):
            same[same] = self.data[a[same] + i] == self.data[b[same] + i]
        return same


def sorted_within(suffixes: Suffixes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of the suffixes at ``starts`` by group, then by their bytes: a merge sort of all groups at once.

    Suffixes are first dealt out by their first eight bytes, as far as the width goes;
    only those that agree there are merged.
    """
    lead = np.zeros(len(starts), np.uint64)
    for i in range(min(8, suffixes.width)):
        lead = lead << np.uint64(8) | suffixes.data[starts + i]
    order = np.lexsort((lead, groups))
    first = np.r_[True, (groups[order][1:] != groups[order][:-1]) | (lead[order][1:] != lead[order][:-1])]
    begins = np.flatnonzero(first)
    sizes = np.diff(np.r_[begins, len(order)])
    begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    step = 1
    while len(open_ := np.flatnonzero(size > step)):
        # Each place looks up how many suffixes of the neighbouring sorted stretch come before its own.
        at = open_ - begin[open_]
        left = at // step % 2 == 0
        pair = begin[open_] + at // (2 * step) * 2 * step
        end = begin[open_] + size[open_]
        low = np.minimum(np.where(left, pair + step, pair), end)
        high = np.minimum(low + step, end)
        other, own = low.copy(), starts[order[open_]]
        while len(search := np.flatnonzero(low < high)):
            middle = (low[search] + high[search]) // 2
            before = suffixes.less(starts[order[middle]], own[search], ~left[search])
            low[search], high[search] = np.where(before, middle + 1, low[search]), np.where(before, high[search], middle)
        place = np.where(left, open_, open_ - step) + low - other
        order[place] = order[open_]
        step *= 2
    return order
