"""Cut texts into runs of byte windows that equal windows elsewhere fall into as well."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAM = 16
PRIME = np.uint64((1 << 61) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: np.ndarray, base: np.uint64 = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of all prefixes of the bytes, and the powers of the base."""
    powers = np.full(len(data) + 1, base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=hashes[1:])
    return hashes, powers


def _times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo ``PRIME`` of numbers below it, put together from halves, as 64 bits don't hold them."""
    half = np.uint64(31)
    low = np.uint64((1 << 31) - 1)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a1 * b0 + a0 * b1
    carried = (middle >> np.uint64(30)) + ((middle & (low >> np.uint64(1))) << half)
    return (np.uint64(2) * a1 * b1 + carried + a0 * b0) % PRIME


def _powers(table: np.ndarray, base: int, n: int) -> np.ndarray:
    """The table of the base's powers, continued to ``n`` of them at least."""
    while len(table) < n:
        table = np.concatenate([table, _times(table, np.uint64(pow(base, len(table), int(PRIME))))])
    return table


class ContentHashes:
    """Polynomial hashes of stretches of text modulo a prime, with a base drawn by the caller.

    Two different stretches of up to n bytes have equal hashes for at most n of the 2^61 bases,
    so whoever doesn't know the base can't write such texts. Modulo 2^64 this wouldn't hold: there,
    some long texts that differ have equal hashes for every base.
    """

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, int(PRIME))
        self._up = self._down = np.ones(1, np.uint64)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._up = _powers(self._up, self._base, len(data))
        self._down = _powers(self._down, self._inverse, len(data))
        letters, total = data.astype(np.uint64) + np.uint64(1), np.zeros(len(starts), np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        for shift in (0, 21, 42):  # sums of 21 bits of each power at a time can't overflow
            part = self._up[: len(data)] >> np.uint64(shift)
            part &= np.uint64((1 << 21) - 1)
            part *= letters
            np.cumsum(part, out=sums[1:])
            found = sums[ends] - sums[starts]
            total += (found << np.uint64(shift)) & PRIME | found >> np.uint64(61 - shift)  # times 2^shift, as 2^61 is 1
        return _times(total % PRIME, self._down[starts])


@dataclass(frozen=True)
class Runs:
    gram: np.ndarray  # the least gram hash of the run's windows
    content: np.ndarray  # a hash of all bytes of the run
    start: np.ndarray  # first byte of its first window
    windows: np.ndarray  # number of windows


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all strings of ``gram`` bytes; those of ``GRAM`` bytes are read as two words, which is faster."""
    if gram != GRAM:
        hashes, _ = prefix_hashes(data)
        back = np.full(len(data) + 1, pow(int(_BASE), -1, 2**64), np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        return _mixed((hashes[gram:] - hashes[:-gram]) * back[: len(data) - gram + 1])
    eight = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    return _mixed(_mixed(eight[: -GRAM + 8]) + eight[GRAM - 8 :])


def window_runs(data: np.ndarray, width: int, contents: ContentHashes, gram: int = GRAM, among: np.ndarray | None = None) -> Runs:
    """Runs of consecutive windows that share their least gram of ``gram`` bytes.

    ``among`` tells for every window whether it counts; runs then hold only windows that do.

    Which gram of a window is least follows from its bytes alone, so equal windows
    always carry the same gram, wherever they are.
    """
    n = len(data) - width + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none)
    least = _gram_hashes(data, gram)
    span, grams = 1, width - gram + 1
    while span < grams:  # minimum over windows of 1, 2, 4, ... grams
        step = min(span, grams - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.r_[True, least[1:] != least[:-1]]
    if among is not None:
        new[1:] |= among[1:] != among[:-1]
    starts = np.flatnonzero(new)
    windows = np.diff(np.r_[starts, n])
    if among is not None:
        starts, windows = starts[among[starts]], windows[among[starts]]
    content = contents.of(data, starts, starts + windows + width - 1)
    return Runs(least[starts].view(np.int64), content.view(np.int64), starts, windows)
