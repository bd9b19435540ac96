"""Minimal perfect hash from distinct 64-bit keys to 0..n-1, without the keys.

Keys are hashed into a bit array of twice their number. Keys alone at their
position set its bit; the rest go on to a further, smaller array. A key's slot is
the number of bits set before its own. That number is stored for every 64 bits, so a
look-up reads a few bytes in constant expected time. A stored fingerprint per slot tells foreign keys apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijective mix of 64-bit keys, another one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class KeyIndex:
    sizes: np.ndarray  # bits in each array
    bits: np.ndarray  # all arrays' bits in words of 64, the first bit highest
    ranks: np.ndarray  # bits set before each word
    fingerprints: np.ndarray  # by slot

    @staticmethod
    def build(keys: np.ndarray) -> KeyIndex:
        """``keys`` are distinct signed 64-bit integers."""
        left, sizes, arrays = keys.view(np.uint64), [], []
        while len(left):
            size = 2 * len(left) + 6 & ~7
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone))
            left = left[~alone[at]]
        packed = b"".join(x.tobytes() for x in arrays)
        bits = np.frombuffer(packed + bytes(-len(packed) % 8), ">u8").astype(np.uint64)
        set_bits = np.bitwise_count(bits).astype(np.int64)
        index = KeyIndex(np.array(sizes, np.int64), bits, np.cumsum(set_bits) - set_bits, np.zeros(len(keys), np.uint32))
        index.fingerprints[index._slots(keys)] = _fingerprints(keys.view(np.uint64))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        slots, open_, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = first + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            upto = self.bits[at >> 6] >> (63 - (at & 63)).astype(np.uint64)  # the word up to the key's own bit
            hit = upto & np.uint64(1) == 1
            slots[open_[hit]] = self.ranks[at[hit] >> 6] + np.bitwise_count(upto[hit]) - 1
            open_, first = open_[~hit], first + size
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys that the index wasn't built from (but for one in four thousand million)."""
        slots = self._slots(keys)
        if len(self.fingerprints):
            slots[self.fingerprints[slots] != _fingerprints(keys.view(np.uint64))] = -1
        return slots
