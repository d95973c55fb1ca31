"""Minimal perfect hashing of 64-bit numbers, and tables of values looked up by it.

A set of n numbers is numbered from 0 to n - 1 without gaps.  On each level every number
picks a bit; those that are alone there set it, the others go on to the next level.  A
number's place is the count of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from yardbook.llm.words import mix

_LEVEL = 0x9E3779B97F4A7C15


def _picks(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    """The bit that each key picks among those of ``words`` 64-bit words."""
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * _LEVEL % 2**64)) % np.uint64(64 * words)


class PerfectHash(NamedTuple):
    """Bits of all levels, as 64-bit words, and the number of words of each level."""

    words: np.ndarray
    levels: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a number outside the set gets any place or -1."""
        ones = np.bitwise_count(self.words).astype(np.int64)
        before = np.cumsum(ones) - ones
        places, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels.tolist()):
            picks = _picks(keys[left], level, words)
            at, bit = start + (picks >> np.uint64(6)).astype(np.int64), picks & np.uint64(63)
            rest = self.words[at] >> bit
            set_ = (rest & np.uint64(1)).astype(bool)
            # Bits are counted from the highest down, so that those before a bit are above it.
            places[left[set_]] = before[at[set_]] + np.bitwise_count(rest[set_]) - 1
            left, start = left[~set_], start + words
        return places


def perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Number the distinct 64-bit ``keys``."""
    levels, left = [], keys
    while len(left):
        words = len(left) // 32 + 1
        picks = _picks(left, len(levels), words).astype(np.int64)
        alone = np.bincount(picks, minlength=64 * words)[picks] == 1
        bits = np.zeros(64 * words, np.uint8)
        bits[picks[alone]] = 1
        levels.append(np.packbits(bits, bitorder="little").view(np.uint64))
        left = left[~alone]
    return PerfectHash(np.concatenate([*levels, np.zeros(0, np.uint64)]), np.array([len(x) for x in levels], np.int64))
