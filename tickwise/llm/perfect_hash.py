"""Minimal perfect hashing of integer keys that are dealt over slices.

Each slice numbers its own keys. A level gives every key left a bit of its own or, where
keys collide, leaves them to the next level. The number of a key is the count of bits set
before its own, so ``n`` keys have the numbers 0 to ``n - 1`` and cost about four bits each.
Slices are built apart from each other and joined by putting their bits in a row.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickwise.llm.shingles import mixed

#: Bits of a level for each key that it is given.
ROOM = 2
STEP = 0xD1342543DE82EF95


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    salt = np.uint64(STEP * (level + 1) % 2**64)
    return (mixed(keys.astype(np.uint64) + salt) % np.asarray(sizes, np.uint64)).astype(np.int64)


def slice_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, sizes)`` for the distinct ``keys`` of one slice: its bits, and how many each level has."""
    words, sizes, left = [], [], keys
    while len(left):
        size = 64 * -(-ROOM * len(left) // 64)
        at = _places(left, len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, np.uint8)
        bits[at[alone]] = 1
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        sizes.append(size)
        left = left[~alone]
    return np.concatenate(words or [np.zeros(0, np.uint64)]), np.array(sizes, np.int64)


@dataclass
class PerfectHash:
    """The joined slices: ``starts`` and ``sizes`` of levels by slice, and all their bits."""

    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    before: np.ndarray

    @classmethod
    def join(cls, slices: int, parts: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> PerfectHash:
        """The hash over ``(slice, words, sizes)``; keys are numbered in the order of ``parts``."""
        parts = list(parts)
        depth = max((len(s) for _, _, s in parts), default=0)
        starts, sizes, at = np.zeros((depth, slices), np.int64), np.zeros((depth, slices), np.int64), 0
        for number, words, of_levels in parts:
            sizes[: len(of_levels), number] = of_levels
            starts[: len(of_levels), number] = at + np.cumsum(of_levels) - of_levels
            at += 64 * len(words)
        words = np.concatenate([w for _, w, _ in parts] or [np.zeros(0, np.uint64)])
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(starts, sizes, words, np.cumsum(counts) - counts)

    def numbers(self, slices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1. A key that was never given may get any number, so compare it."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(len(self.sizes)):
            sizes = self.sizes[level, slices[left]]
            left, sizes = left[sizes > 0], sizes[sizes > 0]
            at = self.starts[level, slices[left]] + _places(keys[left], level, sizes)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[own] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            found[left[own]] = self.before[at[own] >> 6] + np.bitwise_count(lower)
            left = left[~own]
        return found
