"""Word shingles of a text as hashed sets, computed with array operations."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

#: Bytes hashed at a time; a longer single word is hashed in one go.
CHUNK = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0d]")
NOT_SPACE = np.array([x != 32 and not 9 <= x <= 13 for x in range(256)])
BASE = 0x9E3779B97F4A7C15
FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(FACTORS[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(FACTORS[1])
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of 0, 1, ... and of 0, -1, ... modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size, np.uint64(b))))) for b in (BASE, pow(BASE, -1, 1 << 64))
    )


def _pieces(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        cut = SPACE.search(data, at + CHUNK)
        end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


def word_hashes(text: str | None, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z and a-z are alike.

    Words are runs of bytes for which ``word_bytes`` is true. It is never so for white space.
    """
    found = [np.zeros(0, np.uint64)]
    for piece in _pieces((text or "").encode()):
        b = np.frombuffer(piece, np.uint8)
        inside = np.concatenate(([False], word_bytes[b], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        value = b + np.uint8(32) * ((b >= 65) & (b <= 90)) + np.uint64(1)
        up, down = _powers(max(1 << 12, 1 << len(b).bit_length()))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(value * up[: len(b)], dtype=np.uint64)))
        found.append(mixed((sums[end] - sums[begin]) * down[begin]))
    return np.concatenate(found)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words has one shingle of all its words; one without words, none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * np.uint64(FACTORS[i % len(FACTORS)] + 2 * (i // len(FACTORS)))
    return np.unique(mixed(total))
