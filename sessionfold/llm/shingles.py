"""Word shingles of texts as sorted 64-bit hashes.

Words are runs of bytes other than blanks and control white space (0x20, 0x09
to 0x0D); letters A to Z count as lower case. A shingle is a run of words; a
text with fewer words is one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np

BLANK = 0x20
# Lower case for A to Z, and one blank for all of them.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else BLANK if 9 <= c <= 13 else c for c in range(256))
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15
HALF = np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, from eight bytes at a time."""
    data = b" " + (text or "").encode("utf-8", "surrogatepass").translate(FOLDED) + b" " * 9
    blank = np.frombuffer(data, np.uint8) == BLANK
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    at, left = edges[0::2], edges[1::2] - edges[0::2]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, own = left.astype(np.uint64), slice(None)
    while len(at):
        part = (hashes[own] ^ (eights[at] & FIRST_BYTES[np.minimum(left, 8)])) * np.uint64(MULTIPLIER)
        hashes[own] = part ^ (part >> HALF)
        longer = np.flatnonzero(left > 8)
        own = longer if isinstance(own, slice) else own[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct shingles of a text."""
    hashes = word_hashes(text)
    n = len(hashes)
    if not n:
        return hashes
    width = min(words, n)
    total = np.full(n - width + 1, np.uint64(width))
    for k in range(width):
        total = (total + hashes[k : n - width + 1 + k]) * np.uint64(MULTIPLIER)
        total ^= total >> HALF
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]
