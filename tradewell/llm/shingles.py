"""Word shingles of texts as 64-bit hashes, and minima of them under many orders."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: A-Z become a-z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words of UTF-8 ``text``, sorted.

    Words are separated by white space, A-Z count as a-z.  Fewer words are one
    shingle as a whole; a text without words has none.
    """
    found = text.translate(LOWER).split()
    words = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(width, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - n + 1 + k]
        out ^= out >> np.uint64(32)
    return np.unique(mixed(out))


def minima(shingles: np.ndarray, orders: int) -> np.ndarray:
    """The smallest shingle under each of ``orders`` different orders, as 32-bit hashes."""
    factors = mixed(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full(orders, 0xFFFFFFFF, np.uint64)
    for part in np.array_split(shingles, len(shingles) // 512 + 1):
        out = np.minimum(out, (part[None, :] * factors[:, None]).min(axis=1) >> np.uint64(32))
    return out
