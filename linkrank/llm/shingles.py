"""Hashed word shingles of whole texts, computed for many texts at once.

Words are runs of characters other than blanks, with A-Z lower-cased. A word's hash
comes from the running sum of its bytes' values times powers of an odd number, so all
words of a batch are hashed by array operations. A shingle's hash mixes the hashes of
its words to 64 bits.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer text is hashed alone.
BYTES_AT_ONCE = 250_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
# Blanks become spaces and capitals lower-case.
_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.uint64]:
    """Powers 0 to ``n`` of the base, and the inverse of the last."""
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers), np.uint64(pow(pow(_BASE, n, 2**64), -1, 2**64))


def _word_hashes(data: bytes, bare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of all words in texts that end in a blank."""
    raw = np.frombuffer(data.translate(_FOLD), np.uint8)
    inside = raw != 32
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends = np.flatnonzero(~inside & np.concatenate([[False], inside[:-1]]))
    n = -(-len(raw) // BYTES_AT_ONCE) * BYTES_AT_ONCE
    powers, inverse = _powers(n)
    sums = _BYTES[raw]
    sums *= powers[:len(raw)]
    np.cumsum(sums, out=sums)
    first = starts
    if bare:
        # From a word's first byte that is no punctuation to its last; without any, it is empty.
        solid = np.flatnonzero(inside & ~_PUNCTUATION[raw])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        solid = np.append(solid, 0)
        first, ends = np.where(b > a, solid[a], starts), np.where(b > a, solid[b - 1] + 1, starts)
    # A word's sum ends before the blank at its end; shift all words to the same power.
    hashes = sums[ends - 1] - np.where(first > 0, sums[first - 1], np.uint64(0))
    return mix(hashes * powers[n - first] * inverse), starts


def word_hashes(texts: pa.Array, bare: bool = False) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; null counts as empty.

    ``bare`` leaves out ASCII punctuation at the edges of words; a word of nothing else has hash 0.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        some = texts[a:b].to_pylist()
        if some:
            hashes, starts = _word_hashes(b" ".join([*some, b""]), bare)
            ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in some]))
            yield from np.split(hashes, ends[:-1])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = words[:n].copy()
    for k in range(1, width):
        out = mix(out + np.uint64(k)) + words[k:k + n]
    return mix(out)
