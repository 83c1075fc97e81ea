"""Sets of word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP = np.zeros(256, bool)
_GAP[[*range(0x09, 0x0E), 0x20]] = True
# Odd multipliers of the polynomial hashes of bytes within words and of words within shingles.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4F


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all bits depend on all bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


_powers = np.ones((2, 1), np.uint64)


def byte_powers(size: int) -> np.ndarray:
    """The first ``size`` powers of the byte multiplier, and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < size:
        bases = np.array([[_BYTE_BASE], [pow(_BYTE_BASE, -1, 1 << 64)]], np.uint64)
        factors = np.repeat(bases, max(size, 2 * _powers.shape[1]), axis=1)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1)
    return _powers[:, :size]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of byte values, from 0; differences of two, rescaled, hash the bytes between."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * byte_powers(len(values))[0], out=out[1:])
    return out


def _word_values(data: np.ndarray) -> np.ndarray:
    """Hash of each word of a text, in order."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_hashes(BYTE_VALUES[_LOWER[data]])
    return mixed((sums[ends] - sums[starts]) * byte_powers(len(data) + 1)[1][starts])


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.

    Words are runs without ASCII white space; A to Z count as lower case. A text
    with fewer words has one shingle of all of them; without words it has none.
    """
    values = _word_values(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))
    if not len(values):
        return values
    span = min(words, len(values))
    total = np.full(len(values) - span + 1, span, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(span):
            total = total * np.uint64(_WORD_BASE) + values[i:len(values) - span + 1 + i]
    hashes = np.sort(mixed(total))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
