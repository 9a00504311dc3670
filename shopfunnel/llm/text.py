"""Words and shingles of whole texts as numpy arrays of 64-bit hashes.

Words are runs of characters other than space and the control characters 9 to 13.
Hashes depend on the bytes alone, so every task and every run computes the same ones.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits are as good as random."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null gives none."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text, in order."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[codes], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()) + 1, _ODD)
    powers = np.multiply.accumulate(powers)
    letters = codes[inside[1:-1]]
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mixed(np.add.reduceat(_BYTE_CODES[letters] * powers[place], firsts) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles, with A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(utf8(text).lower())
    if not len(hashes):
        return hashes
    span = min(words, len(hashes))
    total = np.full(len(hashes) - span + 1, span, np.uint64)
    for place in range(span):
        total *= _ODD
        total += hashes[place : place + len(total)]
    total = mixed(total)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
