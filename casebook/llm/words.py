"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  White space and the letters A to Z are single
bytes in UTF-8 that never occur inside another character, so words are found,
lower-cased and hashed on the encoded bytes of the whole text at once.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, dtype=np.uint64)] * 2


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = 1 << max(12, (length - 1).bit_length())
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[slot] = np.multiply.accumulate(table)
    return _powers[0][:length], _powers[1][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for each pair of bounds, equal for equal contents."""
    powers, inverse = _power_tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * powers[1:], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, dtype=np.uint8)]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of UTF-8 ``data``, the letters A to Z read as a to z."""
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return window_hashes(_LOWER[np.frombuffer(data, dtype=np.uint8)], starts, ends)


def shingles(data: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(data)
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - width + 1))
    return np.unique(window_hashes(words, starts, np.minimum(starts + width, len(words))))
