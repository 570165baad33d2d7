"""Order MinHash fingerprints, which follow the edit distance between texts.

A plain MinHash sees only which k-mers a text has.  Here every k-mer carries
the number of its occurrence, each slot takes the few numbered k-mers with the
least hash values, puts them back in text order and hashes that tuple, so
moving passages around changes the fingerprint as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casebook.llm.words import mix, window_hashes

SLOTS = 64
#: k-mers in each tuple.
TUPLE = 2
#: Characters in a k-mer.
KMER = 8

_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(1 << 32, size=SLOTS, dtype=np.uint32)[:, None]
_SCALE = (_RANDOM.integers(1 << 32, size=SLOTS, dtype=np.uint32) | np.uint32(1))[:, None]


def numbered_kmers(text: str, kmer: int = KMER) -> np.ndarray:
    """A hash of each k-mer and of how many equal ones precede it, in text order.

    A text shorter than ``kmer`` is one k-mer, also when it is empty.
    """
    symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    starts = np.arange(max(1, len(symbols) - kmer + 1))
    hashes = window_hashes(symbols, starts, np.minimum(starts + kmer, len(symbols)))
    ranked = np.sort(hashes)
    repeated = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(repeated):
        return mix(hashes)
    again = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes)
    order = again[np.argsort(hashes[again], kind="stable")]
    places = np.arange(len(order))
    new = np.concatenate(([True], hashes[order[1:]] != hashes[order[:-1]]))
    occurrence = np.zeros(len(hashes), dtype=np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix(hashes + occurrence)


def order_minhash(text: str) -> str:
    """Fingerprint of ``text``: 8 hexadecimal digits for each slot."""
    hashes = numbered_kmers(text)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    picked = np.empty((SLOTS, min(TUPLE, len(hashes))), dtype=np.int64)
    step = max(1, (1 << 15) // len(short))  # slots at a time, which bounds the memory for long texts
    room = np.empty((min(step, SLOTS), len(short)), dtype=np.uint32)
    for first in range(0, SLOTS, step):
        slots = slice(first, first + step)
        values = room[:len(_FLIP[slots])]
        np.bitwise_xor(short, _FLIP[slots], out=values)
        np.multiply(values, _SCALE[slots], out=values)
        rows = np.arange(len(values))
        for column in range(picked.shape[1]):
            least = values.argmin(axis=1)
            picked[slots, column] = least
            values[rows, least] = np.iinfo(np.uint32).max
    picked.sort(axis=1)
    combined = np.zeros(SLOTS, dtype=np.uint64)
    for column in range(picked.shape[1]):
        combined = mix(combined + hashes[picked[:, column]])
    return (combined >> np.uint64(32)).astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(order_minhash)


def fingerprint(text: Column) -> Column:
    """Order MinHash fingerprint of each text; NULL counts as empty.

    Equal texts have equal fingerprints.  The empty text has a fingerprint of
    its own that resembles no other text's.
    """
    return _fingerprints(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share, from 0 to 1, of numbered k-mers that two texts have in common and in order.

    A slot agrees when all its ``TUPLE`` k-mers do, so the share of equal
    slots is taken to the power ``1 / TUPLE``.
    """
    equal = F.filter(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda slot: F.substr(left, 8 * slot + 1, F.lit(8)) == F.substr(right, 8 * slot + 1, F.lit(8)),
    )
    return F.pow(F.size(equal) / F.lit(SLOTS), F.lit(1 / TUPLE))
