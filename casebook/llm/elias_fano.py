"""Elias-Fano coding: an ascending list of integers in close to the least possible space."""

from __future__ import annotations

import numpy as np

#: One position of the upper bits is stored for every so many values.
SAMPLE = 256


class EliasFano:
    """``count`` ascending integers below ``bound``, readable one by one.

    The lowest ``width`` bits of each value lie side by side in ``low``.  The
    rest is a bit vector with the i-th one bit at ``(value >> width) + i``;
    ``samples`` holds the position of every 256th one, so :meth:`select`
    looks at a short piece of the vector only.  About 2 + log2(bound / count)
    bits are used per value, against 64 in a plain table of offsets.
    """

    def __init__(self, count: int, width: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.width = count, width
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray, bound: int) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        width = max(0, (bound // max(1, count)).bit_length() - 1)
        low_bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(count)
        upper = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        upper[ones] = 1
        return cls(count, width, np.packbits(low_bits.astype(np.uint8)).tobytes(),
                   np.packbits(upper).tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.width:
            return np.zeros(last - first, dtype=np.int64)
        start, end = first * self.width, last * self.width
        packed = np.frombuffer(self.low, dtype=np.uint8)[start // 8:-(-end // 8)]
        bits = np.unpackbits(packed)[start % 8:start % 8 + end - start]
        return bits.reshape(-1, self.width).astype(np.int64) @ (1 << np.arange(self.width))

    def select(self, index: int) -> int:
        """The value at ``index``."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        samples = np.frombuffer(self.samples, dtype="<u4")
        block = index // SAMPLE
        start = int(samples[block])
        end = int(samples[block + 1]) + 1 if block + 1 < len(samples) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, dtype=np.uint8)[start // 8:-(-end // 8)])
        one = np.flatnonzero(bits[start % 8:])[index % SAMPLE] + start
        return int((one - index) << self.width) + int(self._low(index, index + 1)[0])

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8)))
        return ((ones - np.arange(self.count)) << self.width) + self._low(0, self.count)
