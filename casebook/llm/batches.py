"""Arrow batches in runs of bounded size, so the memory of a task doesn't grow with the length of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time; one text may exceed it.
TEXT_BYTES = 1 << 21


def text_slices(batches: Iterator[pa.RecordBatch], column: int | str, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs with at most ``most`` bytes in ``column``, or of a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
