"""Arrow batches of texts in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batches`` with about ``size`` bytes of text each; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        done = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            start = done[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(done, start + size, side="right")))
            yield batch.slice(at, end - at)
            at = end
