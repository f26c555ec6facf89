"""Split incoming Arrow batches into smaller chunks to limit Python worker memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21


def chunk_bounds(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) indices that split strings into chunks of about ``chunk_bytes``, to limit memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        max_offset = (end_offsets[start - 1] if start else 0) + chunk_bytes
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield start, stop
        start = stop


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``column`` data each. An oversized row gets its own slice."""
    for batch in batches:
        for start, stop in chunk_bounds(batch[column], chunk_bytes):
            yield batch[start:stop]
