"""Arrow batches of bounded size for text work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

MAX_ROWS = 500
MAX_BYTES = 8_000_000


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``MAX_ROWS`` rows, cut further while they are large."""
    for batch in batches:
        for start in range(0, batch.num_rows, MAX_ROWS):
            waiting = [batch.slice(start, MAX_ROWS)]
            while waiting:
                part = waiting.pop()
                if part.num_rows > 1 and part.nbytes > MAX_BYTES:
                    half = part.num_rows // 2
                    waiting += [part.slice(half), part.slice(0, half)]
                else:
                    yield part
