"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, and of about ``size`` bytes or one row, so that work arrays stay small."""
    for batch in batches:
        step = rows if size is None else max(1, min(rows, size * batch.num_rows // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
