"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``rows`` rows, to bound memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def record(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """A batch of ``schema`` from one sequence per field."""
    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
