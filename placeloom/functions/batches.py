"""Rows made in Python workers, handed to Spark in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 8 << 20
BATCH_ROWS = 4096


def _size(value) -> int:
    """About what a value takes in memory, which for short texts and lists is mostly the object itself."""
    if isinstance(value, (str, bytes)):
        return 48 + len(value)
    if isinstance(value, (list, tuple)):
        return 64 + 8 * len(value) + sum(map(_size, value))
    return 8


def row_batches(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = BATCH_BYTES, most_rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows`` that end once these take about ``most_bytes`` as Python objects, or ``most_rows`` rows.

    A row is never split, so only a row that is larger by itself makes a larger batch.
    """
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += _size(row)
        if size >= most_bytes or len(waiting) >= most_rows:
            yield _batch(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, type=f.type) for column, f in zip(zip(*rows), schema)], schema=schema)
