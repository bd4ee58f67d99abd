"""Small helpers for functions that receive and return Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Rows with equal values in the first ``keys`` columns, one batch per group.

    The rows must arrive sorted by those columns, which hold integers. Only one group is held at a
    time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = np.stack([c.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:keys]])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), len(batch)]
        if held and tuple(columns[:, 0]) != last:
            yield _joined(held)
            held = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield _joined(held)
                held = []
        last = tuple(columns[:, -1])
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    """A column of lists of 64-bit integers; unsigned values keep their bits."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat.astype(np.int64)))


def bytes_column(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def bytes_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """The matrix whose rows a binary column without nulls holds."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype).reshape(len(column), -1)
