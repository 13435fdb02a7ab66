"""Conversions between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, one row per list. Each list must have ``width`` values."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"every vector must have {width} values")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_lists(rows: np.ndarray | Sequence[np.ndarray]) -> pa.ListArray:
    """Flatten each row into an Arrow list. Rows may differ in shape."""
    if isinstance(rows, np.ndarray):
        sizes = np.full(len(rows), np.prod(rows.shape[1:]))
        values = rows.ravel()
    else:
        sizes = [row.size for row in rows]
        values = np.concatenate([row.ravel() for row in rows])
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def buffers(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Yield each row as a dictionary, with binary values as zero-copy buffers."""
    for row in zip(*batch.columns):
        values = (
            c.as_buffer() if isinstance(c, pa.BinaryScalar) else c.as_py() for c in row
        )
        yield dict(zip(batch.schema.names, values))


def split_on_key_change(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same key."""
    run_ends = {
        end
        for name in key_cols
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    return (batch[start:end] for start, end in pairwise([0, *sorted(run_ends)]))


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to positions where ``valid_mask`` is true, with nulls elsewhere."""
    if valid_mask.all():
        return values
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))
