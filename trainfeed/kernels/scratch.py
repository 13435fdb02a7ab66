"""Scratch buffers that are reused across images so they stay in the CPU cache."""

from __future__ import annotations

import numpy as np

_CACHE_LINE_FLOATS = 16


def aligned_zeros(n_rows: int, n_columns: int) -> np.ndarray:
    """Allocate a zero-filled float32 matrix with each row aligned to a cache line."""
    stride = n_columns + -n_columns % _CACHE_LINE_FLOATS
    buffer = np.zeros(n_rows * stride + _CACHE_LINE_FLOATS, np.float32)
    offset = -(buffer.ctypes.data // buffer.itemsize) % _CACHE_LINE_FLOATS
    return buffer[offset : offset + n_rows * stride].reshape(n_rows, stride)[
        :, :n_columns
    ]


def view_rows_as_items(values: np.ndarray) -> np.ndarray:
    """View the contiguous last axis as a single void item, which NumPy copies in one operation."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")
