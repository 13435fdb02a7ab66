"""Hashing of NumPy arrays."""

from __future__ import annotations

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the raw bits of each row of 32-bit values."""
    multipliers = mix64(np.arange(1, matrix.shape[1] + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    return mix64(matrix.view(np.uint32) @ multipliers)
