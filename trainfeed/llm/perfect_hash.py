"""A minimal perfect hash function that uses about four bits per key.

Each level is a bit array. Collision-free keys set their bit, and colliding keys are rehashed at
the next level. A key's slot is its bit's rank: the number of set bits before it. See Limasset
et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
"""

from __future__ import annotations

from typing import Self

import numpy as np

from trainfeed.kernels.hashing import mix64
from trainfeed.llm.words import HASH_BASE

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
_WORD = np.dtype("<u8")


class PerfectHash:
    """Maps ``n`` distinct unsigned 64-bit keys one-to-one onto slots 0 to ``n - 1``."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self._level_sizes, self._bits = level_sizes, bits
        self._ranks = np.cumsum(bits, dtype=np.int32) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for ``keys``. The result is independent of key order."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        sizes = np.array([len(level) for level in levels], _WORD)
        return cls(sizes, np.concatenate([np.empty(0, bool), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self._level_sizes.tolist()):
            positions = offset + _hash_to_slots(keys[pending], level, size)
            found = self._bits[positions]
            slots[pending[found]] = self._ranks[positions[found]]
            pending, offset = pending[~found], offset + size
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialise the level count, level sizes and bit arrays."""
        header = np.array([len(self._level_sizes), *self._level_sizes.tolist()], _WORD)
        return header.tobytes() + np.packbits(self._bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise the output of ``to_bytes``."""
        n_levels = int(np.frombuffer(data, _WORD, 1)[0])
        header = np.frombuffer(data, _WORD, 1 + n_levels)
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=header.nbytes))
        return cls(header[1:], bits.view(bool))


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * HASH_BASE % 2**64)
    return (mix64(keys + salt) % np.uint64(size)).astype(np.int64)
