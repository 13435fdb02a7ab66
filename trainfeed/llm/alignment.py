"""Batched Smith-Waterman local alignment of pairs of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_START_BITS = 32
_BATCH_CELLS = 1 << 16


class SequenceSpans(NamedTuple):
    """Sequences stored as spans of a shared array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the selected sequences as the right-padded rows of a matrix."""
        starts = self.starts[indices, None]
        ends = self.ends[indices, None]
        positions = starts + np.arange((ends - starts).max())
        return np.where(
            positions < ends,
            self.words.take(positions, mode="clip"),
            np.uint64(pad_value),
        )


def align(
    items: SequenceSpans, passages: SequenceSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best alignment score and its start and end in ``passages.words``.

    Pairs are batched by similar length. Memory use is one row of each pair's scoring matrix.
    """
    widths = passages.ends - passages.starts
    buckets = np.frexp(items.ends - items.starts)[1] * 64 + np.frexp(widths)[1]
    results = np.zeros((3, len(widths)), np.int64)
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        batch_size = max(1, _BATCH_CELLS // (widths[indices].max() + 1))
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            results[:, batch] = _align_batch(
                items.padded(batch, 0), passages.padded(batch, 1)
            )
    scores, starts, ends = results
    return scores, passages.starts + starts, passages.starts + ends


def _align_batch(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align padded pairs. Cells pack the score (high bits) and start column, so max keeps both."""
    initial_row = np.arange(passages.shape[1] + 1)
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    row = np.tile(initial_row, (len(items), 1))
    best, gaps = row.copy(), initial_row * gap
    for word in items.T:
        diagonal = row[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        np.maximum(diagonal, row[:, 1:] + gap, out=row[:, 1:])
        row = np.maximum.accumulate(np.maximum(row, initial_row) - gaps, axis=1) + gaps
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(1), 1 << _START_BITS)
    return scores, starts, best.argmax(1)
