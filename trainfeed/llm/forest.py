"""MinHash LSH forest computations, vectorized over a batch of texts.

Each text has one label per tree, made up of one MinHash digit per level. The sorted labels form the
leaves of a prefix trie, and two texts with Jaccard similarity ``s`` share a ``d``-digit prefix with
probability ``s ** d``. See Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search"
(2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trainfeed.llm.words import Words, run_indices, concat_ranges

DIGIT_DTYPE = np.dtype(">u2")

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` tries with ``height`` levels, over ``shingle_words``-word shingles."""

    shingle_words: int = 5
    trees: int = 24
    height: int = 8
    seed: int = 0

    @property
    def label_bytes(self) -> int:
        """The size in bytes of a single tree's label."""
        return self.height * DIGIT_DTYPE.itemsize

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the number of shingles per text.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        return words.hash_words(starts, starts + np.repeat(widths, counts)), counts

    def labels(self, words: Words) -> np.ndarray:
        """Return MinHash digits indexed by text, tree and level. Texts without words get zeros."""
        hashes, counts = self.shingles(words)
        values = hashes.astype(np.uint32)
        starts = (np.cumsum(counts) - counts)[counts > 0]
        digits = np.zeros((self.trees * self.height, len(counts)), DIGIT_DTYPE)
        factors = np.random.SeedSequence(self.seed).generate_state(
            len(digits)
        ) | np.uint32(1)
        if len(values):
            digits[:, counts > 0] = [
                np.minimum.reduceat(values * f, starts) for f in factors
            ]
        return digits.T.reshape(len(counts), self.trees, self.height)

    def depths(self, threshold: float, recall: float) -> list[int]:
        """Return the prefix length, in digits, that must match in each tree.

        Starts from full labels and shortens the prefix one tree at a time, until a pair exactly at
        the threshold matches in some tree with probability at least ``recall``.
        """
        depths = [self.height] * self.trees
        while math.prod(1 - threshold**depth for depth in depths) > 1 - recall:
            if max(depths) == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {recall}"
                )
            depths[depths.index(max(depths))] -= 1
        return depths

    def similarities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix.

        The number of texts must be bounded, and each text must contain at least one word.
        """
        n_texts, (shingle_ids, text_ids) = len(texts), self._shingle_sets(texts)
        sizes = np.bincount(text_ids, minlength=n_texts)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        columns = np.cumsum(np.diff(shingle_ids[is_shared], prepend=-1) > 0) - 1
        text_ids = text_ids[is_shared]

        intersections = np.zeros((n_texts, n_texts))
        chunk_size = _MATRIX_CELLS // n_texts
        for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes)
        return intersections / (sizes[:, None] + sizes - intersections)

    def similarities_to(self, pivot: int, texts: Sequence[str]) -> np.ndarray:
        """Return row ``pivot`` of ``similarities`` without computing the full matrix."""
        shingle_ids, text_ids = self._shingle_sets(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        intersections = np.bincount(
            text_ids, np.isin(shingle_ids, shingle_ids[text_ids == pivot]), len(texts)
        )
        return intersections / (sizes[pivot] + sizes - intersections)

    def _shingle_sets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle id, text index) pairs as two parallel arrays."""
        hashes, counts = self.shingles(Words(texts))
        pair_keys = np.sort(
            np.unique(hashes, return_inverse=True)[1] * len(texts) + run_indices(counts)
        )
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))


def longest_shared_prefixes(paths: np.ndarray) -> np.ndarray:
    """Return the length of each leaf's longest common prefix with any other leaf.

    ``paths`` must be sorted, so only adjacent leaves need comparing. The first and last leaves may
    have a closer neighbour in another batch, so they are treated as full matches.
    """
    prefix_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(1)
    prefix_lengths = np.pad(prefix_lengths, 1, constant_values=paths.shape[1])
    return np.maximum(prefix_lengths[:-1], prefix_lengths[1:])


def is_first_matching_tree(
    tree: int, labels: np.ndarray, depths: Sequence[int]
) -> np.ndarray:
    """Return a mask of the pairs that match in ``tree`` but no earlier tree, so each counts once."""

    def match_prefixes(tree_index: int) -> np.ndarray:
        prefixes = np.ascontiguousarray(labels[:, tree_index, : depths[tree_index]])
        bucket_ids = np.unique(
            prefixes.view(f"V{prefixes[0].nbytes}").ravel(), return_inverse=True
        )[1]
        return bucket_ids[:, None] == bucket_ids

    pair_mask = match_prefixes(tree) & ~np.eye(len(labels), dtype=bool)
    for earlier_tree in range(tree):
        if not pair_mask.any():
            break
        pair_mask &= ~match_prefixes(earlier_tree)
    return pair_mask
