"""Split a small batch of texts into words and hash them, using flat NumPy arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np

from trainfeed.kernels.hashing import mix64

# Word character sets, given as Unicode major categories. Whitespace is always excluded.
ANY_CHARACTERS = "LMNPSC"
LETTERS_AND_DIGITS = "LMN"
LETTERS = "LM"

# Odd multipliers for the polynomial hashes.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95

# There are no letters, digits or spaces above this code point, so lookups are clipped to it.
_CODE_POINTS = 0x34000


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


class SpanHashes:
    """Compute the 64-bit hash of any span in constant time, after one pass over the sequence."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        powers, self._inverses = _powers(base, max(19, len(values).bit_length()))
        self._sums = np.empty(len(values) + 1, np.uint64)
        self._sums[0] = 0
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums + ((ends - starts).astype(np.uint64) << np.uint64(32)))


class Words:
    """Offsets and hashes of the lowercased words in a batch of texts.

    The texts are concatenated with newlines around each; ``starts`` and ``ends`` are code point
    offsets into the result. Text ``i`` begins at ``text_starts[i]`` and contains the words from
    ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[str], alphabet: str = ANY_CHARACTERS):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        case_folded = _case_folding_table(alphabet).take(self.codes, mode="clip")
        is_word_char = case_folded != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hash_characters = SpanHashes(case_folded)
        self.hashes = self.hash_characters(self.starts, self.ends)

    @cached_property
    def hash_words(self) -> SpanHashes:
        """A hasher for spans of words that ignores the separators between them."""
        return SpanHashes(self.hashes)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_indices(self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram within a single text."""
        starts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))
        return starts, self.hash_words(starts, starts + n)

    def blocks(self, min_line_breaks: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return block start and end word indices, split at gaps with ``min_line_breaks`` or more."""
        next_word = np.searchsorted(
            self.starts, np.flatnonzero(self.codes == ord("\n"))
        )
        boundaries = np.union1d(
            np.flatnonzero(np.bincount(next_word) >= min_line_breaks), self.bounds
        )
        return boundaries[:-1], boundaries[1:]


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode category of each code point; look up with ``mode="clip"``."""
    return np.array([unicodedata.category(chr(code)) for code in range(_CODE_POINTS)])


@cache
def _case_folding_table(alphabet: str) -> np.ndarray:
    """Map each word character to its lowercase code point plus one, and all others to 0."""
    table = np.arange(1, _CODE_POINTS + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(np.isin(unicode_categories(), ["Lu", "Lt"]))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) + 1 for code in uppercase_codes]
    table[~np.isin(unicode_categories().astype("U1"), list(alphabet))] = 0
    table[[code for code in range(256) if chr(code).isspace()]] = 0
    return table


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of ``base`` and of its inverse, modulo ``2 ** 64``."""
    factors = (base, pow(base, -1, 1 << 64))
    return tuple(
        np.cumprod(np.broadcast_to(np.uint64(factor), 1 << bits)) for factor in factors
    )
