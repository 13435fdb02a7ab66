"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trainfeed.sources import folders

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 1 << 20

_CACHED_WORDS = 600_000
_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 1024

# Normalizers and pre-tokenizers for which no token crosses an offset from `_find_split_points`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
_IS_NON_SPACE_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. A path without a scheme is treated as local."""
    content = (
        folders.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()
    )
    return spark.sparkContext.broadcast(content.decode())


@lru_cache(maxsize=1)
def get_encoder(vocabulary: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Tokenizer wrapper that caches token ids so each frequent word is tokenized only once.

    This is exact for tokenizers that split into words before merging. Others receive whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_words(json.loads(vocabulary))
        self._known = _WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        word_offsets = text_offsets
        if self._by_words and text_offsets[-1] > text_offsets[0]:
            split_points = (
                _find_split_points(
                    np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
                )
                + text_offsets[0]
            )
            word_offsets = np.insert(
                split_points, np.searchsorted(split_points, text_offsets), text_offsets
            )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        )
        dict_array = words.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        _, id_offsets, id_data = encoded.buffers()
        starts = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        starts = starts // ID_TYPE.itemsize
        ids = np.frombuffer(id_data, ID_TYPE, starts[-1])
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        is_cached, cached_ids = self._known.find(distinct_words, hashes)
        new_ids = pa.array(self._ask(words[~is_cached].tolist()), pa.large_binary())
        self._known.add(distinct_words.filter(~is_cached), hashes[~is_cached], new_ids)
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _ask(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


class _WordCache:
    """Cache of token ids for short words, in flat arrays that use far less memory than a dict.

    Lookups search the sorted hashes and then compare the word, so a collision is only a cache miss.
    """

    def __init__(self):
        # A sentinel row that matches no word ensures every lookup resolves to a valid index.
        self._words = pa.nulls(1, pa.string())
        self._ids = pa.nulls(1, pa.binary())
        self._uses = np.zeros(1, np.int32)
        self._hashes = np.zeros(1, np.int64)
        self._rows = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._rows)

    def find(self, words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Look up distinct words, returning a cache-hit mask and the token ids of the hits."""
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        rows[order] = self._rows.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_match = pc.equal(self._words.take(rows).cast(words.type), words)
        is_cached = is_match.fill_null(False).to_numpy(zero_copy_only=False)
        self._uses[rows[is_cached]] += 1
        return is_cached, self._ids.take(rows[is_cached]).cast(pa.large_binary())

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache new words within the length limit. When full, evict the least used quarter."""
        new_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _CACHED_WORD_BYTES
        )
        new_indices = new_indices[np.argsort(hashes[new_indices])]
        insert_positions = np.searchsorted(self._hashes, hashes[new_indices])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[new_indices])
        self._rows = np.insert(
            self._rows, insert_positions, len(self) + np.arange(len(new_indices))
        )
        self._uses = np.pad(self._uses, (0, len(new_indices)))
        self._words = pa.concat_arrays(
            [self._words, words.take(new_indices).cast(pa.string())]
        )
        self._ids = pa.concat_arrays(
            [self._ids, ids.take(new_indices).cast(pa.binary())]
        )
        if len(self) > _CACHED_WORDS:
            self._keep_most_used(_CACHED_WORDS * 3 // 4)

    def _keep_most_used(self, count: int) -> None:
        """Keep the most used entries (newest on ties); halve counts to adapt to a new language."""
        keep_mask = np.zeros(len(self), bool)
        keep_mask[np.argsort(self._uses, kind="stable")[-count:]] = True
        hash_mask = keep_mask[self._rows]
        new_row_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[hash_mask],
            new_row_ids[self._rows[hash_mask]],
        )
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] // 2


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces before a visible character, and periods or commas after a-z."""
    prev_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    candidates = np.flatnonzero(
        (current_bytes == ord(" "))
        | (current_bytes == ord("."))
        | (current_bytes == ord(","))
    )
    follows_letter = (prev_bytes[candidates] >= ord("a")) & (
        prev_bytes[candidates] <= ord("z")
    )
    can_split = np.where(
        current_bytes[candidates] == ord(" "),
        _IS_NON_SPACE_START_BYTE[next_bytes[candidates]],
        follows_letter,
    )
    return candidates[can_split] + 1


def _splits_at_words(settings: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps(settings.get("pre_tokenizer"), "pretokenizers")
    other_steps = (
        get_steps(settings.get("normalizer"), "normalizers") + pre_tokenizers[1:]
    )
    added_tokens = settings.get("added_tokens") or []
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _NEUTRAL_STEPS) for step in other_steps)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" .,") for token in added_tokens)
    )
