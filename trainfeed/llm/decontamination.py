"""Find benchmark items in a corpus, even where they were edited or partly reworded.

Every word n-gram of the benchmark is a seed, except boilerplate shared by many of its items.
A scan joins passages to the items they share a seed with, and aligns each candidate pair word by
word. The corpus is never shuffled: the benchmark is broadcast in blocks of bounded size.

Words are lowercased runs of letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.alignment import MATCH, SequenceSpans, align
from trainfeed.llm.words import (
    LETTERS_AND_DIGITS,
    SpanHashes,
    Words,
    merge_spans,
    run_indices,
    concat_ranges,
)
from trainfeed.sources import folders

_MATCH_SCHEMA = (
    "rank long, version long, item_id long, score double, start long, end long"
)
_SCAN_BYTES = 1 << 19
_SEED_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A passage is aligned with an item if they share an n-gram of ``seed_words`` words that is not
    boilerplate. An n-gram is boilerplate if it occurs in more than ``rare_count`` distinct items
    and its combined item and document count exceeds the fraction ``rare_share`` of the corpus. So
    item-specific n-grams remain seeds however often they leaked. If boilerplate covers at least the
    fraction ``threshold`` of an item, as with many variants of one question, that item keeps it.

    An alignment is a match if it scores at least as high as a verbatim copy of the fraction
    ``threshold`` of the item. The equivalent of ``least_words`` verbatim words is always required
    (or all of a shorter item), and ``enough_words`` always suffice.
    """

    seed_words: int = 3
    rare_count: int = 20
    rare_share: float = 0.0002
    threshold: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score for a match, given item lengths in words."""
        min_words = np.minimum(item_lengths, self.least_words)
        return MATCH * np.clip(
            self.threshold * item_lengths, min_words, self.enough_words
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenised benchmark items with an inverted index of their n-grams.

    ``places`` holds one posting per distinct n-gram of each item: the n-gram ID, the item index,
    and the n-gram's first and last position in the item.
    """

    item_ids: pa.Array
    items: SequenceSpans
    ngrams: np.ndarray
    places: np.ndarray
    matching: MatchConfig

    @classmethod
    def of(cls, table: pa.Table, config: MatchConfig) -> Self:
        word_lists = table["words"].combine_chunks()
        n = config.seed_words
        words = word_lists.flatten().to_numpy().view(np.uint64)
        counts = word_lists.value_lengths().to_numpy()
        items = SequenceSpans(words, np.cumsum(counts) - counts, np.cumsum(counts))
        item_idx = run_indices(counts - n + 1)
        ngram_starts = concat_ranges(items.starts, counts - n + 1)
        ngram_ids, ngrams = pd.factorize(
            SpanHashes(words)(ngram_starts, ngram_starts + n)
        )
        positions = pd.Series(ngram_starts - items.starts[item_idx]).groupby(
            [ngram_ids, item_idx]
        )
        postings = positions.agg(["min", "max"]).reset_index().to_numpy(np.int32)
        return cls(table["item_id"].combine_chunks(), items, ngrams, postings, config)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.ngrams)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.searchsorted(self.places[:, 0], np.arange(len(self.ngrams) + 1))

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and ID of each n-gram in the texts that occurs in this block."""
        ngram_starts, hashes = words.ngrams(self.matching.seed_words)
        ngram_ids = self._index.get_indexer(hashes)
        return ngram_starts[ngram_ids >= 0], ngram_ids[ngram_ids >= 0]

    def without_boilerplate(self, boilerplate_mask: np.ndarray) -> Self:
        """Drop the postings of boilerplate n-grams, except in items consisting largely of them."""
        n, (words, starts, ends) = self.matching.seed_words, self.items
        ngram_starts = concat_ranges(starts, ends - starts - n + 1)
        is_boilerplate = boilerplate_mask[
            self._index.get_indexer(SpanHashes(words)(ngram_starts, ngram_starts + n))
        ]
        covered = np.zeros(len(words), np.int64)
        covered[ngram_starts[is_boilerplate, None] + np.arange(n)] = 1
        mostly_boilerplate = np.add.reduceat(
            covered, starts
        ) >= self.matching.threshold * (ends - starts)
        ngram_ids = self.places[:, 0]
        item_idx = self.places[:, 1]
        return replace(
            self,
            places=self.places[
                ~boilerplate_mask[ngram_ids] | mostly_boilerplate[item_idx]
            ],
        )

    def copies(self, words: Words) -> Iterator[pd.DataFrame]:
        """Yield the best alignment of each (text, item) pair that meets the match threshold.

        When there are many seed hits, the items are processed in batches to bound memory use.
        """
        hit_positions, ngram_ids = self.hits(words)
        hit_positions = hit_positions[np.argsort(ngram_ids)]
        unique_ids, counts = np.unique(ngram_ids, return_counts=True)
        offsets = np.cumsum(counts) - counts
        n_postings = self._bounds[unique_ids + 1] - self._bounds[unique_ids]
        postings = self.places[concat_ranges(self._bounds[unique_ids], n_postings)]
        ngram_idx = run_indices(n_postings)
        batch_ids = postings[:, 1] % (counts[ngram_idx].sum() // _SEED_BATCH_SIZE + 1)
        for batch_id in np.unique(batch_ids):
            batch_ngrams = ngram_idx[batch_ids == batch_id]
            seeds = postings[batch_ids == batch_id].repeat(counts[batch_ngrams], axis=0)
            yield self._aligned(
                words,
                hit_positions[
                    concat_ranges(offsets[batch_ngrams], counts[batch_ngrams])
                ],
                seeds,
            )

    def _aligned(
        self, words: Words, hit_positions: np.ndarray, seeds: np.ndarray
    ) -> pd.DataFrame:
        _, item_idx, first_pos, last_pos = seeds.T
        text_idx = words.text_of_word[hit_positions]
        lengths = self.items.ends[item_idx] - self.items.starts[item_idx]

        # Extend each seed to a passage that fits the item plus half its length on either side.
        starts = np.maximum(
            hit_positions - last_pos - lengths // 2, words.bounds[text_idx]
        )
        ends = np.minimum(
            hit_positions - first_pos + lengths + lengths // 2,
            words.bounds[text_idx + 1],
        )
        stride = len(words.hashes) + 1
        item_offsets = item_idx.astype(np.int64) * stride
        starts, inclusive_ends = merge_spans(
            item_offsets + starts, item_offsets + ends - 1
        )
        (item_idx, starts), ends = (
            np.divmod(starts, stride),
            inclusive_ends % stride + 1,
        )

        items = SequenceSpans(
            self.items.words, self.items.starts[item_idx], self.items.ends[item_idx]
        )
        scores, starts, ends = align(items, SequenceSpans(words.hashes, starts, ends))
        lengths = items.ends - items.starts
        is_match = scores >= self.matching.needed_scores(lengths)
        text_idx = words.text_of_word[starts[is_match]]
        matches = pd.DataFrame(
            {
                "text": text_idx,
                "item": item_idx[is_match],
                "score": scores[is_match] / (MATCH * lengths[is_match]),
                "start": words.starts[starts[is_match]] - words.text_starts[text_idx],
                "end": words.ends[ends[is_match] - 1] - words.text_starts[text_idx],
            }
        )
        ranked = matches.sort_values(["score", "start"], ascending=[False, True])
        return ranked.drop_duplicates(["text", "item"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the best ``score`` and ``matches`` for each input row.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A match holds the ``item_id``, a
    ``score`` that is 1 for a full verbatim copy, and the passage's ``start`` and ``end`` in code
    points; if several passages tie for an item, only one is returned. The benchmark's words are
    counted, and it is split into blocks of about ``block_words``. Each block costs one scan of the
    corpus, or two if it may contain boilerplate.

    Null and empty texts, and items shorter than a seed, match nothing. Items are deduplicated.
    Documents with null or duplicate IDs are each evaluated on their own text. Other columns are
    ignored. An empty corpus produces no rows, and an empty benchmark produces no matches.
    """
    match = F.struct("score", "item_id", "start", "end")
    matches_by_doc = (
        _find_matches(docs, benchmark, config, block_words)
        .groupBy("rank", "version")
        .agg(F.sort_array(F.collect_set(match), asc=False).alias("matches"))
    )
    return (
        docs.select("doc_id", *frames.row_key())
        .join(matches_by_doc, ["rank", "version"], "left")
        .select(
            "doc_id",
            F.isnotnull("matches").alias("contaminated"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 1 << 21,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    matched_keys = _find_matches(docs, benchmark, config, block_words).select(
        "rank", "version"
    )
    clean = frames.wrap_with_row_key(docs).join(
        frames.broadcast_if_small(matched_keys), matched_keys.columns, "left_anti"
    )
    return clean.select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_words: int
) -> DataFrame:
    def hash_words(texts: list[str]) -> pa.ListArray:
        words = Words(texts, LETTERS_AND_DIGITS)
        return pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.hashes.view(np.int64)
        )

    spark = docs.sparkSession
    text = frames.text_or_empty().alias("text")
    texts = docs.select(*frames.row_key(), text)
    words = frames.apply_text_udf(spark, hash_words, "array<long>").alias("words")
    with folders.temporary_checkpointer(spark, "benchmark") as checkpoint:
        items = benchmark.select(F.col("item_id").cast("long"), text, words)
        items = checkpoint(items.dropDuplicates(["item_id", "words"]))
        items = items.where(F.size("words") >= config.seed_words)
        distinct_items, items = items.dropDuplicates(["words"]), items.drop("text")
        n_blocks = (
            items.agg(F.sum(F.size("words"))).first()[0] or 0
        ) // block_words + 1
        block_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks))
        blocks = (
            _BenchmarkBlock.of(items.where(block_id == n).toArrow(), config)
            for n in range(n_blocks)
        )
        filtered_blocks = (
            _drop_boilerplate_ngrams(texts, distinct_items, block) for block in blocks
        )
        return reduce(
            DataFrame.union, (_search_block(texts, block) for block in filtered_blocks)
        )


def _drop_boilerplate_ngrams(
    texts: DataFrame, distinct_items: DataFrame, block: _BenchmarkBlock
) -> _BenchmarkBlock:
    """Return the block without boilerplate seeds; ``distinct_items`` covers all blocks."""
    item_counts, _ = _count_document_frequencies(distinct_items, block)
    in_many_items = item_counts > block.matching.rare_count
    if not in_many_items.any():
        return block
    doc_counts, n_documents = _count_document_frequencies(texts, block)
    is_common = doc_counts + item_counts > block.matching.rare_share * n_documents
    return block.without_boilerplate(in_many_items & is_common)


def _count_document_frequencies(
    texts: DataFrame, block: _BenchmarkBlock
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each n-gram in the block, and the total number of texts."""
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
    n_ngrams = len(block.ngrams)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ngrams + 1, np.int64)
        for batch in batches:
            words = Words(batch["text"].to_pylist(), LETTERS_AND_DIGITS)
            hit_positions, ngram_ids = broadcast_block.value.hits(words)
            distinct_pairs = pd.unique(
                words.text_of_word[hit_positions] * len(counts) + ngram_ids
            )
            np.add.at(counts, distinct_pairs % len(counts), 1)
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = frames.map_texts(
        texts.select("text"), count_ngrams, "number long, count long"
    )
    totals = frames.collect_summary(
        partial_counts.groupBy("number").agg(F.sum("count").alias("count"))
    )
    broadcast_block.unpersist()
    counts = np.zeros(n_ngrams + 1, np.int64)
    counts[totals["number"].to_numpy()] = totals["count"].to_numpy()
    return counts[:-1], counts[-1]


def _search_block(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_matches in broadcast_block.value.copies(
                Words(batch["text"].to_pylist(), LETTERS_AND_DIGITS)
            ):
                row_idx = batch_matches["text"].to_numpy()
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(row_idx)
                            for name in ("rank", "version")
                        },
                        "item_id": broadcast_block.value.item_ids.take(
                            batch_matches["item"].to_numpy()
                        ),
                        **{
                            name: batch_matches[name].to_numpy()
                            for name in ("score", "start", "end")
                        },
                    }
                )

    matches = folders.checkpoint_table(
        frames.map_texts(texts, search_partition, _MATCH_SCHEMA, _SCAN_BYTES), "matches"
    )
    broadcast_block.unpersist()
    return matches
