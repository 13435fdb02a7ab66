"""Deduplicate text across a corpus by hashing lines or paragraphs.

Each unit is normalised (lowercased, whitespace ignored) and hashed. Digests are grouped over the
whole corpus; the first occurrence in the lowest ``doc_id`` is kept and all others are removed.
Only digests and offsets are grouped; the texts are joined to their duplicate spans at the end.

A passage pasted into the middle of a line shares no line with its source, so the units also
include word windows, selected by hash so that every copy of a passage yields the same windows
(Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). The outermost
duplicate windows are then extended, word by word, for as long as they match their source.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.words import SECOND_HASH_BASE, SpanHashes, Words, merge_spans
from trainfeed.sources import folders

_UNITS_SCHEMA = "rank long, version long, digest long, check int, start int, end int, is_window boolean"
_DOCUMENT_KEYS = ["rank", "version"]
_WORD = re.compile(r"\S+")
_CHARS_PER_WORD = 40
_SPANS_SQL_TYPE = "array<struct<start: int, end: int>>"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class DedupUnits:
    """Configuration for the units of text to deduplicate.

    A unit is a line or, with ``paragraphs``, a block between blank lines, of at least ``min_words``
    words. Shorter ones, such as headings and greetings, recur without having been copied.

    Unless ``passage_words`` is None, every duplicate passage of that many words is also detected,
    wherever it starts. Shorter passages, down to ``window_words`` words, may be detected.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    window_words: int = 32

    def __post_init__(self):
        passage = self.passage_words
        window = self.window_words
        if passage is not None and not 1 < window <= passage < 2 * window:
            raise ValueError(
                "a window must be more than half a passage, and at most a whole one"
            )

    @property
    def spare_words(self) -> int:
        """The maximum number of words a passage can extend beyond its outermost window."""
        return (self.passage_words or self.window_words) - self.window_words

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit's start and end word indices and window flag, sorted by start."""
        starts, ends = words.blocks(2 if self.paragraphs else 1)
        window_starts = (
            starts[:0] if self.passage_words is None else self._windows(words)
        )
        matches_window = (ends - starts == self.window_words) & np.isin(
            starts, window_starts
        )
        is_eligible = (ends - starts >= self.min_words) & ~matches_window
        starts = np.append(window_starts, starts[is_eligible])
        ends = np.append(window_starts + self.window_words, ends[is_eligible])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], order < len(window_starts)

    def _windows(self, words: Words) -> np.ndarray:
        """Return the start of each window that has the minimum hash in some passage."""
        starts, hashes = words.ngrams(self.window_words)
        margin = self.spare_words
        if len(starts) <= margin:
            return starts[:0]
        in_same_text = starts[margin:] - starts[: len(starts) - margin] == margin
        min_hashes = np.where(
            in_same_text, _sliding_reduce(np.minimum, hashes, margin + 1), 0
        )
        return starts[
            _sliding_reduce(np.maximum, np.pad(min_hashes, margin), margin + 1)
            == hashes
        ]


def remove_repeats(docs: DataFrame, units: DedupUnits = DedupUnits()) -> DataFrame:
    """Remove duplicate spans from each document and report what was removed.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_chars`` and
    ``removed``, which lists the spans as 0-based ``start`` and ``end`` code point offsets into the
    original text. Each span includes the whitespace on one side, so the remaining lines stay
    separated. Duplicates within one text are also removed. Units are identified by a 96-bit hash.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and
    get the same result. Other rows sharing an id are ranked by a hash of their text, and null ids
    rank last. Other columns are ignored, and empty input produces no rows.
    """
    removed = F.coalesce("cut.removed", F.array().cast(_SPANS_SQL_TYPE))
    removed_chars = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return _with_removals(docs.select("doc_id", "text"), units).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        removed_chars.cast("long").alias("removed_chars"),
        removed.alias("removed"),
    )


def deduplicate_text(docs: DataFrame, units: DedupUnits = DedupUnits()) -> DataFrame:
    """Deduplicate ``text`` like ``remove_repeats``; keep all columns and drop rows it empties."""
    remaining_df = _with_removals(docs, units).filter("cut.text IS DISTINCT FROM ''")
    return remaining_df.select(
        F.col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def _remaining_text() -> Column:
    return F.coalesce("cut.text", "row.text")


def _with_removals(docs: DataFrame, units: DedupUnits) -> DataFrame:
    """Pair each ``row`` with its ``cut``, null if unchanged. Only affected texts go to the UDF."""

    @F.arrow_udf(f"struct<text: string, removed: {_SPANS_SQL_TYPE}>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(text.as_py(), text_spans.as_py())
                if text_spans.is_valid
                else None
            )
            for text, text_spans in zip(texts, spans)
        ]
        return pa.array(
            results,
            pa.struct([("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]),
        )

    joined_df = frames.wrap_with_row_key(docs).join(
        _find_duplicate_spans(docs, units), _DOCUMENT_KEYS, "left"
    )
    removal = remove_spans_udf(
        F.when(F.isnotnull("spans"), frames.text_or_empty("row.text")), "spans"
    )
    return joined_df.select(
        "row", frames.expand_struct_once(F.struct(removal.alias("cut")))
    )


def _find_duplicate_spans(docs: DataFrame, units: DedupUnits) -> DataFrame:
    """Return the ``spans`` of previously seen units for each document that has any.

    Outermost windows also include the text ``before`` and ``after`` their first occurrence.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_units(batch, units) for batch in batches)

    texts_df = docs.select(*frames.row_key(), frames.text_or_empty().alias("text"))
    position = F.struct(*_DOCUMENT_KEYS, "start", "end")
    hash_keys = ["digest", "check"]
    with folders.temporary_checkpointer(docs.sparkSession, "repeats") as checkpoint:
        units_df = checkpoint(frames.map_texts(texts_df, hash_batches, _UNITS_SCHEMA))
        repeated_digests_df = checkpoint(
            units_df.dropna()
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .select("digest")
        )
        candidates_df = checkpoint(
            frames.join_salted(
                units_df.dropna(), repeated_digests_df, ["digest"], "left_semi"
            )
        )
        first_seen_df = checkpoint(
            candidates_df.groupBy(*hash_keys).agg(F.min(position).alias("source"))
        )
        duplicates_df = frames.join_salted(
            candidates_df, first_seen_df, hash_keys
        ).filter(position > F.col("source"))
        duplicates_df = checkpoint(
            duplicates_df.drop(*hash_keys).withColumn(
                "outermost", _is_outermost_window()
            )
        )
        outermost_df = duplicates_df.filter("outermost")
        context_df = checkpoint(
            _get_source_context(
                texts_df, checkpoint(outermost_df.select("source.*").distinct()), units
            )
        )
        spans_df = (
            frames.join_salted(outermost_df, context_df, ["source"])
            .unionByName(
                duplicates_df.filter("NOT outermost"), allowMissingColumns=True
            )
            .unionByName(units_df.filter("digest IS NULL"), allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(
                F.collect_set(F.struct("start", "end", "before", "after")).alias(
                    "spans"
                )
            )
        )
        return folders.checkpoint_table(spans_df, "repeated-spans")


def _is_outermost_window() -> Column:
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS, "is_window").orderBy("start")
    overlaps_both_sides = (F.lag("end").over(window_spec) > F.col("start")) & (
        F.lead("start").over(window_spec) < F.col("end")
    )
    return F.col("is_window") & ~overlaps_both_sides.eqNullSafe(True)


def _get_source_context(
    texts_df: DataFrame, sources_df: DataFrame, units: DedupUnits
) -> DataFrame:
    """Return context around each source span, sized for ``spare_words``. Texts are space-padded."""
    context_chars = F.lit((units.spare_words + 1) * _CHARS_PER_WORD)
    start = F.col("start")
    padded_text = F.concat(F.lit(" "), "text", F.lit(" "))
    context_df = texts_df.join(
        frames.broadcast_if_small(sources_df), _DOCUMENT_KEYS
    ).select(
        F.struct(*sources_df.columns).alias("source"),
        F.right(F.left(padded_text, start + 1), context_chars).alias("before"),
        F.substr(padded_text, F.col("end") + 2, context_chars).alias("after"),
    )
    return context_df.distinct()


def _hash_units(batch: pa.RecordBatch, units: DedupUnits) -> pa.RecordBatch:
    """Return one row per unit. Duplicates within a text become merged spans with a null digest."""
    words = Words(batch["text"].to_pylist())
    starts, ends, is_window = units.find(words)
    digests = words.hash_words(starts, ends).view(np.int64)
    checksums = SpanHashes(words.hashes, SECOND_HASH_BASE)(starts, ends).astype(
        np.int32
    )
    per_text_keys = digests + words.text_of_word[starts]
    _, first_indices, inverse = np.unique(
        per_text_keys, return_index=True, return_inverse=True
    )
    distance = starts - starts[first_indices[inverse]]
    is_duplicate = distance > 0
    max_extension = np.where(is_window[is_duplicate], units.spare_words, 0)
    duplicate_spans = _extend_matches_within_text(
        words,
        starts[is_duplicate],
        ends[is_duplicate],
        distance[is_duplicate],
        max_extension,
    )
    starts = np.append(starts[~is_duplicate], duplicate_spans[0])
    ends = np.append(ends[~is_duplicate], duplicate_spans[1])
    text_indices = words.text_of_word[starts]

    def filter_and_pad(values: np.ndarray) -> pa.Array:
        first_values = pa.array(values[~is_duplicate])
        return pa.concat_arrays(
            [first_values, pa.nulls(len(duplicate_spans[0]), first_values.type)]
        )

    return pa.record_batch(
        {
            **{name: batch[name].take(text_indices) for name in _DOCUMENT_KEYS},
            "digest": filter_and_pad(digests),
            "check": filter_and_pad(checksums),
            "start": (words.starts[starts] - words.text_starts[text_indices]).astype(
                np.int32
            ),
            "end": (words.ends[ends - 1] - words.text_starts[text_indices]).astype(
                np.int32
            ),
            "is_window": filter_and_pad(is_window),
        }
    )


def _extend_matches_within_text(
    words: Words,
    starts: np.ndarray,
    end: np.ndarray,
    distance: np.ndarray,
    max_extension: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend spans by up to ``max_extension`` words matching those ``distance`` earlier; merge."""
    text_indices = words.text_of_word[starts]
    min_start = np.maximum(
        starts - max_extension, words.bounds[text_indices] + distance
    )
    max_end = np.minimum(end + max_extension, words.bounds[text_indices + 1])

    def matches_source(indices: np.ndarray) -> np.ndarray:
        return words.hashes.take(indices, mode="clip") == words.hashes.take(
            indices - distance, mode="clip"
        )

    for _ in range(max_extension.max(initial=0)):
        starts = starts - ((starts > min_start) & matches_source(starts - 1))
        end = end + ((end < max_end) & matches_source(end))
    return merge_spans(starts, end)


def _extend_span(
    text: str, start: int, end: int, before: str | None, after: str | None
) -> list[int]:
    """Extend a span over whole words that match the context ``before`` and ``after`` its source."""

    def get_common_prefix(
        matches: Iterable[re.Match], source_words: Sequence[str]
    ) -> list[re.Match]:
        pairs = takewhile(
            lambda pair: pair[0][0].lower() == pair[1].lower(),
            zip(matches, source_words),
        )
        return [word for word, _ in pairs]

    if before is not None:
        # Skip the outermost word of the source context, since it may be truncated.
        preceding_words = list(
            _WORD.finditer(text, max(0, start - 2 * len(before)), start)
        )
        for word in get_common_prefix(
            preceding_words[::-1], f"?{before}".split()[:0:-1]
        ):
            if not text[max(0, word.start() - 1) : word.start()].strip():
                start = word.start()
        for word in get_common_prefix(
            _WORD.finditer(text, end), f"{after}?".split()[:-1]
        ):
            end = word.end()
    return [start, end]


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the window size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _remove_spans(text: str, duplicates: Sequence[dict]) -> dict:
    """Remove whole-word spans, keeping the whitespace on whichever side has more line breaks."""
    spans = []
    extended_spans = np.array(
        [_extend_span(text, **duplicate) for duplicate in duplicates]
    )
    for start, end in zip(
        *(offsets.tolist() for offsets in merge_spans(*extended_spans.T))
    ):
        if spans and text[spans[-1][1] : start].isspace():
            spans[-1][1] = end
        else:
            spans.append([start, end])

    segments, removed, cursor = [], [], 0
    for start, end in spans:
        padded_start, padded_end = start, end
        while padded_start and text[padded_start - 1].isspace():
            padded_start -= 1
        while padded_end < len(text) and text[padded_end].isspace():
            padded_end += 1
        if padded_start == 0 or padded_end == len(text):
            start, end = padded_start, padded_end
        elif text.count("\n", padded_start, start) >= text.count("\n", end, padded_end):
            end = padded_end
        else:
            start = padded_start
        segments.append(text[cursor:start])
        removed.append((start, end))
        cursor = end
    return {"text": "".join(segments) + text[cursor:], "removed": removed}
