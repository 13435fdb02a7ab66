"""Render canonical turns through a chat template, using only built-in Spark functions.

Python runs only in the audit, to hash conversations too large to fit in one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.operators.positions import number_by_columns
from trainfeed.sources import folders

_TURN_ORDER = ("unplaced", "turn", "role", "text")
_DIGEST_COLUMNS = {"text": "turns_sha256", "masked": "loss_sha256"}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``start``, the role, ``separator``, the text and ``end``.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped by inserting the
    ``escape`` character after their first character, and the escape character itself is doubled.
    This prevents marker injection, and unescaping restores the text exactly.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        markers = (self.start, self.separator, self.end)
        if len(self.escape) != 1 or any(
            len(s) < 2 or self.escape in s for s in self._controls
        ):
            raise ValueError(
                "control strings need two characters, none of them the escape"
            )
        suffixes = {marker[i:] for marker in markers for i in range(1, len(marker))}
        has_overlap = any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        )
        if has_overlap or sum(
            marker in other for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("markers must not contain or overlap one another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Return the text with all control strings escaped."""
        control_patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self._controls
        ]
        pattern = "|".join([re.escape(self.escape), *control_patterns])
        needs_escape = F.array(
            *(text.contains(s) for s in (self.escape, *self._controls))
        )
        replaced = F.regexp_replace(text, pattern, f"$0\\{self.escape}")
        return F.when(F.array_max(needs_escape), replaced).otherwise(text)

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of ``escaped``."""
        restored = F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")
        return F.when(text.contains(self.escape), restored).otherwise(text)

    def render(self, turns: Column, loss_roles: Sequence[str]) -> Column:
        """Render an array of (``role``, ``text``) turns into ``text`` and ``loss_spans``."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escaped(turn["role"]), F.lit(self.separator)
            )
            return F.struct(
                header.alias("header"), self.escaped(turn["text"]).alias("body")
            )

        def concat_turns(rendered: Column) -> Column:
            def build_span(lengths: Column, i: Column) -> Column:
                offset = F.aggregate(
                    F.slice(lengths, 1, i), F.lit(0), lambda acc, n: acc + n
                )
                start = offset + F.length(rendered[i]["header"])
                return F.struct(
                    start.alias("start"), F.length(rendered[i]["body"]).alias("length")
                )

            texts = F.transform(
                rendered, lambda t: F.concat(t["header"], t["body"], F.lit(self.end))
            )
            loss_indices = F.transform(
                turns, lambda turn, i: F.when(turn["role"].isin(*loss_roles), i)
            )
            spans = frames.let(
                F.transform(texts, lambda text: F.length(text)),
                lambda lengths: F.transform(
                    F.array_compact(loss_indices), lambda i: build_span(lengths, i)
                ),
            )
            return F.struct(
                F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return frames.let(F.transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) turns."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.separator, 1)
            role = F.substr(header, F.lit(len(self.start) + 1))
            text = F.substr(turn, F.length(header) + len(self.separator) + 1)
            return frames.let(
                F.transform(F.array(role, text), lambda part: self.unescaped(part)),
                lambda parts: F.struct(parts[0].alias("role"), parts[1].alias("text")),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by a loss mask, unescaped and concatenated with no separator."""
        span_texts = F.transform(
            spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
        )
        return F.array_join(
            F.transform(span_texts, lambda part: self.unescaped(part)), ""
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn`` (any orderable type), ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``n_segments``, the formatted ``text``, and ``loss_spans``:
    the 0-based ``start`` and the ``length``, in code points, of the escaped text of each turn whose
    role is in ``loss_roles``. Conversations are split into one row per ``turns_per_segment`` turns
    so that no row is too large for a task; concatenating the segments gives the full text. Turns
    are counted first, and those of single-segment conversations are then shuffled once.

    Null roles and texts are treated as empty. Null turns sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    prepared = turns.select(
        "conv_id",
        F.isnull("turn").alias("unplaced"),
        "turn",
        frames.text_or_empty("role").alias("role"),
        frames.text_or_empty().alias("text"),
    )
    rendered = frames.expand_struct_once(template.render(F.col("turns"), loss_roles))
    segments = _segment_turns(prepared, turns_per_segment)
    return segments.select("conv_id", "segment", "n_segments", rendered)


def _segment_turns(turns: DataFrame, segment_size: int) -> DataFrame:
    """Collect each segment's sorted ``turns``, numbering long conversations by a global sort."""
    key = F.xxhash64("conv_id")
    counts = turns.groupBy(key.alias("key")).count()
    long_keys = folders.checkpoint_table(
        counts.filter(F.col("count") > segment_size).select("key"), "long-conversations"
    )
    join_args = frames.broadcast_if_small(long_keys), key == F.col("key")
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    short_convs = (
        turns.join(*join_args, "left_anti").groupBy("conv_id").agg(sorted_turns)
    )
    short_convs = short_convs.selectExpr(
        "conv_id", "0L AS segment", "1L AS n_segments", "turns"
    )
    if long_keys.isEmpty():
        return short_convs
    long_conv_turns = turns.join(*join_args, "left_semi").withColumn(
        "name", F.to_json(F.struct("conv_id"))
    )
    by_segment = number_by_columns(long_conv_turns, _TURN_ORDER, ["name"]).groupBy(
        "conv_id",
        F.floor(F.col("position") / segment_size).alias("segment"),
        F.ceil(F.col("group_size") / segment_size).alias("n_segments"),
    )
    return short_convs.union(by_segment.agg(sorted_turns))


def audit_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_row_bytes: int = 0,
) -> DataFrame:
    """Parse formatted segments and hash each conversation for comparison with its source.

    Returns ``n_turns``; ``turns_sha256``, over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask; and ``formatted_chars``.

    Spark's ``sha2`` needs its entire input in one row, so a conversation's segments are
    concatenated only if the texts to hash fit in ``max_row_bytes``. Larger conversations are
    streamed through Python, so there is no limit on conversation length.
    """
    text = F.col("text")
    lines = F.transform(
        template.parse(text),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    masked = template.masked_text(text, F.col("loss_spans"))
    parsed = F.struct(
        lines.alias("lines"), masked.alias("masked"), F.length(text).alias("n")
    )
    segments = formatted.select(
        "conv_id", "segment", "n_segments", frames.expand_struct_once(parsed)
    ).select(
        *("conv_id", "segment", "n_segments", "masked"),
        F.array_join("lines", "").alias("text"),
        F.size("lines").cast("long").alias("n_turns"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.col("n").cast("long").alias("formatted_chars"),
    )
    hashed = segments.withColumns(
        {name: F.sha2(source, 256) for source, name in _DIGEST_COLUMNS.items()}
    )
    multi_segment = segments.filter("n_segments > 1")
    aggregated = (
        _compute_in_row_digests(multi_segment)
        if multi_segment.isEmpty()
        else _digests_by_size(multi_segment, max_row_bytes)
    )
    return hashed.filter("n_segments = 1").select(aggregated.columns).union(aggregated)


def _digests_by_size(segments: DataFrame, max_row_bytes: int) -> DataFrame:
    """Compute digests, streaming only the conversations that exceed ``max_row_bytes``."""
    if not max_row_bytes:
        return _compute_streamed_digests(segments)
    key = F.xxhash64("conv_id")
    n_bytes = sum(F.sum(F.octet_length(source)) for source in _DIGEST_COLUMNS)
    sizes = segments.groupBy(key.alias("key")).agg(n_bytes.alias("n_bytes"))
    oversized = folders.checkpoint_table(
        sizes.filter(F.col("n_bytes") > max_row_bytes), "large-conversations"
    )
    if oversized.isEmpty():
        return _compute_in_row_digests(segments)
    join_args = frames.broadcast_if_small(oversized), key == F.col("key")
    in_row_digests = _compute_in_row_digests(segments.join(*join_args, "left_anti"))
    return in_row_digests.union(
        _compute_streamed_digests(segments.join(*join_args, "left_semi"))
    )


def _compute_in_row_digests(segments: DataFrame) -> DataFrame:
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", *_DIGEST_COLUMNS))
    )
    return _aggregate_by_conversation(
        segments,
        *(
            F.sha2(F.array_join(sorted_segments[source], ""), 256)
            for source in _DIGEST_COLUMNS
        ),
    )


def _compute_streamed_digests(segments: DataFrame) -> DataFrame:
    final_digests = (F.max_by(name, "segment") for name in _DIGEST_COLUMNS.values())
    return _aggregate_by_conversation(_with_running_digests(segments), *final_digests)


def _aggregate_by_conversation(
    segments: DataFrame, turns_sha256: Column, loss_sha256: Column
) -> DataFrame:
    return segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        turns_sha256.alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        loss_sha256.alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _with_running_digests(segments: DataFrame) -> DataFrame:
    """Replace each segment's texts with the digests of its conversation up to the segment's end.

    Spark's ``sha2`` cannot hash incrementally, so the sorted segments stream through ``hashlib``.
    """
    passthrough_schema = segments.drop(*_DIGEST_COLUMNS).schema
    columns = passthrough_schema.names
    schema = f"{passthrough_schema.toDDL()}, turns_sha256 string, loss_sha256 string"

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_conv, hashers = None, {}
        for batch in batches:
            digests = {name: [] for name in _DIGEST_COLUMNS.values()}
            for row in batch.select(["name", *_DIGEST_COLUMNS]).to_pylist():
                if row["name"] != current_conv:
                    current_conv = row["name"]
                    hashers = {source: sha256() for source in _DIGEST_COLUMNS}
                for source, hasher in hashers.items():
                    hasher.update(row[source].encode())
                    digests[_DIGEST_COLUMNS[source]].append(hasher.hexdigest())
            yield pa.record_batch(
                {**{name: batch[name] for name in columns}, **digests}
            )

    keyed = segments.withColumn("name", F.to_json(F.struct("conv_id")))
    sorted_segments = keyed.repartition("name").sortWithinPartitions("name", "segment")
    return frames.map_texts(sorted_segments, hash_partition, schema)
