"""Pack tokenised documents into fixed-length context windows with little padding.

Documents are tokenised once and checkpointed as pieces of at most one window each. Only the
histogram of piece lengths is collected to the driver, to plan which lengths share a window (see
``packing_plan``). Each piece is then assigned a window by its rank among pieces of the same size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.llm import frames, tokens
from trainfeed.llm.packing_plan import WindowRun, plan_windows
from trainfeed.llm.words import run_indices, concat_ranges
from trainfeed.operators.positions import BUCKET_ROWS, number_randomly
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "size long, first_rank long, end_rank long, per_window long, first_sequence long"
)
# Piece lengths can be heavily skewed, so even a small corpus is ranked in this many buckets.
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class PackingResult:
    """Checkpointed document pieces and the plan for packing them into windows."""

    pieces: DataFrame
    runs: Sequence[WindowRun]
    window: int
    seed: int

    @property
    def n_sequences(self) -> int:
        """The number of packed sequences."""
        return sum(run.repeats for run in self.runs)

    def placed(self, payload: Column) -> DataFrame:
        """Return one row per piece with its ``sequence_id`` and ``offset``, contiguous from 0.

        ``start`` is the piece's token offset in its document, and ``doc_tokens`` is the document's
        token count. The ``payload`` column is computed from the piece's ``ids`` (little-endian
        unsigned 32-bit integers) before any shuffle.
        """
        metadata_cols = ["doc_id", "start", "length", "doc_tokens"]
        pieces = self.pieces.select(
            *metadata_cols, "size", "piece_key", payload.alias("payload")
        )
        n_pieces = sum(len(run.sizes) * run.repeats for run in self.runs)
        bucket_rows = min(BUCKET_ROWS, n_pieces // _MIN_BUCKETS + 1)
        ranked = number_randomly(
            pieces, "piece_key", self.seed, ["size"], n_pieces, bucket_rows
        )
        # Safe to broadcast: the slot count is bounded by (window / grain)^2 for any corpus size.
        slots = F.broadcast(
            create_local_dataframe(
                pieces.sparkSession, _assign_slots(self.runs), _SLOT_SCHEMA
            )
        )
        sequence_id = F.expr("first_sequence + (position - first_rank) div per_window")
        window_spec = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "position"
        )
        offset = F.sum("length").over(window_spec) - F.col("length")
        return (
            ranked.join(slots, "size")
            .filter("position >= first_rank AND position < end_rank")
            .withColumn("sequence_id", sequence_id)
            .select(*metadata_cols, "sequence_id", offset.alias("offset"), "payload")
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per window: padded ``ids``, ``n_tokens`` before padding, and ``pieces``.

        The piece offsets give the boundaries needed to build an attention mask.
        """
        piece = F.struct("offset", "length", "doc_id", "start", "payload")
        by_sequence = self.placed(F.col("ids")).groupBy("sequence_id")
        grouped = by_sequence.agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("all"),
        )
        ids = F.aggregate(
            "all", F.lit(b""), lambda acc, piece: F.concat(acc, piece["payload"])
        )
        padding = F.lit(np.array(pad_id, tokens.ID_TYPE).tobytes())
        return grouped.select(
            "sequence_id",
            F.rpad(ids, self.window * tokens.ID_TYPE.itemsize, padding).alias("ids"),
            "n_tokens",
            F.transform("all", lambda piece: piece.dropFields("payload")).alias(
                "pieces"
            ),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    grain: int = 8,
    seed: int = 0,
) -> PackingResult:
    """Tokenise each document, append ``end_id``, and assign every token to exactly one window.

    Only documents longer than a window are split, into full windows and a remainder. For planning,
    lengths are rounded up to multiples of ``grain`` and combined up to ``depth`` at a time. The
    layout is deterministic for given rows and ``seed``, regardless of row order or partitioning.

    Null or empty text encodes to just ``end_id``. Every row is packed, including those with null
    or duplicate IDs. Other columns are ignored, and empty input produces no windows.
    """
    if min(window, depth, grain) < 1 or window % grain:
        raise ValueError(
            "window, depth and grain must be positive, and grain must divide window"
        )
    vocabulary = tokens.broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_offsets = tokens.get_encoder(vocabulary.value).encode(
                batch["text"], end_id
            )
            doc_lengths = np.diff(doc_offsets)
            n_pieces = -(-doc_lengths // window)
            doc_idx = run_indices(n_pieces)
            start = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * window
            piece_offsets = np.append(doc_offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": tokens.ids_to_binary(ids, piece_offsets),
                }
            )

    pieces = frames.map_texts(
        frames.select_texts(docs), encode_and_split, _PIECE_SCHEMA, tokens.BATCH_BYTES
    ).withColumns(
        {
            "size": F.ceil(F.col("length") / grain),
            "piece_key": F.xxhash64("doc_id", "start", "ids"),
        }
    )
    pieces = folders.checkpoint_table(pieces, "pieces")
    histogram = np.zeros(window // grain + 1, np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        histogram[size] = count
    return PackingResult(pieces, plan_windows(histogram, depth), window, seed)


def _assign_slots(runs: Sequence[WindowRun]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each run and size."""
    next_rank, first_sequence = Counter(), 0
    for run in runs:
        for size, per_window in Counter(run.sizes).items():
            end_rank = next_rank[size] + per_window * run.repeats
            yield size, next_rank[size], end_rank, per_window, first_sequence
            next_rank[size] = end_rank
        first_sequence += run.repeats
