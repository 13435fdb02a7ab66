"""Pack labelled feature vectors into binary blocks for repeated reads during training.

Passing a block to a task is a plain copy, whereas Spark converts array columns element by element.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainfeed.functions.scalars import div
from trainfeed.kernels.arrays import to_matrix
from trainfeed.kernels.hashing import hash_rows, mix64
from trainfeed.runtime import map_sorted_groups
from trainfeed.settings import SMALL_ARROW_BATCHES

BLOCK_SCHEMA = (
    "n_rows bigint, checksum bigint, positions binary, labels binary, features binary"
)

# Spark's default batch sizes are thousands of rows, which uses far too much memory for blocks.
STORED_BLOCK_SETTINGS = SMALL_ARROW_BATCHES | {
    "spark.sql.parquet.columnarReaderBatchSize": "4"
}
CACHED_BLOCK_SETTINGS = SMALL_ARROW_BATCHES | {
    "spark.sql.inMemoryColumnarStorage.batchSize": "1"
}

_BLOCK_BYTES = 256 << 10


@dataclass(frozen=True)
class Block:
    """Rows stored as arrays of read-order positions, class labels and features."""

    positions: np.ndarray
    labels: np.ndarray
    features: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, rows: slice | np.ndarray) -> Block:
        return Block(self.positions[rows], self.labels[rows], self.features[rows])

    @classmethod
    def of_rows(
        cls, rows: pa.Table | pa.RecordBatch, width: int, start: int = 0
    ) -> Block:
        """Build a block from ``label_index`` and ``features``, numbering rows from ``start``."""
        return cls(
            np.arange(start, start + len(rows), dtype=np.int64),
            rows["label_index"].to_numpy().astype(np.int32, copy=False),
            to_matrix(rows["features"], width).astype(np.float32, copy=False),
        )

    @classmethod
    def concatenate(cls, blocks: Iterable[Block]) -> Block:
        """Concatenate blocks in the given order."""
        columns = zip(
            *((block.positions, block.labels, block.features) for block in blocks)
        )
        return cls(*map(np.concatenate, columns))

    @classmethod
    def unpack(cls, record: Mapping) -> Block:
        """Deserialise a record produced by ``pack``."""
        labels = np.frombuffer(record["labels"], np.int32)
        features = np.frombuffer(record["features"], np.float32).reshape(
            len(labels), -1
        )
        return cls(np.frombuffer(record["positions"], np.int64), labels, features)

    def pack(self) -> dict:
        """Serialise the block to a record matching ``BLOCK_SCHEMA``.

        Block checksums can be combined with XOR. The result depends on the label and features at
        each position, but not on the block boundaries.
        """
        content_hashes = mix64(hash_rows(self.features) + self.labels.astype(np.uint64))
        row_hashes = mix64(content_hashes + self.positions.astype(np.uint64)).view(
            np.int64
        )
        return {
            "n_rows": len(self),
            "checksum": np.bitwise_xor.reduce(row_hashes),
            "positions": self.positions.tobytes(),
            "labels": self.labels.tobytes(),
            "features": self.features.tobytes(),
        }

    def pieces(self, n_shards: int = 1) -> Iterator[Block]:
        """Split consecutive rows into blocks small enough to pack, each within a single shard."""
        chunk_rows = n_shards * rows_within(_BLOCK_BYTES, self.features.shape[1])
        for start in range(0, len(self), chunk_rows):
            chunk = self[start : start + chunk_rows]
            yield from (
                chunk[offset::n_shards] for offset in range(min(n_shards, len(chunk)))
            )


def rows_within(n_bytes: int, width: int) -> int:
    """Return the number of rows with ``width`` features that fit in ``n_bytes`` (minimum 1)."""
    return max(1, n_bytes // (4 * width + 12))


def reassemble_blocks(pieces: Iterable[Block]) -> Iterator[Block]:
    """Invert ``Block.pieces``, merging unordered pieces into ordered blocks of consecutive rows."""
    interleaved: list[Block] = []
    for piece in sorted(pieces, key=lambda block: block.positions[0]):
        if interleaved and piece.positions[0] > interleaved[0].positions[-1]:
            yield _merge_pieces(interleaved)
            interleaved = []
        interleaved.append(piece)
    if interleaved:
        yield _merge_pieces(interleaved)


def pack_segments(
    rows: DataFrame,
    keys: Sequence[str],
    width: int,
    segment_rows: int,
    n_shards: int = 1,
    tasks: tuple[int, Column] | None = None,
) -> DataFrame:
    """Sort each group of ``keys`` and pack it into blocks by ``segment`` and ``shard``.

    Requires ``label_index``, ``features``, a sort ``key`` and the bucket ``offset`` (see
    ``with_key_offsets``). Whole buckets are grouped up to the segment size, so a single shuffle
    both numbers and packs the rows. For ``tasks``, see ``map_sorted_groups``.
    """

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = None
        for batch in batches:
            position = batch["offset"][0].as_py() if position is None else position
            block = Block.of_rows(batch, width, position)
            group_key = {name: batch[name][0] for name in keys}
            while len(block):
                segment, offset = divmod(position, segment_rows)
                segment_block = block[: segment_rows - offset]
                block = block[segment_rows - offset :]
                position += len(segment_block)
                for piece in segment_block.pieces(n_shards):
                    partition = {
                        "segment": segment,
                        "shard": np.int32(piece.positions[0] % n_shards),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [group_key | partition | piece.pack()]
                    )

    bucket_group = div(F.col("offset"), segment_rows).alias("gathering")
    input_df = rows.select(
        *keys, bucket_group, "offset", "key", "label_index", "features"
    )
    block_fields = StructType.fromDDL(f"segment bigint, shard int, {BLOCK_SCHEMA}")
    schema = StructType([*(rows.schema[name] for name in keys), *block_fields])
    return map_sorted_groups(
        input_df, [*keys, "gathering"], "key", pack_group, schema, tasks
    )


def _merge_pieces(pieces: list[Block]) -> Block:
    if len(pieces) == 1:
        return pieces[0]
    merged = Block.concatenate(pieces)
    return merged[np.argsort(merged.positions)]
