"""Store feature vectors in the order that workers read them.

Each split is divided into segments, and each shard of a segment has its own files of packed
blocks. The manifest lists these files, so a worker opens only the shards and segments it needs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.scalars import div
from trainfeed.kernels.arrays import buffers
from trainfeed.operators.batching import shard_size
from trainfeed.operators.fitting.blocks import Block, pack_segments, rows_within
from trainfeed.operators.heads import check_head_size
from trainfeed.operators.positions import with_key_offsets
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.sources import folders

SEGMENT_BYTES = 16 << 20
SEGMENTS_PER_TASK = 5

_LAYOUT_COLUMNS = ("split", "lap", "segment", "shard")


class StoredSplit(NamedTuple):
    """Split metadata. Augmented splits store multiple laps, each with a version of every row."""

    n_rows: int = 0
    n_laps: int = 1
    checksum: int = 0


class SegmentRead(NamedTuple):
    """A read of one segment during a given lap (pass over the split)."""

    lap: int
    segment: int

    def stored_as(self, split_info: StoredSplit) -> SegmentRead:
        """Return the stored segment for this read, wrapping around after the last stored lap."""
        return SegmentRead(self.lap % split_info.n_laps, self.segment)


@dataclass(frozen=True)
class Feed:
    """A stored feed. The run that wrote it can use it as a context manager to delete it on exit.

    Reusable across fits, with any worker count that evenly divides ``n_shards``.
    """

    spark: SparkSession
    path: str
    width: int
    n_classes: int
    n_shards: int
    segment_rows: int
    cycles: Mapping[str, StoredSplit]
    files: Mapping[str, Sequence[str]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Feed:
        """Open a fully written feed from this or any other run."""
        manifest = folders.read_manifest(spark, path)
        splits = {
            split: StoredSplit(*values)
            for split, values in manifest.pop("cycles").items()
        }
        return cls(spark, path, cycles=splits, **manifest)

    def __enter__(self) -> Feed:
        return self

    def __exit__(self, *error: object) -> None:
        folders.remove_owned_dir(self.spark, self.path)

    def describe(self) -> str:
        """Return a content fingerprint, used to avoid resuming from another feed's checkpoint."""
        return f"{self.n_classes} classes, {self.width} features, {sorted(self.cycles.items())}"

    def n_segments(self, split: str) -> int:
        """Return the number of segments in one lap of a split."""
        return len(range(0, self.cycles[split].n_rows, self.segment_rows))

    def visits(
        self, split: str, read_range: range, workers: int
    ) -> Iterator[SegmentRead]:
        """Return the segment reads that cover ``read_range`` for all workers, in order."""
        n_rows = self.cycles[split].n_rows
        n_segments = self.n_segments(split)

        def get_segment_index(read_index: int, worker: int) -> int:
            lap, local_pos = divmod(read_index, shard_size(n_rows, worker, workers))
            return lap * n_segments + local_pos * workers // self.segment_rows

        # The first worker has the longest shard and so lags; the last has the shortest and leads.
        first = get_segment_index(read_range[0], 0)
        last = get_segment_index(read_range[-1], workers - 1)
        return (
            SegmentRead(*divmod(index, n_segments)) for index in range(first, last + 1)
        )

    def paths(
        self, split: str, stored_read: SegmentRead, shards: Iterable[int]
    ) -> list[str]:
        """Return the file paths for the given shards of a stored segment."""
        segment_dir = (
            f"split={split}/lap={stored_read.lap}/segment={stored_read.segment}"
        )
        shard_dirs = (f"{segment_dir}/shard={shard}" for shard in shards)
        return [
            f"{self._root}/{subdir}/{name}"
            for subdir in shard_dirs
            for name in self.files.get(subdir, ())
        ]

    @cached_property
    def _root(self) -> str:
        return folders.qualify_path(self.spark, self.path)


@lru_cache(maxsize=4)
def read_blocks(path: str) -> list[Block]:
    """Read a file's blocks. Recent files are cached per worker because small steps reread them."""
    filesystem, location = folders.resolve_arrow_path(path)
    with pq.ParquetFile(location, filesystem=filesystem) as file:
        return list(map(Block.unpack, buffers(file.read(use_threads=False))))


def store_feed(
    numbered: DataFrame,
    width: int,
    n_classes: int,
    n_shards: int = 1,
    segment_bytes: int = SEGMENT_BYTES,
    cache_dir: str | None = None,
    expected: Mapping[str, StoredSplit] | None = None,
) -> Feed:
    """Write a feed from valid rows with ``split``, ``position``, ``label_index`` and ``features``.

    If there is a ``lap`` column, each lap of a split must contain every position. Features are
    stored as float32. If ``expected`` split sizes are given, one task packs each segment.
    """
    offset_df = numbered.withColumns(
        {"key": F.col("position"), "offset": F.col("position")}
    )
    segment_rows = rows_within(segment_bytes, width)
    return _write_feed(
        offset_df, width, n_classes, n_shards, segment_rows, cache_dir, expected
    )


def store_in_key_order(
    df: DataFrame,
    key: str,
    width: int,
    n_classes: int,
    n_shards: int = 1,
    segment_bytes: int = SEGMENT_BYTES,
) -> Feed:
    """Write the training and validation splits as a feed ordered by ``key``. Expects valid rows."""
    train_val_df = df.filter(F.col("split").isin(TRAIN, VAL)).select(
        F.col(key).alias("key"), "split", "label_index", "features"
    )
    segment_rows = rows_within(segment_bytes, width)
    offset_df = with_key_offsets(train_val_df, "key", ["split"], segment_rows)
    return _write_feed(offset_df, width, n_classes, n_shards, segment_rows)


def _assign_segment_tasks(
    cycles: Mapping[str, StoredSplit], segment_rows: int
) -> tuple[int, Column]:
    """Return the task count and a column that assigns each row to its segment's task.

    Hash partitioning assigns more segments to a task as the feed grows, and a task that exchanges
    that much data with its Python worker over TCP can stall.
    """
    n_tasks, task_id = 0, F.lit(0)
    for split, split_info in cycles.items():
        n_segments = math.ceil(split_info.n_rows / segment_rows)
        split_task_id = (
            n_tasks + F.col("lap") * n_segments + div(F.col("offset"), segment_rows)
        )
        task_id = F.when(F.col("split") == split, split_task_id).otherwise(task_id)
        n_tasks += split_info.n_laps * n_segments
    return max(1, n_tasks), task_id.cast("int")


def _write_feed(
    offset_df: DataFrame,
    width: int,
    n_classes: int,
    n_shards: int,
    segment_rows: int,
    cache_dir: str | None = None,
    expected: Mapping[str, StoredSplit] | None = None,
) -> Feed:
    check_head_size(n_classes * (width + 1))
    spark = offset_df.sparkSession
    path = folders.new_dir_path(spark, "feed", cache_dir)
    segment_rows = n_shards * math.ceil(segment_rows / n_shards)
    if "lap" not in offset_df.columns:
        offset_df = offset_df.withColumn("lap", F.lit(0))
    tasks = _assign_segment_tasks(expected, segment_rows) if expected else None
    blocks_df = pack_segments(
        offset_df, ["split", "lap"], width, segment_rows, n_shards, tasks
    )
    stored_df = folders.write_and_read_back(blocks_df, path, *_LAYOUT_COLUMNS)
    files = defaultdict(list)
    for *parents, name in sorted(file.split("/") for file in stored_df.inputFiles()):
        files["/".join(parents[-len(_LAYOUT_COLUMNS) :])].append(name)
    totals_df = stored_df.groupBy("split").agg(
        F.sum("n_rows"), F.max("lap") + 1, F.bit_xor("checksum")
    )
    splits = {TRAIN: StoredSplit(), VAL: StoredSplit()}
    for split, n_stored, n_laps, checksum in totals_df.collect():
        splits[split] = StoredSplit(n_stored // n_laps, n_laps, checksum)
    manifest = {"width": width, "n_classes": n_classes, "n_shards": n_shards}
    manifest |= {"segment_rows": segment_rows, "cycles": splits, "files": dict(files)}
    folders.write_manifest(spark, path, manifest)
    return Feed(spark, path, **manifest)
