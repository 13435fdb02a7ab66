"""Cache datasets by shard and generate each worker's batches directly from the cache.

Rows are shuffled once, at write time. Reading a feed is then a plain scan, with partition pruning
when a single shard is requested. Each task builds the batches that start in its input rows, for
several epochs at once, and reads ahead into the shard's next file to complete the last batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trainfeed.kernels.arrays import split_on_key_change
from trainfeed.operators.batching import BATCH_KEYS, Schedule, assign_shards, shard_size
from trainfeed.operators.positions import (
    BUCKET_ROWS,
    number_in_chunks,
    with_key_offsets,
)
from trainfeed.operators.transforms import BatchTransform, Field
from trainfeed.runtime import map_batches
from trainfeed.sources.cache import CachedDataset, cache_splits, validate_shard

# Epochs within a scan may share per-row work, so longer runs are split into multiple scans.
EPOCHS_PER_SCAN = 10

_KEY_SCHEMA = "split string, epoch int, shard int, step bigint"
_OUTPUT_BATCH_BYTES = 1 << 20


class Batch(NamedTuple):
    """A batch of rows, with each row's lap (pass over the shard) and the laps its scan covers."""

    split: str
    epoch: int
    shard: int
    step: int
    rows: pa.RecordBatch
    laps: np.ndarray
    scanned_laps: range


def cache_shards(
    offset_df: DataFrame,
    order_by: Sequence[Column | str],
    splits: Sequence[str],
    workers: int,
    stretch_rows: int,
    cache_dir: str | None = None,
) -> dict[str, CachedDataset]:
    """Number, shard and cache rows in a single shuffle. Requires the bucket ``offset`` column."""
    sharded_df = assign_shards(
        number_in_chunks(offset_df, ["split"], order_by, stretch_rows), workers
    )
    output_df = sharded_df.drop("position", "group_size", "shard_size")
    return cache_splits(output_df, splits, cache_dir, workers)


def cache_in_key_order(
    df: DataFrame,
    key: str,
    splits: Sequence[str],
    workers: int,
    cache_dir: str | None = None,
    stretch_rows: int = BUCKET_ROWS,
) -> dict[str, CachedDataset]:
    """Shard each split round-robin, ordered by a unique integer key, and cache the result."""
    filtered_df = df.where(F.col("split").isin(*splits))
    offset_df = with_key_offsets(filtered_df, key, ["split"], stretch_rows)
    return cache_shards(offset_df, [key], splits, workers, stretch_rows, cache_dir)


def map_feed(
    spark: SparkSession,
    datasets: Mapping[str, CachedDataset],
    schedule: Schedule,
    function: Callable[[Batch], Sequence[pa.Array]],
    output_schema: StructType,
    shard: int | None = None,
) -> DataFrame:
    """Apply ``function`` to each batch, returning one row per split, epoch, shard and step.

    The function must return one array of length 1 per column of ``output_schema``. A dataset cached
    for a different number of workers is resharded first, preserving its read order.
    """
    if shard is not None:
        validate_shard(shard, schedule.workers)
    schema = StructType([*StructType.fromDDL(_KEY_SCHEMA), *output_schema])
    scans = []
    for split, dataset in datasets.items():
        if dataset.n_shards != schedule.workers:
            dataset = _reshard(spark, dataset, split, schedule.workers)
        for first_epoch in range(0, schedule.epochs, EPOCHS_PER_SCAN):
            epochs = range(
                first_epoch, min(first_epoch + EPOCHS_PER_SCAN, schedule.epochs)
            )
            build_batches = partial(
                _batches_starting_in, dataset, split, schedule, epochs
            )
            run_scan = partial(_run_scan, build_batches, function, schema.names)
            scans.append(
                map_batches(dataset.read_in_short_tasks(spark, shard), run_scan, schema)
            )
    return reduce(DataFrame.union, scans)


def transformed_batches(
    spark: SparkSession,
    datasets: Mapping[str, CachedDataset],
    schedule: Schedule,
    function: Callable[..., pd.DataFrame],
    fields: Sequence[Field],
    select: Sequence[str],
    arguments: Mapping[str, object] | None = None,
    shard: int | None = None,
) -> DataFrame:
    """Return each worker's batches, applying ``function(batch, **arguments)`` on every read.

    See ``apply_to_batches`` for ``function``, ``fields`` and ``select``. Each selected column
    becomes an array in batch order. The job fails if the output does not match a declared field.
    """
    input_schema = next(iter(datasets.values())).schema
    transform = BatchTransform.declare(
        input_schema, function, fields, select, arguments
    )

    def transform_to_lists(batch: Batch) -> list[pa.Array]:
        transformed = transform(batch.rows)
        return [
            pa.ListArray.from_arrays([0, len(transformed)], column)
            for column in transformed.columns
        ]

    output_schema = StructType()
    for column in transform.schema:
        output_schema.add(
            column.name, ArrayType(column.dataType), metadata=column.metadata
        )
    return map_feed(spark, datasets, schedule, transform_to_lists, output_schema, shard)


def _reshard(
    spark: SparkSession, dataset: CachedDataset, split: str, workers: int
) -> CachedDataset:
    if not dataset.n_shards:
        raise ValueError(
            f"{dataset.path} has no reading order; store it by shard first"
        )
    offset_df = dataset.read(spark).withColumns(
        {
            "split": F.lit(split),
            "offset": F.col("local_pos") * dataset.n_shards + F.col("shard"),
            "group_size": F.lit(len(dataset)),
        }
    )
    chunk_rows = len(dataset) // max(1, len(dataset.files[0])) + 1
    return cache_shards(offset_df, ["offset"], [split], workers, chunk_rows)[split]


def _run_scan(
    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[Batch]],
    function: Callable[[Batch], Sequence[pa.Array]],
    names: Sequence[str],
    scanned: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    key_types = (pa.string(), pa.int32(), pa.int32(), pa.int64())
    pending = []
    n_bytes = 0
    for batch in chain.from_iterable(map(cut, _split_contiguous_runs(scanned))):
        keys = [
            pa.array([getattr(batch, name)], dtype)
            for name, dtype in zip(BATCH_KEYS, key_types)
        ]
        # Concatenate to force a copy, since the function may reuse its buffers for the next batch.
        pending.append(
            pa.concat_batches([pa.record_batch([*keys, *function(batch)], names)])
        )
        n_bytes += pending[-1].get_total_buffer_size()
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _split_contiguous_runs(
    scanned: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a task's rows into runs of consecutive positions within a single shard."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        n_seen = 0
        for batch in scanned:
            pos_delta = batch["local_pos"].to_numpy() - np.arange(
                n_seen, n_seen + len(batch)
            )
            n_seen += len(batch)
            yield from split_on_key_change(
                batch.append_column("_lead", pa.array(pos_delta)), ["shard", "_lead"]
            )

    for _, run in groupby(
        iter_chunks(), lambda chunk: (chunk["shard"][0], chunk["_lead"][0])
    ):
        yield (chunk.drop_columns("_lead") for chunk in run)


def _batches_starting_in(
    dataset: CachedDataset,
    split: str,
    schedule: Schedule,
    epochs: range,
    run: Iterator[pa.RecordBatch],
) -> Iterator[Batch]:
    """Yield the batches of ``epochs`` that start within ``run``, ordered by start position."""
    buffer = next(run)
    shard, buffer_pos = buffer["shard"][0].as_py(), buffer["local_pos"][0].as_py()
    shard_rows = shard_size(len(dataset), shard, schedule.workers)
    batch_size = schedule.batch_size
    read_range = schedule.reads(schedule.steps_in(epochs, split, len(dataset)))
    laps = range(read_range.start // shard_rows, -(-read_range.stop // shard_rows))
    for chunk in chain(run, [None]):
        if chunk is None:
            chunk = _read_ahead(
                dataset,
                shard,
                (buffer_pos + len(buffer)) % shard_rows,
                batch_size - 1,
                buffer[:0],
            )
        buffer = pa.concat_batches([buffer, chunk])
        n_ready = max(0, len(buffer) - batch_size + 1)
        starts = [
            (offset, lap * shard_rows + buffer_pos + offset)
            for lap in laps
            for offset in range(
                -(lap * shard_rows + buffer_pos) % batch_size, n_ready, batch_size
            )
        ]
        for offset, read_index in sorted(
            start for start in starts if start[1] in read_range
        ):
            epoch, step = divmod(
                read_index // batch_size, schedule.steps(split, len(dataset))
            )
            row_laps = np.arange(read_index, read_index + batch_size) // shard_rows
            yield Batch(
                split,
                epoch,
                shard,
                step,
                buffer[offset : offset + batch_size],
                row_laps,
                laps,
            )
        buffer, buffer_pos = buffer[n_ready:], buffer_pos + n_ready


def _read_ahead(
    dataset: CachedDataset, shard: int, start: int, count: int, buffer: pa.RecordBatch
) -> pa.RecordBatch:
    """Fill ``buffer`` to ``count`` rows from ``start``, wrapping around the shard if needed."""
    while len(buffer) < count:
        for batch in dataset.read_batches(count, shard, start):
            buffer = pa.concat_batches([buffer, batch.cast(buffer.schema)])
            if len(buffer) >= count:
                break
        start = 0
    return buffer[:count]
