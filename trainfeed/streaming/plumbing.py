"""Sources, sinks and triggers shared by the streaming jobs.

Rows may be duplicated or arbitrarily late, so the jobs set no watermark and retain all seen keys
in the state store. Unless the session overrides it, state is stored off-heap in RocksDB with
changelog checkpointing, so each micro-batch checkpoints only its state changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trainfeed.runtime import map_batches
from trainfeed.settings import SMALL_ARROW_BATCHES, default_settings, is_local
from trainfeed.sources import folders

PRE_DEDUPLICATE_SETTING = "spark.trainfeed.thinRepeats"

_MAX_RECENT_KEYS = 256
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Micro-batches are limited to ``max_files_per_trigger`` files, or 1 GiB per core by default.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism << 30
        )
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def deduplicate_by_key(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row received for each key.

    Spark shuffles every row for the state store lookup, so all duplicates of a hot key go to one
    task. For sources prone to this skew, set ``spark.trainfeed.thinRepeats`` to true to drop
    recently seen keys on the map side before the shuffle, at the cost of passing all rows
    through Python.
    """
    key_cols = list(key_cols)
    if (
        stream_df.sparkSession.conf.get(PRE_DEDUPLICATE_SETTING, "false").lower()
        != "true"
    ):
        return stream_df.dropDuplicates(key_cols)

    def pre_deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent_keys = []
        for batch in batches:
            keys = pa.concat_batches([*recent_keys, batch.select(key_cols)])
            # Keys carried over from earlier batches get negative indices.
            row_indices = np.arange(len(batch) - len(keys), len(batch))
            grouped = pa.table(
                keys.append_column("_row", pa.array(row_indices))
            ).group_by(key_cols)
            first_indices = grouped.aggregate([("_row", "min")])["_row_min"].to_numpy()
            recent_keys = [keys[-_MAX_RECENT_KEYS:]]
            yield batch.take(first_indices[first_indices >= 0])

    return map_batches(stream_df, pre_deduplicate, stream_df.schema).dropDuplicates(
        key_cols
    )


def start_append_query(
    df: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_col: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(
        df.sparkSession,
        writer.partitionBy(partition_col),
        checkpoint_dir,
        trigger_interval,
    )


def start_update_query(
    agg_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with the aggregates updated by each micro-batch.

    A batch replayed after a restart has the same values, so upserting them is idempotent.
    """
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: write_batch(df)
    )
    return _start_query(agg_df.sparkSession, writer, checkpoint_dir, trigger_interval)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with ``trigger_interval`` (e.g. "1 minute"), or ``availableNow`` if None."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    settings = _STATE_STORE_SETTINGS | SMALL_ARROW_BATCHES
    if is_local(spark):
        # Streaming does not coalesce small partitions, and 200 state stores are excessive locally.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
