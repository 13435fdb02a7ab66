"""Parquet-backed dataset caches with lightweight handles that can be sent to workers."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.dataset
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainfeed.runtime import TASKS_PER_CORE
from trainfeed.sources import folders

_BUFFER_BYTES = 1 << 20


def validate_shard(shard: int, n_shards: int) -> None:
    """Raise ``ValueError`` if the shard index is out of range."""
    if not 0 <= shard < n_shards:
        raise ValueError(f"shard {shard} does not exist; there are {n_shards} shards")


@dataclass(frozen=True)
class CachedDataset:
    """Handle to a fully written cache. It holds no session or row data, so it can be pickled.

    In a sharded cache, each row has a ``shard`` and a ``local_pos`` within that shard, and
    ``files`` lists each shard's files in read order, along with each file's first ``local_pos``.
    """

    path: str
    schema: StructType
    n_rows: int
    files: Sequence[Sequence[Sequence]] = ()

    def __len__(self) -> int:
        return self.n_rows

    @property
    def n_shards(self) -> int:
        """The number of shards, or 0 if the cache is not sharded."""
        return len(self.files)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CachedDataset:
        """Open a fully written cache from its manifest, regardless of which run wrote it."""
        manifest = folders.read_manifest(spark, path)
        schema = StructType.fromJson(manifest["schema"])
        return cls(path, schema, manifest["n_rows"], manifest["files"] or ())

    def mark_finished(self, spark: SparkSession) -> CachedDataset:
        """Commit the cache by writing its manifest. The cache cannot be opened until then."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "n_rows": self.n_rows,
            "files": self.files,
        }
        folders.write_manifest(spark, self.path, manifest)
        return self

    def read(self, spark: SparkSession, shard: int | None = None) -> DataFrame:
        """Read the full dataset, or a single shard using partition pruning."""
        return self._scan(spark, shard).select(*self.schema.names)

    def read_in_short_tasks(
        self, spark: SparkSession, shard: int | None = None
    ) -> DataFrame:
        """Read with several tasks per core and no shuffle, for expensive per-row work.

        Spark packs a scan's files into about one task per core, leaving cores idle while a
        straggler or leftover task finishes. To avoid this, split the ``stretch`` partitions across
        several scans and union them.
        """
        n_chunks = max(map(len, self.files), default=0)
        chunks_per_core = round(n_chunks / spark.sparkContext.defaultParallelism)
        df, n_scans = self._scan(spark, shard), min(TASKS_PER_CORE, chunks_per_core)
        if n_scans > 1:
            scan_dfs = [
                df.filter(F.col("stretch") % n_scans == scan_index)
                for scan_index in range(n_scans)
            ]
            df = reduce(DataFrame.union, scan_dfs)
        return df.select(*self.schema.names)

    def _scan(self, spark: SparkSession, shard: int | None) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(self.path)
        if shard is None:
            return df
        validate_shard(shard, self.n_shards)
        return df.filter(F.col("shard") == shard)

    def read_batches(
        self, max_rows: int, shard: int | None = None, start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Read the dataset or one shard as Arrow batches, for workers, which have no session.

        A shard's rows are yielded in ``local_pos`` order, beginning at ``start``.
        """
        filesystem, base_dir = folders.resolve_arrow_path(self.path)
        if shard is None:
            if self.n_rows:
                files = pyarrow.dataset.dataset(
                    base_dir, filesystem=filesystem, partitioning="hive"
                )
                yield from files.to_batches(
                    columns=self.schema.names, batch_size=max_rows
                )
            return
        validate_shard(shard, self.n_shards)
        files = self.files[shard]
        for offset, relative_path in files[
            bisect_right(files, start, key=lambda entry: entry[0]) - 1 :
        ]:
            path = f"{base_dir}/shard={shard}/{relative_path}"
            with pq.ParquetFile(
                path, filesystem=filesystem, buffer_size=_BUFFER_BYTES
            ) as parquet_file:
                for batch in parquet_file.iter_batches(max_rows, use_threads=False):
                    if batch["local_pos"][0].as_py() != offset:
                        raise ValueError(f"{path} is not in reading order")
                    batch_slice, offset = batch[max(0, start - offset) :], offset + len(
                        batch
                    )
                    if len(batch_slice):
                        shard_ids = pa.repeat(
                            pa.scalar(shard, pa.int32()), len(batch_slice)
                        )
                        yield batch_slice.append_column("shard", shard_ids).select(
                            self.schema.names
                        )

    def delete(self, spark: SparkSession) -> None:
        """Delete only this cache's directory. It must have been written by the current run."""
        folders.remove_owned_dir(spark, self.path)


def cache_dataset(
    df: DataFrame, cache_dir: str | None = None, name: str = "dataset"
) -> CachedDataset:
    """Write a DataFrame to a new subdirectory of the cache directory and return its handle."""
    spark = df.sparkSession
    path = folders.new_dir_path(spark, name, cache_dir or folders.cache_root(spark))
    n_rows = folders.write_and_read_back(df, path).count()
    return CachedDataset(path, df.schema, n_rows).mark_finished(spark)


def cache_splits(
    df: DataFrame,
    splits: Sequence[str],
    cache_dir: str | None = None,
    n_shards: int = 0,
) -> dict[str, CachedDataset]:
    """Cache each requested value of the ``split`` column as a separate dataset, in a single pass.

    With ``n_shards``, the input also needs ``shard``, ``local_pos`` and ``stretch`` columns. A
    ``stretch`` is a chunk of consecutive rows within one partition, written as one file per shard.
    """
    if not all(split.isidentifier() for split in splits):
        raise ValueError(
            f"split names become folder names and must be plain words: {splits}"
        )
    spark = df.sparkSession
    df = df.filter(F.col("split").isin(*splits))
    output_dir = folders.new_dir_path(
        spark, "splits", cache_dir or folders.cache_root(spark)
    )
    row_counts, files = Counter(), defaultdict(list)
    if n_shards:
        partition_cols, schema = ["split", "shard", "stretch"], df.drop(
            "split", "stretch"
        ).schema
        folders.write_table(
            df.sortWithinPartitions(*partition_cols, "local_pos"),
            output_dir,
            *partition_cols,
        )
        written_df = spark.read.schema(df.schema).parquet(output_dir)
        grouped_by_file = written_df.groupBy(*partition_cols, "_metadata.file_name")
        for split, shard, chunk_id, file_name, start_offset, n_rows in sorted(
            grouped_by_file.agg(F.min("local_pos"), F.count("*")).collect()
        ):
            files[split, shard].append(
                [start_offset, f"stretch={chunk_id}/{file_name}"]
            )
            row_counts[split] += n_rows
    else:
        written_df, schema = (
            folders.write_and_read_back(df, output_dir, "split"),
            df.drop("split").schema,
        )
        row_counts.update(dict(written_df.groupBy("split").count().collect()))
    return {
        split: CachedDataset(
            folders.subdir_path(output_dir, f"split={split}"),
            schema,
            row_counts[split],
            [files[split, shard] for shard in range(n_shards)] or (),
        ).mark_finished(spark)
        for split in splits
    }
