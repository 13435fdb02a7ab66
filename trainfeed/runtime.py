"""Shared Spark helpers for running Python stages, tuning parallelism and creating local data."""

from __future__ import annotations

import gc
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trainfeed.kernels.arrays import split_on_key_change
from trainfeed.sources import folders

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

FULL_TASK_BYTES = 128 << 20
MAX_MERGED_TASKS = 8_192
# Split expensive scans into several tasks per core to reduce idle time caused by stragglers.
TASKS_PER_CORE = 8

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{folders.new_dir_path(spark, _PACKAGE_DIR.name)}.zip"
    folders.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def freeze_worker_gc() -> None:
    """Exclude imported modules from garbage collection. Call this from within a task.

    Spark's Python workers run garbage collection after every task, and traversing library objects
    takes longer than a short task itself.
    """
    _freeze_gc_once(len(sys.modules))


@cache
def _freeze_gc_once(n_modules: int) -> None:
    gc.freeze()


def _with_frozen_gc(function: Callable) -> Callable:
    def wrapper(arg):
        freeze_worker_gc()
        return function(arg)

    return wrapper


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, after shipping this package to the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(_with_frozen_gc(function), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` with ``applyInArrow``, after shipping this package to the executors.

    The caller must ensure that each group fits in memory.
    """
    ship_package(rows.sparkSession)

    # Spark infers the UDF type from the signature and gets it wrong for bound methods, so wrap it.
    def apply(group: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return function(group)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    function: BatchFunction,
    schema: StructType | str,
    tasks: tuple[int, Column] | None = None,
) -> DataFrame:
    """Call ``function`` once per group, passing an iterator of batches sorted by ``order``.

    Spark does the sorting and can spill, so a group never has to fit in a Python worker's memory.
    Groups are hash partitioned unless ``tasks`` gives a partition count and a partition ID column.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_on_key_change(batch, keys)
        )
        for _, group in groupby(chunks, lambda chunk: [chunk[key][0] for key in keys]):
            yield from function(group)

    partitioned_df = rows.repartitionById(*tasks) if tasks else rows.repartition(*keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, order), process_partition, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``function`` per key, as in ``map_groups``."""
    ship_package(left.sparkSession)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return function(left_group, right_group)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def run_tasks(spark: SparkSession, items: Sequence, function: Callable) -> RDD:
    """Apply ``function`` to each item in its own RDD task, so short jobs skip query planning."""
    ship_package(spark)
    return spark.sparkContext.parallelize(items, len(items)).map(
        _with_frozen_gc(function)
    )


def run_tasks_together(spark: SparkSession, items: Sequence, function: Callable) -> RDD:
    """Like ``run_tasks``, but in a barrier stage: tasks start together and all restart on failure.

    Spark only retries a barrier stage that is followed by a shuffle, so results are repartitioned
    and their order is not guaranteed.
    """
    ship_package(spark)
    barrier_rdd = spark.sparkContext.parallelize(items, len(items)).barrier()
    return barrier_rdd.mapPartitions(
        partial(map, _with_frozen_gc(function))
    ).repartition(len(items))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. Use it as a hint for parallelism, not as a bound."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, task_bytes: int | None = None) -> DataFrame:
    """Repartition a small DataFrame evenly across all cores before expensive per-row work.

    A DataFrame estimated to hold at least ``task_bytes`` per core is returned unchanged, so large
    inputs are never shuffled.
    """
    n_tasks = rows.sparkSession.sparkContext.defaultParallelism
    is_large = estimate_size_bytes(rows) >= n_tasks * (task_bytes or FULL_TASK_BYTES)
    return rows if is_large else rows.repartition(n_tasks)


def get_scan_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return the SQL settings that split a file scan into ``TASKS_PER_CORE`` tasks per core."""
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {"spark.sql.files.minPartitionNum": str(n_tasks)}


def limit_partitions_for_merge(rows: DataFrame) -> DataFrame:
    """Cap the partition count for scans that send large partial aggregates to one merge task."""
    return rows.coalesce(MAX_MERGED_TASKS)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
