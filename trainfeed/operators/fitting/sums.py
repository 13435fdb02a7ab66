"""Distributed summation of vectors, such as gradients."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels.arrays import to_lists, to_matrix
from trainfeed.runtime import map_batches, run_tasks

Measure = Callable[[pa.RecordBatch], np.ndarray]

MAX_COLLECTED_VALUES = 1 << 22


def sum_of_tasks(
    spark: SparkSession,
    items: Sequence,
    measure: Callable[..., np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum ``measure`` over items with one task per item, using a tree reduce for large results."""
    partial_sums = run_tasks(spark, items, measure)
    with np.errstate(over="ignore", invalid="ignore"):
        if len(items) * length <= MAX_COLLECTED_VALUES:
            return sum(partial_sums.collect())
        return partial_sums.treeReduce(np.add, depth=3)


def task_sums(df: DataFrame, measure: Measure) -> DataFrame:
    """Sum ``measure`` over the batches of each non-empty partition into a flat ``sums`` array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore", invalid="ignore"):
            sums = sum(measure(batch) for batch in batches if len(batch))
        if isinstance(sums, np.ndarray):
            yield pa.record_batch({"sums": to_lists([sums])})

    return map_batches(df, sum_partition, "sums array<double>")


def sum_vector(
    df: DataFrame, measure: Measure, length: int, max_tasks: int
) -> np.ndarray:
    """Sum ``measure`` over all batches of a DataFrame with at most ``max_tasks`` partitions.

    Returns a flat vector. Partial sums are collected directly if they are small enough in total.
    Otherwise they are first aggregated by vector index, which requires a shuffle.
    """
    partial_sums = task_sums(df, measure)
    if max_tasks * length <= MAX_COLLECTED_VALUES:
        return to_matrix(partial_sums.toArrow()["sums"], length).sum(axis=0)
    sums_by_index = (
        partial_sums.select(F.posexplode("sums").alias("index", "value"))
        .groupBy("index")
        .agg(F.sum("value").alias("total"))
        .toArrow()
    )
    totals = np.zeros(length)
    totals[sums_by_index["index"].to_numpy()] = sums_by_index["total"].to_numpy()
    return totals
