"""Exact row numbering without moving a whole table or group into a single task.

The sort order is split into buckets of bounded size. A first job counts the rows per bucket,
cumulative sums of those counts give each bucket's offset, and rows are then ranked per bucket.

The ``number_*`` functions add ``position``, the zero-based row number within the group, and
``group_size``. Key and group columns must not be null.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.functions.draws import random_bits
from trainfeed.functions.scalars import div
from trainfeed.operators.lookup import collect_if_small
from trainfeed.settings import default_settings
from trainfeed.sources import folders

BUCKET_ROWS = 1 << 16
MAX_BOUNDARIES = 1 << 18
# Broadcast checkpointed offsets up to this measured size to avoid shuffling the input rows.
MAX_BROADCAST_BYTES = 128 << 20

_NULL_KEY_MESSAGE = "cannot number a null key or group"
_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_KEY_BITS = 64
_OFFSET_ROW_BYTES = 48
# Keys are sparse if they occupy this many times the buckets that the row count requires.
_SPARSITY_FACTOR = 16
# With too many buckets to collect, sum hierarchically so each window has at most 2^24 counts.
_LEVEL_BITS = 24


def number_by_key(df: DataFrame, key: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number each group's rows by ``key``, an integer column that is unique within the group."""
    return _rank_rows(with_key_offsets(df, key, group_cols), group_cols, [F.col(key)])


def number_randomly(
    df: DataFrame,
    key: str,
    seed: int,
    group_cols: Sequence[str] = (),
    n_rows: int | None = None,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Number each group's rows in a random order that depends only on ``key`` and ``seed``.

    ``n_rows`` (the table's row count, if known) and ``bucket_rows`` only affect bucket sizing.
    """
    n_rows = df.count() if n_rows is None else n_rows
    bucketed_df = with_random_offsets(df, key, seed, group_cols, n_rows, bucket_rows)
    return _rank_rows(bucketed_df, group_cols, random_sort_columns(key, seed))


def random_sort_columns(key: str, seed: int) -> list[Column]:
    """Return the sort columns used by ``number_randomly``."""
    return [
        random_bits("order", seed, F.coalesce(key, F.raise_error(_NULL_KEY_MESSAGE))),
        F.col(key),
    ]


def number_by_columns(
    df: DataFrame, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows by columns that form a unique key within the group.

    A range-partitioned sort maps the order to a monotonically increasing ID. The ID depends on
    the sampled range boundaries, so the sorted rows are checkpointed before it is used.
    """
    sorted_df = df.orderBy(*group_cols, *order).withColumn(
        "_ordinal", F.monotonically_increasing_id()
    )
    return number_by_key(
        folders.checkpoint_table(sorted_df, "sorted"), "_ordinal", group_cols
    ).drop("_ordinal")


def with_key_offsets(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``group_size`` and ``offset``, the start position of the row's bucket in key order.

    A bucket spans at most ``bucket_rows`` keys, and therefore at most that many rows. Sparse keys
    are bucketed by approximate quantiles instead. This is the first half of ``number_by_key``,
    for callers that already shuffle and sort the rows themselves.
    """
    row_bits = bucket_rows.bit_length() - 1
    long_key = F.col(key).cast("long")

    def bucket_by_quantiles(bucket_sizes: DataFrame) -> Column | None:
        n_buckets, n_rows = bucket_sizes.agg(
            F.count_distinct("_bucket"), F.sum("_size")
        ).first()
        target_buckets = n_rows // bucket_rows + 2
        if (
            n_buckets < _SPARSITY_FACTOR * target_buckets
            or target_buckets > MAX_BOUNDARIES
        ):
            return None
        quantiles = _array_literal(
            [i / target_buckets for i in range(1, target_buckets)], "array<double>"
        )
        (boundaries,) = df.agg(
            F.percentile_approx(long_key, quantiles, 4 * target_buckets)
        ).first()
        return F.when(
            long_key.isNotNull(),
            _search_sorted(long_key, _array_literal(boundaries, "array<bigint>")),
        )

    bucket = F.shiftright(long_key, row_bits)
    return _with_offsets(
        df, group_cols, bucket, _KEY_BITS - row_bits, bucket_by_quantiles
    )


def number_in_even_chunks(
    df: DataFrame, key: str, group: str, multiple: int
) -> DataFrame:
    """Like ``number_by_key`` for a few named groups, but also add a chunk ID, ``stretch``.

    Each chunk lies in one partition and starts at a position divisible by ``multiple``. Boundaries
    are computed from the keys alone, so grouping rows within a chunk needs no further shuffle.
    """
    with folders.temporary_checkpointer(df.sparkSession, "keys") as checkpoint:
        keys_df = checkpoint(df.select(group, key))
        chunk_size = multiple * math.ceil(
            max(BUCKET_ROWS, keys_df.count() / MAX_BOUNDARIES) / multiple
        )
        chunk_starts = number_by_key(keys_df, key, [group]).where(
            F.col("position") % chunk_size == 0
        )
        boundaries, group_sizes = defaultdict(list), {}
        for name, start_key, n_rows in sorted(
            chunk_starts.select(group, key, "group_size").collect()
        ):
            boundaries[name].append(start_key)
            group_sizes[name] = n_rows
    group_boundaries = _array_literal(boundaries, "map<string, array<bigint>>")[
        F.col(group)
    ]
    rank = F.row_number().over(Window.partitionBy(group, "stretch").orderBy(key))
    return df.withColumn(
        "stretch", _search_sorted(F.col(key), group_boundaries) - 1
    ).withColumns(
        {
            "position": F.col("stretch") * chunk_size + rank - 1,
            "group_size": _array_literal(group_sizes, "map<string, bigint>")[
                F.col(group)
            ],
        }
    )


def with_random_offsets(
    df: DataFrame,
    key: str,
    seed: int,
    group_cols: Sequence[str],
    n_rows: int,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Like ``with_key_offsets``, but in ``number_randomly`` order. ``n_rows`` may be an estimate."""
    bucket_bits = max(1, (n_rows // (bucket_rows or BUCKET_ROWS)).bit_length())
    bucket = F.shiftright(random_sort_columns(key, seed)[0], _KEY_BITS - bucket_bits)
    return _with_offsets(df, group_cols, bucket, bucket_bits)


def number_in_chunks(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    stretch_rows: int,
) -> DataFrame:
    """Number rows that already have a bucket ``offset``, keeping adjacent rows in one partition.

    Adds ``position`` and ``stretch``, the ID of a chunk of about ``stretch_rows`` rows in a group.
    """
    chunk_window = Window.partitionBy(*group_cols, "stretch").orderBy(*order)
    position = (
        F.first("offset").over(chunk_window) + F.row_number().over(chunk_window) - 1
    )
    chunked_df = bucketed_df.withColumn("stretch", div(F.col("offset"), stretch_rows))
    return chunked_df.withColumn("position", position).drop("offset", "_bucket")


def _array_literal(value: list | dict, kind: str) -> Column:
    """Build a large array or map literal, passed to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _search_sorted(key: Column, boundaries: Column) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= key, index + step
        ).otherwise(index)

    steps = _array_literal(
        [1 << bit for bit in range(MAX_BOUNDARIES.bit_length(), -1, -1)], "array<int>"
    )
    return F.aggregate(steps, F.lit(0), advance).cast("long")


def _rank_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    )
    ranked_df = df.withColumn("offset", F.col("offset") + rank - 1)
    return ranked_df.withColumnRenamed("offset", "position").drop("_bucket")


def _with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    bucket_bits: int,
    rebucket: Callable[[DataFrame], Column | None] = lambda bucket_sizes: None,
) -> DataFrame:
    """Add bucket offsets. With many buckets, ``rebucket`` may return a coarser bucket expression."""
    join_keys = [*group_cols, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    with default_settings(df.sparkSession, _COALESCE_CACHED_PARTITIONS):
        bucket_sizes = (
            bucketed_df.groupBy(*join_keys).agg(F.count("*").alias("_size")).persist()
        )
    try:
        local_sizes = collect_if_small(bucket_sizes, *join_keys)
        if (
            local_sizes is None
            and (coarser_bucket := rebucket(bucket_sizes)) is not None
        ):
            return _with_offsets(
                df, group_cols, coarser_bucket, MAX_BOUNDARIES.bit_length()
            )
        if local_sizes is None:
            levels = math.ceil(bucket_bits / _LEVEL_BITS)
            offsets = folders.checkpoint_table(
                _compute_offsets_by_level(bucket_sizes, group_cols, levels), "offsets"
            )
            row_bytes = _OFFSET_ROW_BYTES + F.octet_length(F.concat_ws("", *join_keys))
            if (offsets.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
                offsets = F.broadcast(offsets)
        else:
            offsets = F.broadcast(
                df.sparkSession.createDataFrame(
                    _compute_offsets_locally(local_sizes, group_cols)
                )
            )
    finally:
        bucket_sizes.unpersist()
    offset = F.coalesce("_offset", F.raise_error(_NULL_KEY_MESSAGE)).alias("offset")
    return bucketed_df.join(offsets, join_keys, "left").select(
        *bucketed_df.columns, offset, "group_size"
    )


def _compute_offsets_locally(
    bucket_sizes: pa.Table, group_cols: Sequence[str]
) -> pa.Table:
    """Compute each bucket's offset within its group, and the group's size, on the driver."""
    counts = bucket_sizes.to_pandas().assign(_all=0)
    by_group = counts.groupby(["_all", *group_cols])["_size"]
    offsets = by_group.cumsum() - counts["_size"]
    group_sizes = by_group.transform("sum")
    return (
        bucket_sizes.drop_columns("_size")
        .append_column("_offset", pa.array(offsets, pa.int64()))
        .append_column("group_size", pa.array(group_sizes, pa.int64()))
    )


def _compute_offsets_by_level(
    bucket_sizes: DataFrame, group_cols: Sequence[str], levels: int
) -> DataFrame:
    """Distributed version of ``_compute_offsets_locally``, for any number of buckets."""

    def count_preceding_rows(*partition_cols: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy("_bucket")
        ) - F.col("_size")

    if levels == 1:
        total = F.sum("_size").over(Window.partitionBy(*group_cols))
        return bucket_sizes.withColumns(
            {"_offset": count_preceding_rows(*group_cols), "group_size": total}
        ).drop("_size")

    parent_keys = [*group_cols, "_parent"]
    bucket_sizes = bucket_sizes.withColumn(
        "_parent", F.shiftright("_bucket", _LEVEL_BITS)
    )
    parent_sizes = bucket_sizes.groupBy(
        *group_cols, F.col("_parent").alias("_bucket")
    ).agg(F.sum("_size").alias("_size"))
    parent_offsets = _compute_offsets_by_level(parent_sizes, group_cols, levels - 1)
    return (
        bucket_sizes.withColumn("_within", count_preceding_rows(*parent_keys))
        .join(
            parent_offsets.withColumnRenamed("_bucket", "_parent"), parent_keys, "left"
        )
        .withColumn("_offset", F.col("_offset") + F.col("_within"))
        .select(*group_cols, "_bucket", "_offset", "group_size")
    )
