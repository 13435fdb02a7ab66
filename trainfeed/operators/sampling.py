"""Deterministic splits, samples and subsets, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.draws import DEFAULT_SEED, uniform
from trainfeed.runtime import limit_partitions_for_merge

TRAIN, VAL = "train", "val"
DEFAULT_SPLIT_WEIGHTS: Mapping[str, float] = {TRAIN: 0.9, VAL: 0.1}


def assign_split(
    key: str,
    weights: Mapping[str, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return each row's split name, assigned from its key using the given relative weights.

    Unlike ``DataFrame.randomSplit``, this needs no sort and no scan per split, and rows with the
    same key get the same split in both batch and streaming queries.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            f"weights must be finite, not negative and not all zero: {dict(weights)}"
        )
    *names, last_split = (name for name, weight in weights.items() if weight)
    random_value = uniform("split", seed, key)
    total_weight = sum(weights.values())
    split = F.when(
        F.col(key).isNull(), F.raise_error(F.lit(f"cannot split on a null {key}"))
    )
    for name, cumulative_weight in zip(
        names, accumulate(weights[name] for name in names)
    ):
        split = split.when(random_value < cumulative_weight / total_weight, name)
    return split.otherwise(last_split)


def sample_by_key(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each key independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    return df.filter(uniform("sample", seed, key) < fraction)


def limit_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest values of a unique key, for small trial runs.

    Only the key column is sorted first, so the scan of the other columns can skip row groups.
    """
    (max_key,) = (
        limit_partitions_for_merge(df.select(key))
        .orderBy(key)
        .limit(n_rows)
        .agg(F.max(key))
        .first()
    )
    return df.filter(F.col(key) <= F.lit(max_key))


def partition_splits(
    df: DataFrame, splits: Sequence[str], n_partitions: int
) -> dict[str, DataFrame]:
    """Return each named split with all columns, repartitioned evenly into ``n_partitions``."""
    return {
        name: df.filter(F.col("split") == name).repartition(n_partitions)
        for name in splits
    }
