"""Validation and aggregation expressions for numeric and flat array columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_valid_vector(values: Column | str, length: Column | int) -> Column:
    """Check that an array has exactly ``length`` values, all finite and non-null.

    Never returns null. Higher-order array functions are interpreted, so this uses only functions
    that support codegen. It relies on ``array_contains`` returning null when the array contains a
    null and no match.
    """
    is_valid = (
        (F.size(values) == length)
        & ~F.array_contains(values, F.lit(math.nan).cast("float"))
        & (F.array_max(values) < math.inf)
        & (F.array_min(values) > -math.inf)
    )
    return F.coalesce(is_valid, F.lit(False))


def is_valid_row(n_features: int, n_classes: int) -> Column:
    """Check that ``features`` is a valid vector and ``label_index`` is a valid class index."""
    label = F.col("label_index")
    return (
        label.isNotNull()
        & label.between(0, n_classes - 1)
        & is_valid_vector("features", n_features)
    )


def is_valid_feature_map(
    values: Column, height: Column, width: Column, channels: Column
) -> Column:
    """Check that the dimensions are positive and ``values`` is a finite vector of matching size."""
    has_valid_shape = F.coalesce(
        (height >= 1) & (width >= 1) & (channels >= 1), F.lit(False)
    )
    return has_valid_shape & is_valid_vector(
        values, height.cast("double") * width * channels
    )


def channel_means(values: Column, channels: Column) -> Column:
    """Apply global average pooling to a flattened, channel-last feature map."""

    def compute_mean(channel: Column) -> Column:
        indices = F.sequence(channel, F.size(values) - 1, channels)
        total = F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + values[i])
        return total / (F.size(values) / channels)

    return F.transform(F.sequence(F.lit(0), channels - 1), compute_mean)
