"""Global average pooling of stored feature maps, whose shapes may differ from row to row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.vectors import channel_means, is_valid_feature_map


def pool_maps(feature_maps: DataFrame) -> DataFrame:
    """Add ``valid`` and ``pooled``, the per-channel means of flat, channels-last ``activations``.

    A feature map is valid if it has exactly ``height * width * channels`` values, all finite;
    otherwise ``pooled`` is null.
    """
    activations = F.col("activations")
    channels = F.col("channels")
    is_valid = is_valid_feature_map(
        activations, F.col("height"), F.col("width"), channels
    )
    pooled = F.when(F.col("valid"), channel_means(activations, channels))
    return feature_maps.withColumn("valid", is_valid).withColumn("pooled", pooled)
