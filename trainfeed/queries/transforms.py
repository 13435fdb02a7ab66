"""Queries that apply user-defined batch functions, schema enforcement and pooling to arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.pooling import pool_maps
from trainfeed.operators.transforms import Field, apply_to_batches, enforce_schema
from trainfeed.queries import inputs
from trainfeed.queries.inputs import VALID_SAMPLES_SQL, VALID_VECTOR_SQL, FEATURE_DIM

TRANSFORM_BATCHES_SQL = f"""
    SELECT sample_id,
           CASE WHEN sound THEN list_transform(features, lambda x: least(x, 6) / 6) END AS scaled,
           CASE WHEN sound THEN len(list_filter(features, lambda x: x > 6))::int END AS n_capped,
           label_index
    FROM (SELECT *, {VALID_VECTOR_SQL} AS sound FROM feature_vectors)
"""


def cap_and_scale(batch: pd.DataFrame, cap: float) -> pd.DataFrame:
    """Add ``scaled`` (values capped at and divided by ``cap``) and ``n_capped`` for valid vectors."""
    full_length_vectors = batch["features"][
        batch["features"].map(np.size) == FEATURE_DIM
    ]
    values = np.array(full_length_vectors.tolist(), np.float32).reshape(
        len(full_length_vectors), FEATURE_DIM
    )
    is_finite = np.isfinite(values).all(axis=1)
    values = values[is_finite]
    index = full_length_vectors.index[is_finite]
    return batch.assign(
        scaled=pd.Series(list(np.minimum(values, cap) / cap), index, dtype=object),
        n_capped=pd.Series((values > cap).sum(axis=1), index),
    )


def transform_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a user-defined pandas function (``cap_and_scale``, cap of 6) to the feature vectors.

    Keeps all rows and drops the raw vector column. Invalid vectors produce nulls.
    """
    vectors_df = inputs.table(spark, sf_dir, "feature_vectors")
    return apply_to_batches(
        vectors_df.select("sample_id", "features", "label_index"),
        cap_and_scale,
        fields=[
            Field("scaled", np.float32, (FEATURE_DIM,), nullable=True),
            Field("n_capped", np.int32, nullable=True),
        ],
        select=["sample_id", "scaled", "n_capped", "label_index"],
        arguments={"cap": 6},
    )


TRANSFORM_SCHEMA_SQL = """
    SELECT sample_id, CASE WHEN status = 'ok' THEN features END AS features,
           CASE WHEN status = 'ok' THEN label_index END AS label_index, status
    FROM (
        SELECT *, CASE WHEN features IS NULL THEN 'null_features'
                       WHEN len(features) <> 64 THEN 'wrong_shape'
                       WHEN list_count(features) <> 64 THEN 'null_element'
                       WHEN label_index IS NULL THEN 'null_label' ELSE 'ok' END AS status
        FROM feature_vectors
    )
"""


def transform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate that each sample has a non-null 4x4x4 float tensor and a non-null integer label.

    Models require exact shapes, so invalid rows get nulls and a ``status`` naming the violation.
    """
    validated_df = enforce_schema(
        inputs.table(spark, sf_dir, "feature_vectors"),
        fields=[
            Field("features", np.float32, (4, 4, 4)),
            Field("label_index", np.int32),
        ],
        select=["sample_id", "features", "label_index"],
    )
    return validated_df.replace("null_label_index", "null_label", "status")


GLOBAL_AVERAGE_POOL_SQL = """
    SELECT map_id, valid,
           CASE WHEN valid THEN list_transform(
               range(channels), lambda c: list_avg(activations[c + 1 : len(activations) : channels])
           ) END AS pooled
    FROM (
        SELECT *, coalesce(
            least(height, width, channels) >= 1
            AND len(activations) = height::hugeint * width * channels
            AND len(list_filter(activations, lambda x: isfinite(x))) = len(activations), false
        ) AS valid
        FROM feature_maps
    )
"""


def global_average_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-channel means for feature maps that are finite and match their declared shape."""
    pooled_df = pool_maps(inputs.table(spark, sf_dir, "feature_maps"))
    return pooled_df.select("map_id", "valid", "pooled")


DROP_COLUMNS_SQL = f"""
    SELECT map_id, channels, pooled AS features
    FROM ({GLOBAL_AVERAGE_POOL_SQL}) JOIN feature_maps USING (map_id) WHERE valid
"""


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pooled features for the valid feature maps, with the raw columns dropped."""
    pooled_df = pool_maps(inputs.table(spark, sf_dir, "feature_maps")).where("valid")
    features_df = pooled_df.withColumnRenamed("pooled", "features")
    return features_df.drop("height", "width", "activations", "valid")


FEATURE_LABEL_PAIRS_SQL = f"""
    SELECT sample_id, {{'features': features, 'label_index': label_index}} AS pair
    FROM ({VALID_SAMPLES_SQL})
"""


def feature_label_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid sample as a (features, label) struct, the input format for training."""
    pair = F.struct("features", "label_index").alias("pair")
    return inputs.read_valid_samples(spark, sf_dir).select("sample_id", pair)
