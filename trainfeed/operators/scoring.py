"""Score feature vectors with linear heads and evaluate the predictions.

Scoring takes one matrix multiplication per Arrow batch and needs no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from trainfeed.functions.scalars import div
from trainfeed.functions.vectors import is_valid_vector
from trainfeed.kernels import softmax
from trainfeed.kernels.arrays import to_lists, to_matrix, scatter_with_nulls
from trainfeed.operators.batching import Schedule
from trainfeed.operators.heads import LinearHead
from trainfeed.operators.sampling import VAL
from trainfeed.runtime import map_batches, ship_package


def with_scores(df: DataFrame, head: LinearHead) -> DataFrame:
    """Add ``scores``, one per class. The column is null unless ``features`` is a valid vector."""
    ship_package(df.sparkSession)

    def score(features: pa.Array) -> pa.Array:
        return scatter_with_nulls(
            to_lists(_compute_scores(features.drop_null(), head).T),
            _not_null_mask(features),
        )

    return df.withColumn(
        "scores", F.arrow_udf(score, "array<double>")(_features_if_valid(head))
    )


def with_predictions(df: DataFrame, head: LinearHead) -> DataFrame:
    """Add ``predicted_index``, ``predicted_label``, ``top_score`` and ``confidence``.

    Ties go to the lowest class index, and the confidence is the top class's softmax probability.
    All four columns are null unless ``features`` is a valid vector.
    """
    ship_package(df.sparkSession)
    result_type = pa.struct(
        {
            "predicted_index": pa.int32(),
            "predicted_label": head.names.type,
            "top_score": pa.float64(),
            "confidence": pa.float64(),
        }
    )

    def predict(features: pa.Array) -> pa.Array:
        top_index, top_score, confidence = softmax.predict_top_class(
            _compute_scores(features.drop_null(), head)
        )
        arrays = top_index, head.names.take(top_index), top_score, confidence
        return scatter_with_nulls(
            pa.StructArray.from_arrays(arrays, fields=result_type.fields),
            _not_null_mask(features),
        )

    prediction = F.arrow_udf(predict, from_arrow_type(result_type))(
        _features_if_valid(head)
    )
    return df.withColumn("_prediction", prediction).select(*df.columns, "_prediction.*")


def score_heads(df: DataFrame, heads: Mapping[str, LinearHead]) -> DataFrame:
    """Score already validated rows with every head in a single scan.

    Returns one row per input row and head, with ``features`` replaced by ``head``,
    ``predicted_index`` and ``loss``, the softmax cross-entropy against ``label_index``.
    """
    passthrough_schema = df.drop("features").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_indices = softmax.flat_label_indices(batch["label_index"].to_numpy())
            for name, head in heads.items():
                scores = _compute_scores(batch["features"], head)
                results = {
                    "head": pa.repeat(name, len(batch)),
                    "predicted_index": scores.argmax(axis=0).astype(np.int32),
                    "loss": softmax.logsumexp(scores) - scores.take(label_indices),
                }
                yield pa.record_batch(
                    {column: batch[column] for column in passthrough_schema.names}
                    | results
                )

    result_schema = StructType.fromDDL("head string, predicted_index int, loss double")
    return map_batches(
        df, score_batches, StructType([*passthrough_schema, *result_schema])
    )


def evaluate(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and mean ``loss``, counting each row once."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_correct()).alias("n_correct"),
        F.avg(_is_correct().cast("int")).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )


def evaluate_in_batches(
    scored_df: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Evaluate each head on numbered rows, reproducing each schedule's first validation epoch.

    Each worker reads full batches from the start of its shard, so trailing rows may be skipped and
    a short shard wraps around. Rows are weighted by their read count instead of being duplicated.
    All workers read the same number of rows; a schedule with an empty shard produces no result.
    """
    n_rows = F.col("group_size")
    position = F.col("position")
    workers = F.col("workers")
    schedule_structs = [
        F.struct(
            F.lit(schedule.workers).alias("workers"),
            F.lit(schedule.batch_size).alias("batch_size"),
            schedule.steps_column(F.lit(VAL), n_rows).alias("val_steps"),
        )
        for schedule in schedules
    ]
    shard_size = div(n_rows - position % workers + workers - 1, workers)
    remaining_reads = F.col("val_steps") * F.col("batch_size") - div(position, workers)
    read_count = F.col("times")
    return (
        scored_df.select("*", F.inline(F.array(*schedule_structs)))
        .where(n_rows >= workers)
        .withColumn("times", div(remaining_reads + shard_size - 1, shard_size))
        .groupBy("head", "workers", "batch_size", "val_steps")
        .agg(
            (F.sum(read_count * F.col("loss")) / F.sum(read_count)).alias("val_loss"),
            (F.sum(read_count * _is_correct().cast("int")) / F.sum(read_count)).alias(
                "val_acc"
            ),
        )
    )


def confusion_counts(predictions_df: DataFrame, head: LinearHead) -> DataFrame:
    """Return the non-zero confusion matrix counts, each with its fraction of the true class."""
    labels_df = head.to_table(predictions_df.sparkSession).select(
        F.col("class_index").alias("label_index"), "label"
    )
    counts_df = predictions_df.groupBy(
        "label_index", "predicted_index", "predicted_label"
    ).agg(F.count("*").alias("n_rows"))
    fraction = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label_index"))
    return counts_df.join(F.broadcast(labels_df), "label_index").select(
        "label_index",
        "predicted_index",
        "label",
        "predicted_label",
        "n_rows",
        fraction.alias("share"),
    )


def _is_correct() -> Column:
    return F.col("predicted_index") == F.col("label_index")


def _features_if_valid(head: LinearHead) -> Column:
    return F.when(is_valid_vector("features", head.width), F.col("features"))


def _not_null_mask(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _compute_scores(features: pa.Array, head: LinearHead) -> np.ndarray:
    return head.scores(to_matrix(features, head.width))
