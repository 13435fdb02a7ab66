"""Full-batch training, where every step is a parallel scan of the entire training set.

All functions expect valid rows with ``features`` and ``label_index``, in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.scalars import div
from trainfeed.kernels import lbfgs, softmax
from trainfeed.kernels.arrays import buffers, to_matrix
from trainfeed.kernels.momentum import MomentumState
from trainfeed.operators.fitting.blocks import (
    BLOCK_SCHEMA,
    CACHED_BLOCK_SETTINGS,
    Block,
)
from trainfeed.operators.fitting.sums import sum_vector, task_sums
from trainfeed.operators.heads import LinearHead, check_head_size
from trainfeed.runtime import (
    estimate_size_bytes,
    create_local_dataframe,
    map_batches,
    repartition_if_small,
)
from trainfeed.settings import default_settings

DEFAULT_PENALTY = 0.005

# Below this size, launching more tasks takes longer than the step itself.
_MIN_REPARTITION_BYTES = 1 << 20
_MOMENT_GROUP_SIZE = 512

# Takes a (features, labels) -> flat sums function and its output length; returns the per-row mean.
_RowMean = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray], int], np.ndarray]


def mean_gradient(rows: DataFrame, head: LinearHead) -> DataFrame:
    """Compute the mean loss gradient by ``class_index`` and ``feature_index`` (bias last)."""

    def compute_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"], head.width)
        labels = batch["label_index"].to_numpy()
        return np.append(
            softmax.compute_totals(head.params, features, labels).gradient, len(batch)
        )

    index, row_length = F.col("index"), head.width + 1
    return (
        task_sums(rows.select("features", "label_index"), compute_sums)
        .select(
            F.element_at("sums", -1).alias("n_rows"),
            F.posexplode(F.slice("sums", 1, head.params.size)).alias("index", "value"),
        )
        .groupBy(
            div(index, row_length).cast("int").alias("class_index"),
            (index % row_length).alias("feature_index"),
        )
        .agg((F.sum("value") / F.sum("n_rows")).alias("gradient"))
    )


def fit_full_batch(
    rows: DataFrame,
    width: int,
    n_classes: int,
    n_steps: int,
    rate: float,
    momentum: float = 0.9,
) -> tuple[LinearHead, DataFrame]:
    """Run full-batch gradient descent from zero-initialised parameters.

    Returns the head and per-step metrics: pre-update loss and accuracy, and post-update norm.
    """
    check_head_size(n_classes * (width + 1))
    state = MomentumState.at_zero(n_classes, width)
    history = []
    with _cache_blocks(rows, width) as row_mean:
        for step in range(n_steps):
            loss, accuracy, gradient = _compute_metrics_and_gradient(
                row_mean, state.params
            )
            state.update(gradient, rate, momentum)
            history.append((step, loss, accuracy, np.linalg.norm(state.params)))
    schema = "step int, train_loss double, train_acc double, weight_norm double"
    return LinearHead(state.params), create_local_dataframe(
        rows.sparkSession, history, schema
    )


def fit_converged(
    rows: DataFrame,
    width: int,
    n_classes: int,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 1e-3,
    max_scans: int = 2_000,
) -> LinearHead:
    """Minimise the mean loss plus ``penalty`` times the squared weights; biases are not penalised.

    Scans dominate the cost, so the first computes the inputs' second moments to precondition
    L-BFGS, which then needs only a few dozen more. Stops when the gradient implies the objective is
    within about ``tolerance`` of its minimum. Classes with no rows still get finite parameters.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty there may be no best head")
    check_head_size(n_classes * (width + 1))
    ridge = np.append(np.full(width, 2 * penalty), 0)

    def has_converged(gradient: np.ndarray) -> bool:
        # The penalty's curvature bounds the remaining improvement from the weights. A bias can
        # improve the objective by at most about its gradient, as for a class with no rows.
        return np.square(gradient[:, :-1]).sum() / (4 * penalty) <= tolerance and (
            gradient[:, -1].clip(0).sum() <= tolerance
        )

    with _cache_blocks(rows, width) as row_mean:

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, _, gradient = _compute_metrics_and_gradient(row_mean, params)
            return loss + np.vdot(params, ridge * params) / 2, gradient + ridge * params

        initial_params = np.zeros((n_classes, width + 1))
        preconditioner = _build_whitening_preconditioner(row_mean, ridge, n_classes)
        best_params = lbfgs.minimise(
            objective, initial_params, preconditioner, has_converged, max_scans
        )
    return LinearHead(best_params)


@contextmanager
def _cache_blocks(rows: DataFrame, width: int) -> Iterator[_RowMean]:
    """Pack the rows once into cached binary blocks, which Spark recomputes on executor loss."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in Block.of_rows(batch, width).pieces():
                yield pa.RecordBatch.from_pylist([piece.pack()])

    def row_mean(sum_fn: Callable, length: int) -> np.ndarray:
        def compute_sums(batch: pa.RecordBatch) -> np.ndarray:
            unpacked = map(Block.unpack, buffers(batch))
            return sum(sum_fn(block.features, block.labels) for block in unpacked)

        return sum_vector(blocks_df, compute_sums, length, n_tasks) / n_rows

    input_df = rows.select("features", "label_index")
    if estimate_size_bytes(input_df) > _MIN_REPARTITION_BYTES:
        input_df = repartition_if_small(input_df)
    with default_settings(rows.sparkSession, CACHED_BLOCK_SETTINGS):
        blocks_df = map_batches(input_df, pack_batches, BLOCK_SCHEMA).persist()
        try:
            sizes_df = blocks_df.select("n_rows", F.spark_partition_id().alias("task"))
            n_rows, n_tasks = sizes_df.agg(F.sum("n_rows"), F.max("task") + 1).first()
            if not n_rows:
                raise ValueError("there are no training rows")
            yield row_mean
        finally:
            blocks_df.unpersist()


def _compute_metrics_and_gradient(
    row_mean: _RowMean, params: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Compute the mean loss, accuracy and mean gradient in a single scan."""
    means = row_mean(partial(_flat_totals, params), 2 + params.size)
    return means[0], means[1], means[2:].reshape(params.shape)


def _flat_totals(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    loss, n_correct, gradient = softmax.compute_totals(params, features, labels)
    return np.append([loss, n_correct], gradient)


def _build_whitening_preconditioner(
    row_mean: _RowMean, ridge: np.ndarray, n_classes: int
) -> lbfgs.Preconditioner:
    """Invert the inputs' second moments in block-diagonal form, which keeps the cost linear."""
    groups = np.split(
        np.arange(len(ridge)), range(_MOMENT_GROUP_SIZE, len(ridge), _MOMENT_GROUP_SIZE)
    )
    ends = np.cumsum([len(group) ** 2 for group in groups])

    def sum_second_moments(features: np.ndarray, _: np.ndarray) -> np.ndarray:
        inputs = softmax.add_bias_column(features)
        return np.concatenate(
            [(inputs[:, group].T @ inputs[:, group]).ravel() for group in groups]
        )

    inverses = [
        np.linalg.inv(
            moments.reshape(len(group), -1) / n_classes + np.diag(ridge[group])
        )
        for group, moments in zip(
            groups, np.split(row_mean(sum_second_moments, ends[-1]), ends)
        )
    ]
    return lambda gradient: np.hstack(
        [gradient[:, group] @ inverse for group, inverse in zip(groups, inverses)]
    )
