"""Reproducible training of linear heads on feature vectors: ID order, zero-initialised weights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import full_batch, minibatch
from trainfeed.operators.fitting.feeds import Feed, store_in_key_order
from trainfeed.operators.fitting.grouped import fit_groups
from trainfeed.operators.fitting.grouped_full_batch import fit_groups_full_batch
from trainfeed.operators.fitting.progress import Fit
from trainfeed.operators.sampling import TRAIN
from trainfeed.queries import inputs
from trainfeed.queries.inputs import (
    N_CLASSES,
    LARGE_BATCH_WORKERS,
    FEATURE_DIM,
    WORKERS,
)
from trainfeed.sources import folders


def build_feature_feed(spark: SparkSession, sf_dir: str, n_shards: int = 1) -> Feed:
    """Build a feed of the valid training and validation samples, stored in ID order."""
    samples_df = inputs.read_valid_samples(spark, sf_dir)
    return store_in_key_order(samples_df, "sample_id", FEATURE_DIM, N_CLASSES, n_shards)


def fit_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five epochs of mini-batch SGD with batch size 32, learning rate 0.001 and momentum 0.9.

    Returns one row per epoch with the training metrics (computed before each update), the
    validation metrics and the end-of-epoch weight norm.
    """
    return (
        _fit_on_feature_vectors(spark, sf_dir, Optimizer(), Schedule(), "relay")
        .history(spark)
        .drop("lr")
    )


def fit_step_decay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``fit_head`` for ten epochs, multiplying the learning rate by 0.1 after the seventh."""
    fit_result = _fit_on_feature_vectors(
        spark, sf_dir, Optimizer(decay_every=7), Schedule(epochs=10), "relay"
    )
    return fit_result.history(spark)


def fit_data_parallel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``fit_head`` on two workers: one shard each, averaged gradients, 2x the learning rate.

    Each 64-row step depends on the previous one. To use more cores, see ``fit_wide_steps``.
    """
    fit_result = _fit_on_feature_vectors(
        spark, sf_dir, Optimizer(), Schedule(workers=WORKERS), "lockstep"
    )
    return fit_result.history(spark).drop("lr")


def fit_wide_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run large-batch training on eight workers, with about four steps per epoch.

    Returns one row per epoch and worker, with that worker's local training metrics.
    """
    with build_feature_feed(spark, sf_dir, LARGE_BATCH_WORKERS) as feed:
        schedule = Schedule.wide(feed.cycles[TRAIN].n_rows, LARGE_BATCH_WORKERS)
        history_df = (
            minibatch.fit_head(feed, Optimizer(), schedule)
            .worker_history(spark)
            .drop("lr")
        )
    batch_size = F.lit(schedule.batch_size).cast("long").alias("batch_size")
    return history_df.select("epoch", "shard", batch_size, *history_df.columns[2:])


def resume_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two workers for two epochs, then resume from the checkpoint in a new run.

    Returns the final parameters, which match those of an uninterrupted run. The last feature
    index holds the bias.
    """
    checkpoint_dir = folders.new_dir_path(spark, "epochs")
    schedule = Schedule(workers=WORKERS)
    _fit_on_feature_vectors(
        spark,
        sf_dir,
        Optimizer(),
        replace(schedule, epochs=2),
        "lockstep",
        checkpoint_dir,
    )
    head = _fit_on_feature_vectors(
        spark, sf_dir, Optimizer(), schedule, "lockstep", checkpoint_dir
    ).head
    parameters = F.posexplode(F.array_append("weights", F.col("bias")))
    return head.to_table(spark).select(
        "class_index", parameters.alias("feature_index", "weight")
    )


def fit_full_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 20 full-batch gradient steps with momentum, each a parallel scan of the training set.

    Returns one row per step with the pre-update loss and accuracy and the post-update weight norm.
    """
    train_df = inputs.read_valid_samples(spark, sf_dir, TRAIN)
    _, history_df = full_batch.fit_full_batch(
        train_df, FEATURE_DIM, N_CLASSES, n_steps=20, rate=0.01
    )
    return history_df


def fit_head_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a lightly regularised head to convergence and return its parameters, one row per class.

    Use this when the feature table is too large for sequential mini-batch training.
    """
    train_df = inputs.read_valid_samples(spark, sf_dir, TRAIN)
    return full_batch.fit_converged(
        train_df, FEATURE_DIM, N_CLASSES, penalty=0.005
    ).to_table(spark)


def fit_per_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a separate head, as in ``fit_head``, for each collection with at least one full batch.

    Returns one row per collection with its sizes, final training loss and validation loss.
    The fitted heads are available as ``heads`` on the result of ``fit_groups``.
    """
    samples_df = inputs.read_valid_samples(spark, sf_dir)
    return fit_groups(
        samples_df, "collection_id", "sample_id", FEATURE_DIM, N_CLASSES
    ).summary


def fit_collections_full_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and return one head per collection, using ten steps of full-batch gradient descent.

    Gradients are aggregated by collection, so the work stays distributed even with heavy data skew.
    """
    train_df = inputs.read_valid_samples(spark, sf_dir, TRAIN)
    return fit_groups_full_batch(
        train_df, "collection_id", "sample_id", FEATURE_DIM, N_CLASSES, n_steps=10
    )


def _fit_on_feature_vectors(
    spark: SparkSession,
    sf_dir: str,
    optimizer: Optimizer,
    schedule: Schedule,
    method: minibatch.Method,
    checkpoint_dir: str | None = None,
) -> Fit:
    with build_feature_feed(spark, sf_dir, schedule.workers) as feed:
        return minibatch.fit_head(feed, optimizer, schedule, checkpoint_dir, method)
