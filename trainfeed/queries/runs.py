"""Metrics for past training runs, recomputed from the per-worker batch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators import run_metrics
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.plans.recipes import CHANNEL_FIRST
from trainfeed.queries import inputs

_WORKER_COLUMNS = (
    "run_id",
    "epoch",
    "shard",
    "steps",
    "loss",
    "accuracy",
    "exact_loss",
    "exact_accuracy",
)

_WORKER_METRICS_SQL = """
    SELECT run_id, epoch, phase, shard, count(*) AS steps,
           CASE WHEN NOT bool_and(isfinite(mean_loss)) THEN NULL
                WHEN phase = 'train' THEN sum(mean_loss * batch_rows) / sum(batch_size)
                ELSE avg(mean_loss) END AS loss,
           sum(n_correct) / sum(batch_size) AS accuracy,
           CASE WHEN bool_and(isfinite(mean_loss))
                THEN sum(mean_loss * batch_rows) / sum(batch_rows) END AS exact_loss,
           sum(n_correct) / sum(batch_rows) AS exact_accuracy
    FROM (SELECT DISTINCT * FROM step_log) JOIN training_runs USING (run_id)
    WHERE mean_loss IS NOT NULL AND n_correct IS NOT NULL
    GROUP BY run_id, epoch, phase, shard
"""

TRAIN_METRICS_SQL = (
    f"SELECT * EXCLUDE (phase) FROM ({_WORKER_METRICS_SQL}) WHERE phase = 'train'"
)


def train_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each worker's training loss and accuracy per epoch.

    Metrics are reported both as a training loop logs them, assuming every batch is full, and
    exactly, using actual row counts. Loss is null if the run diverged.
    """
    return (
        _compute_worker_metrics(spark, sf_dir)
        .filter(F.col("phase") == TRAIN)
        .select(*_WORKER_COLUMNS)
    )


VALIDATION_METRICS_SQL = f"""
    SELECT * EXCLUDE (phase) FROM ({_WORKER_METRICS_SQL}) WHERE phase = 'val'
"""


def validation_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``train_metrics`` for validation, where ``loss`` is the unweighted mean over batches."""
    return (
        _compute_worker_metrics(spark, sf_dir)
        .filter(F.col("phase") == VAL)
        .select(*_WORKER_COLUMNS)
    )


SHARD_METRIC_AVERAGE_SQL = f"""
    SELECT run_id, epoch, phase, count(*)::int AS n_shards,
           CASE WHEN count(loss) = count(*) THEN avg(loss) END AS loss, avg(accuracy) AS accuracy
    FROM ({_WORKER_METRICS_SQL}) GROUP BY ALL
"""


def shard_metric_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each epoch's loss and accuracy as unweighted means across the run's workers."""
    return run_metrics.average_over_workers(_compute_worker_metrics(spark, sf_dir))


TRAINING_HISTORY_SQL = f"""
    SELECT run_id, epoch,
           base_lr * workers * CASE WHEN recipe = 'chw' THEN pow(0.1, epoch // 7) ELSE 1 END AS lr,
           max(loss) FILTER (phase = 'train') AS train_loss,
           max(accuracy) FILTER (phase = 'train') AS train_acc,
           max(loss) FILTER (phase = 'val') AS val_loss,
           max(accuracy) FILTER (phase = 'val') AS val_acc
    FROM ({SHARD_METRIC_AVERAGE_SQL}) JOIN training_runs USING (run_id)
    GROUP BY ALL
"""


def training_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's learning curve: its training and validation metrics per epoch.

    ``lr`` is the effective learning rate, after scaling by the worker count and applying any decay.
    """
    optimizer = CHANNEL_FIRST.optimizer
    step_decay = run_metrics.decay_factor(
        F.col("epoch"), optimizer.decay_every, optimizer.decay
    )
    decay_factor = F.when(F.col("recipe") == CHANNEL_FIRST.name, step_decay).otherwise(
        1.0
    )
    learning_rate = F.col("base_lr") * F.col("workers") * decay_factor
    return run_metrics.epoch_history(
        _compute_worker_metrics(spark, sf_dir), learning_rate
    )


FINAL_EPOCH_METRICS_SQL = f"""
    SELECT run_id, epoch, loss AS val_loss, accuracy AS val_acc,
           CASE WHEN loss IS NULL THEN 'failed' ELSE 'ok' END AS status
    FROM ({SHARD_METRIC_AVERAGE_SQL}) WHERE phase = 'val'
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""


def final_epoch_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's validation metrics from its final epoch, which may not be its best."""
    return run_metrics.last_validation(shard_metric_average(spark, sf_dir))


def _compute_worker_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    log_df, runs_df = (
        inputs.table(spark, sf_dir, name) for name in ("step_log", "training_runs")
    )
    return run_metrics.worker_metrics(log_df, runs_df)
