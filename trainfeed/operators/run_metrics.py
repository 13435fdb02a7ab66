"""Loss and accuracy of training runs, computed from the workers' batch log.

The log is aggregated to one row per run, epoch, phase and worker before any join, so a very long
run only adds scan cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.scalars import div
from trainfeed.functions.vectors import is_finite
from trainfeed.operators.sampling import TRAIN, VAL

BATCH_KEY = ("run_id", "epoch", "phase", "shard", "step")


def is_complete() -> Column:
    """Return whether a logged batch has non-null ``mean_loss`` and ``n_correct``."""
    return F.col("mean_loss").isNotNull() & F.col("n_correct").isNotNull()


def null_if_diverged(loss: Column) -> Column:
    """Return the aggregate ``loss``, or null if any batch's ``mean_loss`` is NaN or infinite."""
    return F.when(F.bool_and(is_finite("mean_loss")), loss)


def worker_metrics(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute metrics per run, epoch, phase and shard, joined with the run's settings.

    Batches are deduplicated; incomplete batches and unknown runs are dropped.
    ``loss`` and ``accuracy`` match what a training loop prints: they assume full batches, and the
    validation loss is an unweighted mean over batches. ``exact_*`` divide by the actual row count.
    """
    totals_df = (
        log_df.filter(is_complete())
        .select(*BATCH_KEY, "batch_rows", "mean_loss", "n_correct")
        .distinct()
        .groupBy("run_id", "epoch", "phase", "shard")
        .agg(
            F.count("*").alias("steps"),
            F.sum("batch_rows").alias("n_rows"),
            F.sum("n_correct").alias("n_correct"),
            null_if_diverged(F.sum(F.col("mean_loss") * F.col("batch_rows"))).alias(
                "loss_sum"
            ),
            null_if_diverged(F.avg("mean_loss")).alias("batch_mean"),
        )
    )
    nominal_rows = F.col("steps") * F.col("batch_size")
    train_loss = F.when(F.col("phase") == TRAIN, F.col("loss_sum") / nominal_rows)
    metrics = {
        "loss": train_loss.otherwise(F.col("batch_mean")),
        "accuracy": F.col("n_correct") / nominal_rows,
        "exact_loss": F.col("loss_sum") / F.col("n_rows"),
        "exact_accuracy": F.col("n_correct") / F.col("n_rows"),
    }
    return (
        totals_df.join(runs_df, "run_id")
        .withColumns(metrics)
        .drop("loss_sum", "batch_mean")
    )


def average_over_workers(worker_metrics_df: DataFrame) -> DataFrame:
    """Compute unweighted means per run, epoch and phase over the workers present in the log."""
    return worker_metrics_df.groupBy("run_id", "epoch", "phase").agg(
        F.count("*").cast("int").alias("n_shards"),
        _worker_mean("loss", F.lit(True)).alias("loss"),
        F.avg("accuracy").alias("accuracy"),
    )


def epoch_history(worker_metrics_df: DataFrame, learning_rate: Column) -> DataFrame:
    """Return one row per run and epoch with ``lr`` and each phase's means across workers."""
    means = [
        _worker_mean(metric, F.col("phase") == phase).alias(f"{phase}_{suffix}")
        for phase in (TRAIN, VAL)
        for metric, suffix in (("loss", "loss"), ("accuracy", "acc"))
    ]
    return worker_metrics_df.groupBy("run_id", "epoch").agg(
        F.first(learning_rate).alias("lr"), *means
    )


def decay_factor(epoch: Column, step_size: int, decay: float) -> Column:
    """Return the learning rate multiplier when ``decay`` is applied every ``step_size`` epochs."""
    return F.pow(F.lit(decay), div(epoch, step_size))


def last_validation(averaged_df: DataFrame) -> DataFrame:
    """Return each run's validation metrics from its last epoch, which may not be its best."""
    last_metrics = F.max_by(F.struct("epoch", "loss", "accuracy"), "epoch")
    return (
        averaged_df.filter(F.col("phase") == VAL)
        .groupBy("run_id")
        .agg(last_metrics.alias("last"))
        .select(
            "run_id",
            "last.epoch",
            F.col("last.loss").alias("val_loss"),
            F.col("last.accuracy").alias("val_acc"),
            F.when(F.col("last.loss").isNull(), "failed")
            .otherwise("ok")
            .alias("status"),
        )
    )


def _worker_mean(metric: str, condition: Column) -> Column:
    """Average ``metric`` over workers matching ``condition``; null if any of their values is null."""
    value = F.col(metric)
    return F.when(
        F.count_if(condition & value.isNull()) == 0, F.avg(F.when(condition, value))
    )
