"""Progress tracking, checkpoints and metric history for mini-batch training."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators.heads import LinearHead
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders

_METRICS = """
    train_loss double, train_acc double, val_loss double, val_acc double, weight_norm double
"""


@dataclass(frozen=True)
class EpochReport:
    """Metrics for one epoch: per worker for training, averaged over workers for validation."""

    epoch: int
    lr: float
    train_losses: list[float]
    train_accs: list[float]
    val_loss: float
    val_acc: float
    weight_norm: float


@dataclass
class Fit:
    """One head's optimizer, training state and reports for its completed epochs."""

    optimizer: Optimizer
    descent: MomentumState
    epochs: list[EpochReport] = field(default_factory=list)

    @property
    def head(self) -> LinearHead:
        """The fitted weights and biases."""
        return LinearHead(self.descent.params)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch, with all metrics as unweighted means over workers."""
        rows = [
            (e.epoch, e.lr, np.mean(e.train_losses), np.mean(e.train_accs))
            + (e.val_loss, e.val_acc, e.weight_norm)
            for e in self.epochs
        ]
        return create_local_dataframe(spark, rows, f"epoch int, lr double, {_METRICS}")

    def worker_history(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch and worker, with that worker's training metrics."""
        rows = [
            (e.epoch, shard, e.lr, *train_metrics, e.val_loss, e.val_acc, e.weight_norm)
            for e in self.epochs
            for shard, train_metrics in enumerate(zip(e.train_losses, e.train_accs))
        ]
        return create_local_dataframe(
            spark, rows, f"epoch int, shard int, lr double, {_METRICS}"
        )


@dataclass(frozen=True)
class Checkpoints:
    """Per-epoch checkpoints of parameters, velocities and reports.

    The epoch determines the feed offset to resume from. ``settings`` identifies the run, so that
    checkpoints from a different run are rejected.
    """

    spark: SparkSession
    folder: str
    settings: str

    def save(self, fits: Sequence[Fit]) -> None:
        """Write a checkpoint for fits that have just completed an epoch."""
        path = folders.new_dir_path(
            self.spark, f"epoch-{len(fits[0].epochs):06d}", self.folder
        )
        buffer = io.BytesIO()
        np.save(buffer, [(fit.descent.params, fit.descent.velocity) for fit in fits])
        folders.write_bytes(self.spark, f"{path}/state.npy", buffer.getvalue())
        reports = [[asdict(report) for report in fit.epochs] for fit in fits]
        folders.write_manifest(
            self.spark, path, {"settings": self.settings, "reports": reports}
        )

    def restore(
        self, optimizers: Sequence[Optimizer], max_epochs: int
    ) -> list[Fit] | None:
        """Load the latest committed checkpoint within ``max_epochs``, or return ``None``."""
        for path in folders.iter_committed_dirs(self.spark, self.folder, "epoch-"):
            manifest = folders.read_manifest(self.spark, path)
            if manifest["settings"] != self.settings:
                raise ValueError(
                    f"{path} belongs to another run: {manifest['settings']}"
                )
            if len(manifest["reports"][0]) <= max_epochs:
                states = np.load(
                    io.BytesIO(folders.read_bytes(self.spark, f"{path}/state.npy"))
                )
                return [
                    Fit(
                        optimizer,
                        MomentumState(*state),
                        [EpochReport(**report) for report in reports],
                    )
                    for optimizer, state, reports in zip(
                        optimizers, states, manifest["reports"]
                    )
                ]
        return None
