"""Mini-batch training state, small enough to send to tasks so that the data need not move."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.blocks import Block
from trainfeed.operators.sampling import TRAIN


@dataclass
class Learner:
    """Training state for a dataset of ``n_rows`` rows, including the remaining ``steps``.

    For each epoch, ``tallies`` holds each worker's total loss and correct prediction count, and
    ``params`` holds the weights after the epoch's latest step.
    """

    optimizer: Optimizer
    schedule: Schedule
    n_rows: int
    descent: MomentumState
    steps: range
    tallies: dict[int, np.ndarray] = field(default_factory=dict)
    params: dict[int, np.ndarray] = field(default_factory=dict)
    _waiting: Block | None = None

    @property
    def epoch_steps(self) -> int:
        """The number of steps per epoch."""
        return self.schedule.steps(TRAIN, self.n_rows)

    @property
    def epoch(self) -> int:
        """The epoch of the next step."""
        return self.steps.start // self.epoch_steps

    def means(self, epoch: int) -> np.ndarray:
        """Return the per-worker mean losses and accuracies for an epoch."""
        return self.tallies[epoch].T / (self.epoch_steps * self.schedule.batch_size)

    def read(self, pass_index: int, rows: Block) -> None:
        """Run as many single-worker training steps as this block of consecutive rows allows.

        Blocks must arrive in read order. Rows from completed steps are skipped, and rows that do
        not fill a batch are buffered until the next block.
        """
        if not self.steps:
            return
        batch_size = self.schedule.batch_size
        buffer = self._waiting or rows[:0]
        n_seen = (
            self.steps.start * batch_size
            + len(buffer)
            - pass_index * self.n_rows
            - rows.positions[0]
        )
        if n_seen < 0:
            raise ValueError(f"rows are missing before position {rows.positions[0]}")
        buffer = Block.concatenate([buffer, rows[n_seen:]])
        while n_steps := min(len(buffer) // batch_size, self._steps_left_in_epoch()):
            train_rows = buffer[: n_steps * batch_size]
            buffer = buffer[n_steps * batch_size :]
            features = train_rows.features.reshape(n_steps, batch_size, -1)
            labels = train_rows.labels
            metrics = self.descent.train(
                features,
                labels.reshape(n_steps, batch_size),
                self._rate(),
                self.optimizer.momentum,
            )
            self._record(n_steps, metrics[None])
        self._waiting = buffer

    def apply(self, gradient_sum: np.ndarray, metrics: np.ndarray) -> None:
        """Apply the next optimizer step using the gradient summed over all workers' batches."""
        mean_gradient = (
            gradient_sum.reshape(self.descent.params.shape) / self.schedule.step_rows
        )
        with np.errstate(over="ignore", invalid="ignore"):
            self.descent.update(mean_gradient, self._rate(), self.optimizer.momentum)
        self._record(1, metrics)

    def to_bytes(self) -> bytes:
        """Serialize the learner for storage in a binary column."""
        return cloudpickle.dumps(self)

    @staticmethod
    def from_bytes(content: bytes) -> Learner:
        """Deserialize a learner that ``to_bytes`` serialized during the same run."""
        return cloudpickle.loads(content)

    def _rate(self) -> float:
        return self.optimizer.rate_at(self.epoch, self.schedule.workers)

    def _steps_left_in_epoch(self) -> int:
        return min(
            self.epoch_steps - self.steps.start % self.epoch_steps, len(self.steps)
        )

    def _record(self, n_steps: int, metrics: np.ndarray) -> None:
        self.tallies[self.epoch] = self.tallies.get(self.epoch, 0) + metrics
        self.params[self.epoch] = self.descent.params
        self.steps = self.steps[n_steps:]
