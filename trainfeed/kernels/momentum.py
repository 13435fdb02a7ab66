"""Gradient descent with momentum on a linear head."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trainfeed.kernels import softmax


@dataclass(frozen=True)
class Optimizer:
    """Hyperparameters for SGD with momentum and optional step decay.

    If ``decay_every`` is set, the learning rate is multiplied by ``decay`` at that epoch interval.
    """

    rate: float = 0.001
    momentum: float = 0.9
    decay_every: int | None = None
    decay: float = 0.1

    def rate_at(self, epoch: int, workers: int = 1) -> float:
        """Return the learning rate for an epoch.

        It scales linearly with the worker count to match the global batch size (Goyal et al.).
        """
        n_decays = epoch // self.decay_every if self.decay_every else 0
        return self.rate * workers * self.decay**n_decays


@dataclass
class MomentumState:
    """Training state of a linear head: its parameters and their velocity."""

    params: np.ndarray
    velocity: np.ndarray

    @classmethod
    def at_zero(cls, n_classes: int, n_features: int) -> MomentumState:
        """Create the zero-initialised state that every fit starts from."""
        return cls(
            np.zeros((n_classes, n_features + 1)), np.zeros((n_classes, n_features + 1))
        )

    def update(
        self, gradient: np.ndarray, learning_rate: float, momentum: float
    ) -> None:
        """Apply one update from a mean gradient without mutating the previous ``params`` array."""
        self.velocity *= momentum
        self.velocity += gradient
        self.params = self.params - learning_rate * self.velocity

    def train(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
        momentum: float,
    ) -> np.ndarray:
        """Run one SGD step per row of ``labels``, using the matching batch of ``features``.

        Returns the total loss and number of correct predictions, measured before each update.
        """
        inputs = softmax.add_bias_column(features)
        logits = np.empty((len(labels), len(self.params), labels.shape[1]))
        label_indices = softmax.flat_label_indices(labels)
        exp_sums = np.empty(labels.shape)
        with np.errstate(over="ignore", invalid="ignore"):
            for x, z, batch_indices, batch_sums in zip(
                inputs, logits, label_indices, exp_sums
            ):
                logit_grads = softmax.compute_score_gradients(
                    self.params.dot(x.T, out=z), batch_indices, batch_sums
                )
                logit_grads *= 1 / len(x)
                self.update(logit_grads.dot(x), learning_rate, momentum)
            losses = np.log(exp_sums) - np.take_along_axis(
                logits.reshape(len(label_indices), -1), label_indices, 1
            )
            return np.array(
                [losses.sum(), np.count_nonzero(logits.argmax(axis=1) == labels)]
            )
