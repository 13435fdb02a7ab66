"""Scores, losses and gradients of a linear softmax classifier, in float64.

``params`` has one row per class: its weights, then its bias. Scores also have one row per class,
and a column per sample, because NumPy reduces far faster across rows than along short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROWS_IN_CACHE = 512


class BatchTotals(NamedTuple):
    """Loss, correct prediction count and loss gradient, summed over a batch."""

    loss: float
    n_correct: float
    gradient: np.ndarray


def add_bias_column(features: np.ndarray) -> np.ndarray:
    """Return the features as float64, with a column of ones appended for the bias."""
    inputs = np.empty((*features.shape[:-1], features.shape[-1] + 1))
    inputs[..., :-1], inputs[..., -1] = features, 1
    return inputs


def logsumexp(scores: np.ndarray) -> np.ndarray:
    """Compute ``ln(sum(e^score))`` for each sample without overflow."""
    max_scores = scores.max(axis=0)
    return max_scores + np.log(np.exp(scores - max_scores).sum(axis=0))


def predict_top_class(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sample's top class (lowest index on ties), its score and its probability."""
    max_scores = scores.max(axis=0)
    return (
        scores.argmax(axis=0).astype(np.int32),
        max_scores,
        1 / np.exp(scores - max_scores).sum(axis=0),
    )


def flat_label_indices(labels: np.ndarray) -> np.ndarray:
    """Return the index of each sample's true-class score in its batch's flattened scores."""
    return labels.astype(np.intp) * labels.shape[-1] + np.arange(labels.shape[-1])


def compute_score_gradients(
    scores: np.ndarray, label_indices: np.ndarray, exp_sums: np.ndarray
) -> np.ndarray:
    """Return the loss gradient with respect to the scores: probabilities minus one-hot labels.

    Shifts ``scores`` in place so that each sample's maximum is 0, and writes each sample's
    ``sum(e^score)`` to ``exp_sums``. The loss can be computed from these without another ``exp``.
    """
    scores -= np.maximum.reduce(scores)
    gradients = np.exp(scores)
    gradients /= np.add.reduce(gradients, out=exp_sums)
    gradients.ravel()[label_indices] -= 1
    return gradients


def compute_totals(
    params: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    with_gradient: bool = True,
) -> BatchTotals:
    """Compute totals over any number of rows, in chunks. Ties go to the lowest class index."""
    loss = 0.0
    n_correct = 0
    gradient = np.zeros_like(params)
    for start in range(0, len(labels), _ROWS_IN_CACHE):
        chunk = slice(start, start + _ROWS_IN_CACHE)
        inputs = add_bias_column(features[chunk])
        label_indices = flat_label_indices(labels[chunk])
        scores = params @ inputs.T
        exp_sums = np.empty(len(inputs))
        score_gradients = compute_score_gradients(scores, label_indices, exp_sums)
        loss += np.log(exp_sums).sum() - scores.take(label_indices).sum()
        n_correct += np.count_nonzero(scores.argmax(axis=0) == labels[chunk])
        if with_gradient:
            gradient += score_gradients @ inputs
    return BatchTotals(loss, n_correct, gradient)
