"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are an intercept plus one table lookup per feature and per selected feature pair.
The tables are learned by cyclic boosting of shallow trees, one term at a time. See Lou et al.,
"Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks low-support leaves."""

    bins: int = 64
    rounds: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 30
    rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept plus additive terms."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        """Serialise the model to a JSON string."""
        terms = [
            (t.features, [e.tolist() for e in t.edges], t.table.tolist())
            for t in self.terms
        ]
        return json.dumps({"intercept": self.intercept, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a model written by ``to_json``."""
        payload = json.loads(text)
        terms = [
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit_additive(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the interactions whose first tree has the highest residual gain.

    With no rows, or only one class, the model predicts the smoothed fraction of class 1.
    """
    n_positive = int(labels.sum())
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(log_odds)
        return labels - probs, probs * (1 - probs)

    def boost(terms: list[Term], rounds: int) -> None:
        term_cells = [term.cells(rows) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, term_cells):
                histograms = _build_histograms(
                    cells, compute_derivatives(), term.table.shape
                )
                step = config.rate * _fit_tree(histograms, config.ridge)[0]
                term.table[...] += step
                log_odds[...] += step.take(cells)

    main_effects = [
        _make_zero_term({i: _compute_bin_edges(column, config.bins)})
        for i, column in enumerate(rows.T)
    ]
    boost(main_effects, config.rounds)

    pair_edges = [_compute_bin_edges(column, config.pair_bins) for column in rows.T]
    binned = [
        np.searchsorted(edges, column) for edges, column in zip(pair_edges, rows.T)
    ]
    derivatives = compute_derivatives()

    def score_interaction(pair: tuple[int, int]) -> float:
        shape = tuple(len(pair_edges[i]) + 1 for i in pair)
        cells = binned[pair[0]] * shape[1] + binned[pair[1]]
        return _fit_tree(_build_histograms(cells, derivatives, shape), config.ridge)[1]

    varying_features = [i for i, edges in enumerate(pair_edges) if len(edges)]
    top_pairs = sorted(
        combinations(varying_features, 2), key=score_interaction, reverse=True
    )[: config.pairs]
    interactions = [
        _make_zero_term({i: pair_edges[i] for i in pair}) for pair in top_pairs
    ]
    boost(interactions, config.pair_rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next larger observed value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
        if len(distinct) > 1
        else np.empty(0)
    )


def _make_zero_term(edges: dict[int, np.ndarray]) -> Term:
    shape = [len(feature_edges) + 1 for feature_edges in edges.values()]
    return Term(tuple(edges), tuple(edges.values()), np.zeros(shape))


def _build_histograms(
    cells: np.ndarray, derivatives: Sequence[np.ndarray], shape: tuple
) -> np.ndarray:
    """Return the per-cell gradient and Hessian sums, stacked along the first axis."""
    return np.stack(
        [np.bincount(cells, d, np.prod(shape)).reshape(shape) for d in derivatives]
    )


def _fit_tree(histograms: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Fit a tree with up to four leaves and return its per-cell Newton step and total gain."""

    def compute_gain(totals: np.ndarray) -> np.ndarray:
        return totals[0] ** 2 / (totals[1] + ridge)

    def split_1d(span: slice) -> list[slice]:
        if span.stop - span.start < 2:
            return [span]
        left = histograms[:, span].cumsum(1)
        split = (
            span.start
            + 1
            + (compute_gain(left) + compute_gain(left[:, -1:] - left))[:-1].argmax()
        )
        return [slice(span.start, split), slice(split, span.stop)]

    def split_2d() -> list[tuple[slice, slice]]:
        top_left = histograms.cumsum(1).cumsum(2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        gains = sum(map(compute_gain, quadrants))[:-1, :-1]
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        axis_slices = [
            (slice(split + 1), slice(split + 1, None)) for split in (row, column)
        ]
        return [
            (rows, columns) for rows in axis_slices[0] for columns in axis_slices[1]
        ]

    if histograms.ndim == 2:
        leaves = [
            (leaf,)
            for child in split_1d(slice(0, histograms.shape[1]))
            for leaf in split_1d(child)
        ]
    else:
        leaves = split_2d()
    step = np.zeros(histograms.shape[1:])
    total_gain = 0.0
    for leaf in leaves:
        gradient = histograms[0][leaf].sum()
        hessian = histograms[1][leaf].sum()
        step[leaf] = gradient / (hessian + ridge)
        total_gain += gradient**2 / (hessian + ridge)
    return step, total_gain
