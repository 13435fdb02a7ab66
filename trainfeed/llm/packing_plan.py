"""Plan sequence packing from a length histogram: which sizes to combine, and how many times.

Sizes are whole units of window capacity, so the cost depends on window size, not corpus size.
Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_MATRIX_CELLS = 1 << 24


class WindowRun(NamedTuple):
    """A group of ``repeats`` windows, each holding one piece per entry in ``sizes``."""

    sizes: tuple[int, ...]
    repeats: int


def plan_windows(histogram: np.ndarray, depth: int) -> list[WindowRun]:
    """Return window runs that hold exactly ``histogram[s]`` pieces of each size ``s``.

    The last histogram index is the window capacity. Repeat counts for all combinations of up to
    ``depth`` sizes that fill a window are fitted to the histogram and rounded. Any remaining
    pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    combinations = []
    for sizes in _enumerate_size_combinations(capacity, depth, capacity):
        if histogram[list(sizes)].all():
            combinations.append(sizes)
        if len(combinations) * capacity > MAX_MATRIX_CELLS:
            raise ValueError(
                "too many length combinations; lower the depth or raise the grain"
            )
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], list(sizes), 1)

    # Weight residuals by token count, since short leftover pieces are the easiest to pack.
    weights = np.arange(capacity + 1) / capacity
    solution = nonnegative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )

    runs, remaining = [], histogram.astype(np.int64)
    for column in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        size_counts = Counter(combinations[column])
        repeats = min(
            round(solution[column]),
            *(remaining[size] // n for size, n in size_counts.items()),
        )
        if repeats:
            runs.append(WindowRun(combinations[column], int(repeats)))
            remaining -= packing_matrix[:, column].astype(np.int64) * repeats
    return runs + _pack_best_fit_decreasing(remaining)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson-Hanson algorithm).

    The solution has at most one non-zero per matrix row, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, np.intp)
    rows, columns = np.nonzero(matrix)
    entries = matrix[rows, columns]
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(8 * len(target) if len(solution) else 0):
        residual = target - matrix[:, active] @ solution[active]
        neg_gradient = np.bincount(columns, entries * residual[rows], len(solution))
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while True:
            submatrix = matrix[:, active]
            trial = np.linalg.solve(submatrix.T @ submatrix, submatrix.T @ target)
            if (trial >= 0).all():
                break
            current = solution[active]
            negative = np.flatnonzero(trial < 0)
            steps = current[negative] / (current[negative] - trial[negative])
            solution[active] = np.maximum(current + steps.min() * (trial - current), 0)
            solution[active[negative[steps.argmin()]]] = 0
            active = np.delete(active, negative[steps.argmin()])
        solution[active] = trial
    return solution


def _enumerate_size_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending tuples of up to ``depth`` sizes <= ``max_size`` that sum to ``capacity``."""
    if capacity == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
        for rest in _enumerate_size_combinations(capacity - size, depth - 1, size):
            yield (size, *rest)


def _pack_best_fit_decreasing(histogram: np.ndarray) -> list[WindowRun]:
    """Pack pieces largest first into the fullest windows they fit, a whole run at a time."""
    capacity = len(histogram) - 1
    runs_by_free_space: list[list[WindowRun]] = [[] for _ in range(capacity)]
    for size in range(capacity, 0, -1):
        count = int(histogram[size])
        while count:
            free_space = next(
                (space for space in range(size, capacity) if runs_by_free_space[space]),
                capacity,
            )
            run = (
                runs_by_free_space[free_space].pop()
                if free_space < capacity
                else WindowRun((), count)
            )
            per_window = min(free_space // size, count)
            n_windows = min(run.repeats, count // per_window)
            runs_by_free_space[free_space - per_window * size].append(
                WindowRun(run.sizes + (size,) * per_window, n_windows)
            )
            if run.sizes and n_windows < run.repeats:
                runs_by_free_space[free_space].append(
                    WindowRun(run.sizes, run.repeats - n_windows)
                )
            count -= per_window * n_windows
    return [run for runs in runs_by_free_space for run in runs]
