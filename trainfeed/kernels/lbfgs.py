"""Limited-memory BFGS (Nocedal, 1980), for objectives that require a table scan per evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Preconditioner = Callable[[np.ndarray], np.ndarray]

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


def minimise(
    objective: Objective,
    x0: np.ndarray,
    precondition: Preconditioner,
    has_converged: Callable[[np.ndarray], bool],
    max_evaluations: int,
) -> np.ndarray:
    """Minimise a smooth convex function and return a point where ``has_converged(gradient)`` holds.

    ``objective`` returns the value and the gradient. ``precondition(gradient)`` should approximate
    a Newton step to reduce the number of evaluations.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations):
        if has_converged(gradient):
            return x
        step = -step_size * _quasi_newton_step(gradient, history, precondition)
        new_value, new_gradient = objective(x + step)
        if new_value <= value + _SUFFICIENT_DECREASE * np.vdot(gradient, step):
            if np.vdot(step, new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            x = x + step
            value = new_value
            gradient = new_gradient
            step_size = 1.0
        elif (step_size := step_size / 4) < _MIN_STEP_SIZE:
            raise ArithmeticError(f"no step lowers the objective from {value}")
    raise ArithmeticError(f"no convergence within {max_evaluations} evaluations")


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence, precondition: Preconditioner
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = precondition(gradient)
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(
            grad_diff, precondition(grad_diff)
        )
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
