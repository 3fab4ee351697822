"""Projected L-BFGS for minimising a smooth convex function subject to lower bounds."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_MAX_ITERATIONS = 500
_MAX_LINE_SEARCH_STEPS = 30
_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Return the minimiser subject to ``lower_bounds``. ``objective`` returns value and gradient."""
    x, (value, grad) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        is_free = (x > lower_bounds) | (grad < 0)
        step = _newton_step(
            grad * is_free, ((s * is_free, y * is_free) for s, y in history)
        )
        for n_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            trial_x = np.maximum(x - step / 2**n_backtracks, lower_bounds)
            trial_value, trial_grad = objective(trial_x)
            if trial_value < value:
                break
        if value - trial_value <= _TOLERANCE * abs(value):
            break
        history.append((trial_x - x, trial_grad - grad))
        x, value, grad = trial_x, trial_value, trial_grad
    return x


def _newton_step(
    grad: np.ndarray, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the approximate inverse Hessian to ``grad`` using the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: the change in position and in gradient at each past step.
    """
    curvature_pairs = [(s, y) for s, y in history if s @ y > 1e-12]
    if not curvature_pairs:
        return grad / max(np.abs(grad).max(), 1)
    step, alphas = grad, []
    for s, y in reversed(curvature_pairs):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    s, y = curvature_pairs[-1]
    step = step * (s @ y) / (y @ y)
    for (s, y), alpha in zip(curvature_pairs, reversed(alphas)):
        step = step + s * (alpha - y @ step / (s @ y))
    return step
