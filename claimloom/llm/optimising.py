"""Limited-memory BFGS (L-BFGS) minimisation of smooth functions (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LBFGS_HISTORY_SIZE = 8
MAX_BACKTRACKS = 20


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS from `x0` and return the final iterate. `objective` must return its value and gradient.

    Stops after `max_iter` iterations, or earlier if the backtracking line search finds no improvement.
    """
    x, history = x0, deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        for _ in range(MAX_BACKTRACKS):
            new_value, new_gradient = objective(x + step)
            if new_value < value:
                break
            step /= 2
        else:
            break
        if step @ (grad_delta := new_gradient - gradient) > 1e-20:
            history.append((step, grad_delta))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
