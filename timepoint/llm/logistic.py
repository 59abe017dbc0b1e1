"""L2-regularised logistic regression on a bounded set of sparse examples, using L-BFGS (Nocedal, 1980)."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from timepoint.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_MOST_STEPS = 5000
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-5


class ExampleBlock(NamedTuple):
    """Sparse examples with their ``labels`` and ``weights``. ``sizes`` is the number of entries per example."""

    labels: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray


def fit_logistic(
    blocks: Sequence[ExampleBlock], num_features: int, l2_penalty: float
) -> np.ndarray:
    """Minimise the total loss over all blocks and return ``num_features`` coefficients followed by the bias."""

    def compute_loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty / 2 * (point[:-1] ** 2).sum()
        gradient = np.append(l2_penalty * point[:-1], 0)
        for labels, weights, sizes, features, values in blocks:
            terms = np.append(values * point.take(features), 0)
            margins = (
                np.add.reduceat(terms, np.cumsum(sizes) - sizes) * (sizes > 0)
                + point[-1]
            )
            errors = weights * (np.exp(-np.logaddexp(0, -margins)) - labels)
            loss += (weights * (np.logaddexp(0, margins) - labels * margins)).sum()
            np.add.at(gradient, features, values * np.repeat(errors, sizes))
            gradient[-1] += errors.sum()
        return loss, gradient

    params = np.zeros(num_features + 1)
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = compute_loss_and_gradient(params)
    for _ in range(_MOST_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := compute_loss_and_gradient(params + step))[0] > loss:
            step /= 2
        params += step
        if -(step * gradient).sum() <= _TOLERANCE * loss:
            return params
        history.append(
            (step, trial[1] - gradient, (step * (trial[1] - gradient)).sum())
        )
        loss, gradient = trial
    raise RuntimeError(
        f"the regression has not settled after {_MOST_STEPS} steps; raise its penalty"
    )


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over ``history``."""
    if not history:
        return gradient / max(1, np.sqrt((gradient**2).sum()))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append((step * direction).sum() / curvature)
        direction -= alphas[-1] * gradient_delta
    direction *= history[-1][2] / (history[-1][1] ** 2).sum()
    for step, gradient_delta, curvature in history:
        direction += step * (
            alphas.pop() - (gradient_delta * direction).sum() / curvature
        )
    return direction
