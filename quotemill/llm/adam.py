"""The Adam optimiser (Kingma and Ba, 2015) for the small models in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


def minimise(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam starting from ``weights``. The learning rate decays linearly to zero over the second half of the steps."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        bias_correction = (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        step_size = (
            learning_rate * min(1.0, 2 * (steps - step + 1) / steps) * bias_correction
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += (1 - MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
