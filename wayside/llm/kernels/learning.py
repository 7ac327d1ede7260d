"""Shared training utilities: the optimiser, batch sampling and activation functions."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimise_with_adamw(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> Weights:
    """Run AdamW with a learning rate that decays to zero. `gradient_fn` is called once per step."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 2 * (steps + 1 - step) / steps)
        for name, grad in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= step_size * (direction + decay * weights[name])
    return weights


def sample_balanced_batch(
    labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the indices of `batch_size` examples, half from each class."""
    return np.concatenate(
        [
            rng.choice(np.flatnonzero(labels == label), batch_size // 2)
            for label in (0, 1)
        ]
    )


def smoothed_base_rate(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed positive rate (0.5 without labels), a fallback when no model can be trained."""
    return float((labels.sum() + 1) / (len(labels) + 2))


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise random weights, scaled by the fan-in (the last axis) to preserve the input variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def tanh(values: np.ndarray) -> np.ndarray:
    """Compute tanh using `exp`, which is several times faster in NumPy."""
    with np.errstate(over="ignore"):
        return 2 / (1 + np.exp(-2 * values)) - 1


def segment_softmax(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each segment `offsets[i]:offsets[i + 1]`. Segments must be non-empty."""
    counts = np.diff(offsets)
    maxima = np.maximum.reduceat(values, offsets[:-1])
    exp_values = np.exp(values - np.repeat(maxima, counts))
    totals = np.add.reduceat(exp_values, offsets[:-1])
    return exp_values / np.repeat(totals, counts), maxima + np.log(totals)
