"""A two-layer neural network for binary classification, calibrated by temperature scaling.

Temperature scaling is from Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural
networks", 2017: every logit is divided by a single scalar fitted on held-out examples.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 64

_STEPS, _BATCH_ROWS = 3000, 256
_LEARNING_RATE, _WEIGHT_DECAY = 3e-3, 1e-4

# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.9, 0.999)

# Every fifth example of each class is held out to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(1 / 8, 64, 361)


@dataclass(frozen=True)
class FeedForwardNetwork:
    """A network with standardised inputs, one ReLU hidden layer and one output, both with biases."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each input row."""
        hidden = (
            inputs - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each input row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def train_network(
    inputs: np.ndarray, labels: np.ndarray, seed: int = 0
) -> FeedForwardNetwork:
    """Train a network on 0/1 labels. Training is deterministic for the same rows and seed.

    If either class is missing, the network predicts the Laplace-smoothed positive rate for every
    input, which is 0.5 when there are no examples.
    """
    n_features = inputs.shape[1]
    n_positive = labels.sum()
    if not 0 < n_positive < len(labels):
        bias = np.log((n_positive + 1) / (len(labels) - n_positive + 1))
        empty = np.empty(0)
        return FeedForwardNetwork(
            np.zeros(n_features),
            np.ones(n_features),
            np.empty((n_features, 0)),
            empty,
            empty,
            bias,
        )
    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    network = _descend(
        inputs[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    temperature = fit_temperature(
        network.logits(inputs[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature, or 1 if there are no labels.

    Labels are Laplace-smoothed so that perfectly separated logits do not become overconfident.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _descend(
    inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> FeedForwardNetwork:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to 0."""
    mean = inputs.mean(axis=0, dtype=float)
    std = inputs.std(axis=0, dtype=float)
    scale = np.where(std > 1e-6, std, 1)
    n_features = inputs.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(()),
    ]
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in _ADAM_BETAS
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            (inputs[batch_indices] - mean) / scale, labels[batch_indices], *weights
        )
        bias_correction = (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
            1 - _ADAM_BETAS[0] ** step
        )
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (gradient - m)
            v += (1 - _ADAM_BETAS[1]) * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return FeedForwardNetwork(mean, scale, *weights)


def _compute_gradients(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_weights: np.ndarray,
    hidden_bias: np.ndarray,
    output_weights: np.ndarray,
    output_bias: np.ndarray,
) -> list[np.ndarray]:
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
