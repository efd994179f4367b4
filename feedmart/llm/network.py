"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2_000
BATCH_ROWS = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3

# Every nth example is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.mean) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(features: np.ndarray, targets: np.ndarray, seed: int = 0) -> Network:
    """Train on targets in [0, 1] with Adam, then fit the temperature. With no examples, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    input_dim = features.shape[1]
    weights = (
        rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS)),
        *np.zeros((2, HIDDEN_UNITS)),
        np.zeros(1),
    )
    if not len(targets):
        return Network(np.zeros(input_dim), np.ones(input_dim), weights)

    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    train_inputs = features[~is_holdout]
    train_targets = targets[~is_holdout]
    network = Network(
        train_inputs.mean(axis=0), train_inputs.std(axis=0) + 1e-3, weights
    )
    train_inputs = (train_inputs - network.mean) / network.spread
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(train_targets), size=BATCH_ROWS)
        gradients = _gradients(weights, train_inputs[batch], train_targets[batch])
        step_size = (
            LEARNING_RATE
            * (1 - step / (STEPS + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), targets[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Label smoothing stops perfect logits driving it to zero."""
    if not len(targets):
        return 1.0
    smoothed_targets = (targets * len(targets) + 0.5) / (len(targets) + 1)

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature)
            - smoothed_targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    logit_grad = (_sigmoid(logits) - targets) / len(targets)
    hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_grad + WEIGHT_DECAY * hidden_weights,
        hidden_grad.sum(axis=0),
        hidden.T @ logit_grad + WEIGHT_DECAY * output_weights,
        logit_grad.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
