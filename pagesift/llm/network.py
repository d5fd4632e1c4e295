"""Two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

from pagesift.llm.training import Adam, prior_logit, sigmoid

_CALIBRATION_STRIDE = 8
_BATCH_SIZE = 128
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


class MLPClassifier(NamedTuple):
    """Binary classifier with input standardization, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """Center and scale the features for the first layer."""
        return (features - self.centre) / self.scale

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden-layer activations for standardized inputs."""
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        return (
            self.hidden(self.standardized(features)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 48, steps: int = 3_000
) -> MLPClassifier:
    """Train on 7/8 of the examples and fit the temperature on the held-out 1/8.

    If either class is missing, the model predicts the smoothed class prior for every input.
    """
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    params = [
        weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.array([prior_logit(labels)]),
    ]
    if len(np.unique(labels)) < 2:
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *params)
    network = MLPClassifier(
        features.mean(axis=0, dtype=np.float64), features.std(axis=0) + 1e-3, *params
    )
    holdout_idx = np.argsort(labels, kind="stable")[
        _CALIBRATION_STRIDE - 1 : -1 : _CALIBRATION_STRIDE
    ]
    train_idx = np.setdiff1d(np.arange(len(labels)), holdout_idx)
    optimizer = Adam(params, decay=0.3)
    for step in range(steps):
        batch = rng.choice(train_idx, _BATCH_SIZE)
        optimizer.step(
            _compute_gradients(network, features[batch], labels[batch]),
            rate=0.005 * (1 - step / steps),
        )
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[holdout_idx]), labels[holdout_idx]
        )
    )


def _compute_gradients(
    network: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs = network.standardized(features)
    hidden = network.hidden(inputs)
    logit_grad = (
        sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_grad = np.outer(logit_grad, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grad,
        hidden_grad.sum(axis=0),
        hidden.T @ logit_grad,
        logit_grad.sum(keepdims=True),
    ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy, or return 1 if there are no examples.

    Label smoothing depends on the sample size, so a few easy examples cannot make the model overconfident.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            np.argmin((np.logaddexp(0, scaled) - targets * scaled).mean(axis=1))
        ]
    )
