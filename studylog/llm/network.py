"""A two-layer neural network for binary classification, with calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 64
_STEPS = 1_500
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 3e-3
_INPUT_DROPOUT = 0.2
_CALIBRATION_STRIDE = 5
_INPUT_CLIP = 6.0


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, self.standardised(features))[1].astype(np.float64)

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip the input features."""
        return np.clip(
            (features - self.centre) / self.spread, -_INPUT_CLIP, _INPUT_CLIP
        )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network and fit its temperature on a stratified 80/20 train/calibration split.

    Unless both classes are present, the network predicts the smoothed positive rate for every row.
    """
    n_features = features.shape[1]
    n_pos = int(labels.sum())
    rng = np.random.default_rng(seed)
    weights = [
        rng.standard_normal((n_features, _HIDDEN_UNITS), np.float32) / n_features**0.5,
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.log([(n_pos + 1) / (len(labels) - n_pos + 1)], dtype=np.float32),
    ]
    if n_pos in (0, len(labels)):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    is_holdout = np.zeros(len(labels), bool)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    _train_with_adam(
        weights, network.standardised(features[~is_holdout]), labels[~is_holdout], rng
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature by grid search, or 1 if there are no labels.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on small, separable samples.
    """
    if not len(labels):
        return 1.0
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    temperatures = np.geomspace(1 / 16, 16, 257)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train_with_adam(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy with Adam and linear learning rate decay. Updates weights in place."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        keep_mask = (
            rng.random((_BATCH_SIZE, inputs.shape[1]), np.float32) >= _INPUT_DROPOUT
        )
        batch = inputs[batch_indices] * keep_mask / (1 - _INPUT_DROPOUT)
        hidden, logits = _forward(weights, batch)
        d_logits = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        d_hidden = np.outer(d_logits, weights[2]) * (hidden > 0)
        grads = (
            batch.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(),
        )

        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            regularised_grad = grad + _WEIGHT_DECAY * param
            m += 0.1 * (regularised_grad - m)
            v += 0.001 * (regularised_grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-5)
