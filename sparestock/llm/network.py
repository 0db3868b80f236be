"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS, BATCH_ROWS = 3000, 256
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-3
TEMPERATURES = np.geomspace(0.25, 4, 49)

# Every nth row is held out of training for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Train the network and calibrate it on a stratified holdout. Labels range from 0 to 1."""
        held_out = np.zeros(len(labels), bool)
        label_order = np.argsort(labels, kind="stable")
        held_out[label_order[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
        network = cls.untrained(features.shape[1])
        if len(labels):
            network = replace(
                network, centre=features.mean(0), spread=features.std(0) + 1e-3
            )
            network._train(features[~held_out], labels[~held_out])
        return network.calibrated(features[held_out], labels[held_out])

    @classmethod
    def untrained(cls, input_dim: int) -> "Network":
        """Return a newly initialised network, which predicts 0.5 for every input."""
        w1 = np.random.default_rng(0).normal(size=(input_dim, HIDDEN_UNITS)) / np.sqrt(
            input_dim
        )
        weights = w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)
        return cls(np.zeros(input_dim), np.ones(input_dim), weights)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Pick the temperature minimising log loss. A prior keeps it near 1 on small samples."""
        logits = self._layers(features)[2] / TEMPERATURES[:, None]
        loss = (np.logaddexp(0, logits) - labels * logits).sum(axis=1) + np.log(
            TEMPERATURES
        ) ** 2
        return replace(self, temperature=float(TEMPERATURES[loss.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self._layers(features)[2] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        w1, _, w2, _ = self.weights
        inputs, hidden, logits = self._layers(features)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + WEIGHT_DECAY * w1,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + WEIGHT_DECAY * w2,
            grad_logits.sum(keepdims=True),
        ]

    def _train(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Train in place with Adam on random mini-batches, decaying the learning rate to 0."""
        rng = np.random.default_rng(1)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(labels), size=min(BATCH_ROWS, len(labels)))
            lr = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self._gradients(features[batch], labels[batch])
            for param, grad, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= lr * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
