"""Probability calibration for classifier scores, using temperature scaling."""

import numpy as np

_TEMPERATURES = np.geomspace(0.2, 20, 81)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out labels, or 1 if there are none."""
    if len(labels) == 0:
        return 1.0
    label_idx = np.arange(len(labels)), labels
    losses = [
        -np.log(softmax(logits / t)[label_idx] + 1e-12).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
