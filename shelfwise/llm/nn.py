"""What the small recurrent networks have in common: activations and the Adam optimiser."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def random_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    """Matrices with variance 1 / rows; vectors of zeros."""
    return {k: (rng.normal(0, s[0] ** -0.5, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}


class Adam:
    """Gradient steps with running first and second moments; gradients are clipped to a norm of 5."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.t = weights, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in weights.items()}
        self.v = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: Weights) -> None:
        self.t += 1
        norm = float(np.sqrt(sum((g * g).sum() for g in grads.values())))
        scale = min(1.0, 5 / (norm + 1e-9))
        for k, g in grads.items():
            g = g * scale
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            self.weights[k] -= self.rate * (self.m[k] / (1 - 0.9 ** self.t)) / (np.sqrt(self.v[k] / (1 - 0.99 ** self.t)) + 1e-7)
