"""Shared utilities for the neural models: named views of a flat weight vector and the Adam optimizer."""

from collections.abc import Mapping
from math import prod
from types import SimpleNamespace

import numpy as np


def named_views(
    shapes: Mapping[str, tuple[int, ...]], vector: np.ndarray
) -> SimpleNamespace:
    """Return consecutive slices of `vector` as named, zero-copy views with the given shapes."""
    slices = np.split(
        vector, np.cumsum([prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **dict(zip(shapes, map(np.reshape, slices, shapes.values())))
    )


def zero_vector(shapes: Mapping[str, tuple[int, ...]]) -> np.ndarray:
    return np.zeros(sum(prod(shape) for shape in shapes.values()), np.float32)


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out *= 0.5
    out += 0.5
    return out


class Adam:
    """Adam optimizer that updates a weight vector in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The epsilon terms stop the moments of unused weights decaying to very slow subnormal floats.
        self._mean += 0.1 * (gradient - self._mean + 1e-20)
        self._square += 0.01 * (gradient * gradient - self._square + 1e-14)
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._weights -= bias_corrected_rate * self._mean / np.sqrt(self._square)
