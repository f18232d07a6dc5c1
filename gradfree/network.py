"""A feed-forward network without biases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from gradfree.functions.updates import ACTIVATIONS, activate


@dataclass(frozen=True, eq=False)
class Network:
    """Weight matrices (one row per unit) and the activation function applied between layers.

    Inputs are divided by ``input_divisor`` before the first layer, so pixels can be stored,
    shuffled and passed to tasks as small integers rather than doubles.
    """

    weights: tuple[np.ndarray, ...]
    activation: str = "relu"
    input_divisor: float = 1.0

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"activation must be one of {ACTIVATIONS}, not {self.activation!r}"
            )
        for layer, (matrix, next_matrix) in enumerate(pairwise(self.weights), start=1):
            if next_matrix.shape[1] != matrix.shape[0]:
                raise ValueError(
                    f"layer {layer} has {matrix.shape[0]} units, "
                    f"but layer {layer + 1} takes {next_matrix.shape[1]} inputs"
                )

    @property
    def layers(self) -> tuple[int, ...]:
        """The layer widths, from input to output."""
        return (self.weights[0].shape[1], *(matrix.shape[0] for matrix in self.weights))

    @property
    def n_bytes(self) -> int:
        """The total size of the weights in bytes."""
        return sum(matrix.nbytes for matrix in self.weights)

    def keeping(self, units: Sequence[Sequence[int]]) -> Network:
        """Return a network pruned to the listed units of each hidden layer."""
        all_units = slice(None)
        selections = zip(
            self.weights, [*units, all_units], [all_units, *units], strict=True
        )
        weights = tuple(
            matrix[rows][:, columns] for matrix, rows, columns in selections
        )
        return replace(self, weights=weights)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Scale stored features to the float64 inputs of the first layer."""
        return np.divide(features, self.input_divisor, dtype=np.float64)

    def propagate(self, first_projection: np.ndarray) -> list[np.ndarray]:
        """Compute every layer's pre-activations from those of the first layer."""
        layers = [first_projection]
        for matrix in self.weights[1:]:
            layers.append(activate(layers[-1], self.activation) @ matrix.T)
        return layers

    def pre_activations(self, features: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return every layer's pre-activations, one row per sample."""
        return self.propagate(self.inputs(features) @ self.weights[0].T)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the raw output scores. The last layer is linear, with no softmax."""
        return self.pre_activations(features)[-1]
