"""Closed-form updates for the alternating direction method of multipliers (ADMM).

The method keeps per-sample pre-activations ``z`` and activations ``a`` and couples them to the
weights with penalties: ``beta`` on ``z - W a`` and ``gamma`` on ``a - h(z)``. Each function below
minimizes over one of these variables with the others fixed, following Taylor et al., "Training
Neural Networks Without Gradients: A Scalable ADMM Approach" (ICML 2016).

Matrices have one row per sample. ``projection`` always means ``W a``, a layer's weighted input.
"""

from __future__ import annotations

import numpy as np

ACTIVATIONS = ("relu", "sigmoid")

NEWTON_STEPS = 2

_SPARSE_SELECT_THRESHOLD = 1 / 64


def activate(values: np.ndarray, activation: str) -> np.ndarray:
    """Apply the activation function ``h``."""
    if activation == "relu":
        return np.clip(values, 0.0, np.inf)
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-values))


class ActivationUpdate:
    """Solve for the activations that best fit the current and next layers' pre-activations.

    The solution is ``h(z)`` plus the next layer's residual multiplied by a gain matrix. The gain is
    the same for all samples, so it is precomputed.
    """

    def __init__(
        self, next_weights: np.ndarray, beta: float, gamma: float, activation: str
    ):
        system = next_weights @ next_weights.T + gamma / beta * np.eye(
            len(next_weights)
        )
        self._gain = np.linalg.solve(system, next_weights)
        self._next_weights = next_weights
        self._activation = activation

    def __call__(self, z: np.ndarray, next_z: np.ndarray) -> np.ndarray:
        activations = activate(z, self._activation)
        activations += (next_z - activations @ self._next_weights.T) @ self._gain
        return activations


def hidden_update(
    activations: np.ndarray,
    projection: np.ndarray,
    beta: float,
    gamma: float,
    activation: str,
) -> np.ndarray:
    """Update each hidden pre-activation to the lower-cost of two candidates.

    The candidates are the exact minimizers for ReLU over ``z >= 0`` and ``z <= 0``, and ties go to
    the non-negative one. Sigmoid has no closed-form solution and uses the same two candidates; see
    :func:`newton_hidden_update`.
    """
    z_pos = activations * (gamma / (gamma + beta))
    z_pos += projection * (beta / (gamma + beta))
    z_pos.clip(0.0, np.inf, out=z_pos)
    if activation == "relu":
        # Relative to z = 0, the candidates cut the cost by (gamma + beta) z_pos^2 and beta z_neg^2.
        return _fast_where(
            z_pos * -np.sqrt((gamma + beta) / beta) <= projection, z_pos, projection
        )

    def compute_cost(candidate: np.ndarray) -> np.ndarray:
        residual = activations - activate(candidate, activation)
        return gamma * residual**2 + beta * (candidate - projection) ** 2

    z_neg = np.minimum(projection, 0.0)
    return _fast_where(compute_cost(z_pos) <= compute_cost(z_neg), z_pos, z_neg)


def _fast_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Select between doubles like ``np.where``. May modify ``if_true`` in place.

    Uses a masked copy when few conditions are false. Otherwise uses a branchless bitwise select to
    avoid branch mispredictions.
    """
    if_true = np.asarray(if_true, float)
    if_false = np.asarray(if_false, float)
    n_false = condition.size - np.count_nonzero(condition)
    if n_false <= _SPARSE_SELECT_THRESHOLD * condition.size:
        if n_false:
            np.copyto(if_true, if_false, where=~condition)
        return if_true
    if_true = if_true.view(np.int64)
    if_false = if_false.view(np.int64)
    bits = if_true ^ if_false
    bits *= condition
    bits ^= if_false
    return bits.view(float)


def newton_hidden_update(
    activations: np.ndarray, projection: np.ndarray, beta: float, gamma: float
) -> np.ndarray:
    """Minimize the hidden-layer cost for sigmoid with Gauss-Newton steps from the projection.

    The ReLU candidates bias a sigmoid unit towards ``z = h(z)`` regardless of its input, degrading
    what the layer has learned. This update leaves units that satisfy their constraints unchanged.
    """
    estimate = projection
    for _ in range(NEWTON_STEPS):
        activated = activate(estimate, "sigmoid")
        slope = activated * (1.0 - activated)
        neg_gradient = gamma * slope * (activations - activated) + beta * (
            projection - estimate
        )
        estimate = estimate + neg_gradient / (gamma * slope * slope + beta)
    return estimate


def output_update(
    targets: np.ndarray, multiplier: np.ndarray, projection: np.ndarray, beta: float
) -> np.ndarray:
    """Minimize the squared loss, multiplier and penalty terms over the output pre-activations."""
    return (targets - multiplier + beta * projection) / (1 + beta)


def multiplier_step(
    outputs: np.ndarray, projection: np.ndarray, beta: float
) -> np.ndarray:
    """Return the Lagrange multiplier increment: the output constraint residual times ``beta``."""
    return beta * (outputs - projection)
