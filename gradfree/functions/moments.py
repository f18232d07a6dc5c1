"""Sufficient statistics for least-squares fits, sized by layer width rather than sample count.

For a layer with inputs ``a`` and outputs ``z``, the statistics depend on the solver:

* ``normal`` accumulates the sums of ``a a^T`` (``gram``) and ``z a^T`` (``cross``). It is several
  times faster, but its relative error grows with the square of the inputs' condition number: about
  1e-10 at a condition number of 1e3, and 1e-6 at 1e5.
* ``qr`` maintains the triangular ``factor`` of the rows ``[a z]``. Its error grows only linearly.

Statistics from disjoint sets of samples can be merged in any order, so Spark can aggregate them.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

SOLVERS = ("normal", "qr")

# Singular values of a layer's input below this fraction of the largest are treated as zero.
SINGULAR_CUTOFF = 1e-6


class MomentAccumulator(dict):
    """Flat arrays keyed by term. Terms prefixed with ``factor`` merge by QR; others are summed."""

    def add(self, term: str, values: np.ndarray) -> None:
        if term not in self:
            self[term] = np.array(values, np.float64).ravel()
        elif term.startswith("factor"):
            self[term] = _qr_upper_factor(
                np.vstack([_to_square_matrix(self[term]), _to_square_matrix(values)])
            ).ravel()
        else:
            self[term] += np.ravel(values)

    def add_samples(
        self, inputs: np.ndarray, outputs: np.ndarray, solver: str, layer: int = 1
    ) -> None:
        """Update a layer's statistics with a batch of samples."""
        if solver == "qr":
            term = f"factor:{layer}"
            rows = np.hstack([inputs, outputs])
            previous_factors = [_to_square_matrix(self[term])] if term in self else []
            self[term] = _qr_upper_factor(np.vstack([*previous_factors, rows])).ravel()
        else:
            self.add(f"gram:{layer}", inputs.T @ inputs)
            self.add(f"cross:{layer}", outputs.T @ inputs)

    def merged(self, other: MomentAccumulator) -> MomentAccumulator:
        """Return a new accumulator that combines this one with ``other``."""
        combined = MomentAccumulator()
        for term, values in [*self.items(), *other.items()]:
            combined.add(term, values)
        return combined

    def weighted(self, weight: float) -> MomentAccumulator:
        """Return a new accumulator with every sample weighted by ``weight``."""
        return MomentAccumulator(
            (
                term,
                values * (math.sqrt(weight) if term.startswith("factor") else weight),
            )
            for term, values in self.items()
        )

    def fit(self, n_inputs: int, layer: int = 1) -> np.ndarray:
        """Solve for a layer's minimum-norm least-squares weights, one row per output."""
        if f"factor:{layer}" in self:
            r_inputs, r_outputs = np.hsplit(
                _to_square_matrix(_require_finite(self[f"factor:{layer}"])), [n_inputs]
            )
            return np.linalg.lstsq(r_inputs, r_outputs, rcond=SINGULAR_CUTOFF)[
                0
            ].T * r_inputs.any(axis=0)
        return InputBasis.of(self[f"gram:{layer}"]).fit(self[f"cross:{layer}"])


class InputBasis(NamedTuple):
    """Eigenbasis spanning a layer's inputs.

    ``directions`` holds the eigenvectors of the Gram matrix, and ``energies`` the corresponding
    eigenvalues in ascending order.
    """

    directions: np.ndarray
    energies: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> InputBasis:
        """Eigendecompose a Gram matrix. Inputs that are always zero are excluded from the basis."""
        gram = _to_square_matrix(_require_finite(gram))
        active_mask = gram.diagonal() > 0
        if active_mask.all():
            return cls._of_live(gram)
        active_eigenvectors, eigenvalues = cls._of_live(
            gram[np.ix_(active_mask, active_mask)]
        )
        eigenvectors = np.zeros((len(gram), len(eigenvalues)))
        eigenvectors[active_mask] = active_eigenvectors
        return cls(eigenvectors, eigenvalues)

    @classmethod
    def _of_live(cls, gram: np.ndarray) -> InputBasis:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        cutoff_idx = (
            eigenvalues.searchsorted(SINGULAR_CUTOFF**2 * eigenvalues[-1])
            if len(gram)
            else 0
        )
        return cls(
            np.ascontiguousarray(eigenvectors[:, cutoff_idx:]), eigenvalues[cutoff_idx:]
        )

    def fit(self, cross: np.ndarray) -> np.ndarray:
        """Solve for the minimum-norm least-squares weights given the cross-moments ``cross``."""
        cross = _require_finite(cross).reshape(-1, len(self.directions))
        return (cross @ self.directions / self.energies) @ self.directions.T


def _require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise FloatingPointError("a layer's inputs or outputs are not finite")
    return values


def _to_square_matrix(flat: np.ndarray) -> np.ndarray:
    return flat.reshape(math.isqrt(flat.size), -1)


def _qr_upper_factor(rows: np.ndarray) -> np.ndarray:
    upper = np.linalg.qr(rows, mode="r")
    return np.vstack([upper, np.zeros((upper.shape[1] - len(upper), upper.shape[1]))])
