"""Eigendecomposition of an integer scatter matrix via its exact characteristic polynomial.

The matrix is symmetric positive semidefinite. Its characteristic polynomial is computed modulo many
primes by Hessenberg reduction, then reconstructed with the Chinese remainder theorem. Each root is
isolated in integer arithmetic, and arbitrary-precision inverse iteration finds a corresponding
eigenvector. Primes and roots are independent, so they are distributed across tasks. Nothing is
rounded until the last step, so the rank is exact and small eigenvalues are as accurate as large
ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from gradfree.functions.batches import Batches, map_batches
from gradfree.session import check_broadcast_size

# Up to MAX_WIDTH products of two residues can be summed without overflowing 64 bits.
MAX_WIDTH, _PRIMES_BELOW = 2**11, 2**26
_ROOT_BITS = 96


def leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues, descending, and unit eigenvectors as columns.

    The matrix must contain Python integers. A repeated eigenvalue gets an arbitrary orthonormal
    basis of its eigenspace. Signs are chosen so each vector's largest-magnitude entry is positive.
    """
    primes = choose_crt_primes(scatter)
    residues = _map_on_executors(spark, polynomial_modulo, scatter, primes, "bigint")
    polynomial = crt_reconstruct(residues, primes)
    while not polynomial[-1]:
        polynomial.pop()
    root_indices = range(min(count, len(polynomial) - 1))
    eigenpairs = _map_on_executors(
        spark, partial(_compute_eigenpair, polynomial), scatter, root_indices, "double"
    )
    eigenpairs = np.array(eigenpairs).reshape(len(root_indices), len(scatter) + 1)
    vectors = np.linalg.qr(eigenpairs[:, 1:].T)[0]
    return eigenpairs[:, 0], vectors * np.sign(
        [max(vector, key=abs) for vector in vectors.T]
    )


def choose_crt_primes(scatter: np.ndarray) -> list[int]:
    """Choose primes whose product exceeds twice the magnitude of any polynomial coefficient."""
    # The absolute values of the coefficients sum to the product of (1 + eigenvalue) over all roots.
    bound = 2 * (2 + int(scatter.trace()) // max(len(scatter), 1)) ** len(scatter)
    primes = []
    divisors = np.arange(3, math.isqrt(_PRIMES_BELOW) + 1, 2)
    candidates = iter(range(_PRIMES_BELOW - 1, 0, -2))
    while bound:
        primes.append(
            next(candidate for candidate in candidates if (candidate % divisors).all())
        )
        bound //= primes[-1]
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute an integer matrix's characteristic polynomial modulo a prime, highest degree first."""
    hessenberg = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        pivot = row + hessenberg[row:, row - 1].argmax()
        if not hessenberg[pivot, row - 1]:
            continue
        hessenberg[[row, pivot]] = hessenberg[[pivot, row]]
        hessenberg[:, [row, pivot]] = hessenberg[:, [pivot, row]]
        factors = (
            hessenberg[row + 1 :, row - 1]
            * pow(int(hessenberg[row, row - 1]), -1, prime)
            % prime
        )
        hessenberg[row + 1 :] = (
            hessenberg[row + 1 :] - np.outer(factors, hessenberg[row])
        ) % prime
        hessenberg[:, row] = (
            hessenberg[:, row] + hessenberg[:, row + 1 :] @ factors
        ) % prime

    # Build each leading principal submatrix's polynomial (lowest degree first) from the smaller ones.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        polynomials[k + 1] = (
            np.roll(polynomials[k], 1) - weights @ polynomials[: k + 1]
        ) % prime
    return polynomials[size, ::-1].tolist()


def crt_reconstruct(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers from their residues, given one row per prime."""
    modulus = math.prod(primes)
    basis = [modulus // prime * pow(modulus // prime, -1, prime) for prime in primes]
    sums = (
        sum(r * weight for r, weight in zip(column, basis, strict=True))
        for column in zip(*residues)
    )
    return [(total + modulus // 2) % modulus - modulus // 2 for total in sums]


def isolate_root(polynomial: Sequence[int], place: int) -> tuple[Fraction, Fraction]:
    """Return tight bounds on the root at zero-based index ``place``, in descending order.

    The polynomial must be monic with only real, positive roots. Descartes' rule of signs then
    gives the exact number of roots above a point, counting multiplicity.
    """
    # The last two coefficients give a lower bound on the smallest root.
    shift = _ROOT_BITS + 2 + (abs(polynomial[-2]) // abs(polynomial[-1])).bit_length()
    scaled = [coefficient << shift * n for n, coefficient in enumerate(polynomial)]
    low = 0
    high = -scaled[1]
    n_above_low = len(scaled) - 1
    n_above_high = 0
    while high - low > low >> _ROOT_BITS:
        mid = (low + high) // 2
        if n_above_low - n_above_high > 1:
            n_above_mid = _count_roots_above(scaled, mid)
        else:
            value = reduce(lambda acc, coefficient: acc * mid + coefficient, scaled)
            n_above_mid = (
                n_above_low if value * (-1) ** n_above_low > 0 else n_above_high
            )
        if n_above_mid > place:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return Fraction(low, 2**shift), Fraction(high, 2**shift)


def null_vector(
    scatter: np.ndarray, low: Fraction, high: Fraction, seed: int
) -> np.ndarray:
    """Compute a unit eigenvector for a tightly bounded eigenvalue; ``seed`` sets the initial guess."""
    size = len(scatter)
    shift = high + (high - low) * Fraction(8, 7)
    with localcontext(prec=len(str(scatter.trace() // (high - low))) + 30):
        lu = np.frompyfunc(Decimal, 1, 1)(scatter)
        lu[np.diag_indices(size)] -= Decimal(shift.numerator) / shift.denominator
        permutation = np.arange(size)
        for row in range(size - 1):
            swap = [row, row + np.abs(lu[row:, row]).argmax()]
            lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
            lu[row + 1 :, row] /= lu[row, row]
            lu[row + 1 :, row + 1 :] -= lu[row + 1 :, row, None] * lu[row, row + 1 :]

        vector = np.frompyfunc(Decimal, 1, 1)(
            np.random.default_rng(seed).normal(size=size)
        )
        for _ in range(2):
            vector = vector[permutation]
            for row in range(size):
                vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
            for row in reversed(range(size)):
                vector[row] /= lu[row, row]
                vector[:row] -= lu[:row, row] * vector[row]
        return (vector / (vector @ vector).sqrt()).astype(np.float64)


def _count_roots_above(polynomial: Sequence[int], point: int) -> int:
    """Count the sign changes in the polynomial's Taylor coefficients at ``point``."""
    signs = []
    while polynomial:
        *polynomial, value = accumulate(
            polynomial, lambda acc, coefficient: acc * point + coefficient
        )
        signs += [value > 0] * (value != 0)
    return sum(left != right for left, right in pairwise(signs))


def _compute_eigenpair(
    polynomial: Sequence[int], scatter: np.ndarray, place: int
) -> list[float]:
    low, high = isolate_root(polynomial, place)
    return [float(high), *null_vector(scatter, low, high, seed=place)]


def _map_on_executors(
    spark: SparkSession,
    function: Callable[[np.ndarray, int], list],
    scatter: np.ndarray,
    arguments: Sequence[int],
    element_type: str,
) -> list[list]:
    """Evaluate ``function(scatter, argument)`` for each argument on the executors."""

    def apply(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            results = [
                function(broadcast_scatter.value, arguments[n])
                for n in batch["id"].to_pylist()
            ]
            yield batch.append_column("result", pa.array(results))

    check_broadcast_size(scatter.size * (int(scatter.trace()).bit_length() // 8 + 4))
    broadcast_scatter = spark.sparkContext.broadcast(scatter)
    schema = f"id bigint, result array<{element_type}>"
    rows = map_batches(spark.range(len(arguments)), apply, schema).collect()
    broadcast_scatter.destroy()
    return [row.result for row in sorted(rows)]
