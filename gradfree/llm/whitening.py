"""PCA whitening of quantised embeddings using their exact covariance matrix.

Each task computes an exact integer Gram matrix and Spark sums the partial results, so the fit is
independent of partitioning and loses no precision when the mean is large. Only partial aggregates
the size of the covariance matrix are shuffled. See ``spectrum`` for the eigendecomposition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, greatest, lit, posexplode
from pyspark.sql.types import StructType

from gradfree.functions.batches import Batches, map_batches, slices, to_vectors
from gradfree.llm.documents import QUANTISED_LIMIT
from gradfree.llm.spectrum import MAX_WIDTH, leading_eigenpairs

# Chunk size and limb width for which sums of limb products are exact in double precision.
_EXACT_ROWS, _DIGIT_BITS = 2**12, 20
_ADDED_COLUMNS_SCHEMA = "whitened array<double>, deviation bigint"


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``n`` vectors with per-dimension ``sums``.

    The columns of ``components`` are unit vectors, ordered by variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the whitened vectors and their deviations, as defined in :meth:`transform`."""
        mean_floors, remainders = np.array(
            [divmod(total, self.n) for total in self.sums]
        ).T
        centred = vectors - mean_floors - remainders / self.n
        # Integer overflow wraps around, so the sum is correct whenever the true value fits.
        deviations = ((self.n * (vectors - mean_floors) - remainders) ** 2).sum(axis=1)
        overflow_mask = (deviations < 0) | (
            (centred**2).sum(axis=1) > 1.5 * 2**63 / self.n**2
        )
        whitened = centred @ (self.components / np.sqrt(self.variances))
        return whitened, pa.array(deviations, mask=overflow_mask)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the column ``vector`` with ``whitened`` and ``deviation``, without a shuffle.

        ``whitened`` is the centred vector projected onto each component, in standard deviations.
        ``deviation`` is the centred vector's exact squared norm times ``n`` squared, or null on
        int64 overflow. Rows with invalid vectors (see :func:`fit_whitening`) are dropped. Other
        columns pass through unless their name collides with an output column.
        """
        added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
        passthrough = df.drop("vector", *added_schema.names).schema

        def whiten(batches: Batches) -> Batches:
            for batch, vectors in _iter_valid_batches(batches, len(self.sums)):
                whitened, deviations = self.apply(vectors)
                cols = [
                    *batch.select(passthrough.names).columns,
                    to_vectors(whitened),
                    deviations,
                ]
                yield pa.record_batch(cols, [*passthrough.names, *added_schema.names])

        return map_batches(df, whiten, StructType([*passthrough, *added_schema]))

    def identity_error(self, df: DataFrame) -> float:
        """Return the max absolute difference between the whitened covariance and the identity."""

        def compute_partial_gram(batches: Batches) -> Batches:
            gram = np.zeros((size, size))
            for _, vectors in _iter_valid_batches(batches, len(self.sums)):
                augmented = _prepend_ones_column(self.apply(vectors)[0])
                gram += augmented.T @ augmented
            yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

        size = len(self.variances) + 1
        partials = map_batches(
            df.select("vector"), compute_partial_gram, "cell bigint, total double"
        )
        moments = np.zeros((size, size))
        for cell, total in partials.groupBy("cell").sum("total").collect():
            moments.flat[cell] = total
        moments /= max(moments[0, 0], 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def fit_whitening(df: DataFrame, n_components: int) -> WhiteningModel:
    """Fit up to ``n_components`` principal components to the integer array column ``vector``.

    Rows are not deduplicated. A vector is skipped as invalid if it is null or empty, has an element
    that is null or exceeds ``QUANTISED_LIMIT`` in magnitude, or does not have the most common
    length (ties go to the shortest). Zero-variance directions are dropped, so an empty table or
    one of identical vectors yields no components. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("expected at least one component")
    widths = df.groupBy(greatest(F.size("vector"), lit(0)).alias("width")).count()
    width, _ = widths.orderBy(col("width") == 0, desc("count"), "width").first() or (
        0,
        0,
    )
    if width > MAX_WIDTH:
        raise ValueError(
            f"most vectors have {width} entries, but the limit is {MAX_WIDTH}"
        )
    schema = "cell bigint, shift bigint, total decimal(28, 0)"
    partials = map_batches(
        df.select("vector"), partial(_compute_exact_gram, width), schema
    )
    totals = partials.groupBy("cell", "shift").sum("total").toArrow()
    gram = np.zeros((width + 1, width + 1), object)
    for cell, shift, total in zip(*(column.to_pylist() for column in totals.columns)):
        gram.flat[cell] += int(total) << shift
    gram += np.triu(gram, 1).T

    n, sums = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(sums, sums)
    divisor = max(n, 1) ** 2
    eigenvalues, components = leading_eigenpairs(df.sparkSession, scatter, n_components)
    variances = eigenvalues / float(divisor)
    return WhiteningModel(
        n, sums.tolist(), components, variances, scatter.trace() / divisor
    )


def whitening_report(df: DataFrame, n_components: int = 32) -> DataFrame:
    """Fit on all rows (``vec_id``, ``vector``) and return one row per valid vector and component.

    IDs may be null or duplicated. The columns are ``vec_id``, ``component`` (1-based), ``n``,
    ``deviation``, ``whitened``, ``explained`` (the component's explained variance ratio) and
    ``identity_error`` (measured over all rows).
    """
    df = df.select("vec_id", "vector")
    model = fit_whitening(df, n_components)
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    by_component = posexplode("whitened").alias("place", "value")
    return (
        model.transform(df)
        .select("vec_id", "deviation", by_component)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            col("value").alias("whitened"),
            get(variance_ratios, "place").alias("explained"),
            lit(model.identity_error(df)).alias("identity_error"),
        )
    )


def _iter_valid_batches(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch's valid rows and their vectors, skipping batches with no valid rows."""
    for batch in batches if width else ():
        batch = batch.filter(pc.equal(batch["vector"].value_lengths(), width))
        entries = (
            batch["vector"].flatten().cast(pa.int64()).fill_null(QUANTISED_LIMIT + 1)
        )
        vectors = entries.to_numpy().reshape(-1, width)
        in_range = ((vectors >= -QUANTISED_LIMIT) & (vectors <= QUANTISED_LIMIT)).all(
            axis=1
        )
        if in_range.any():
            yield batch.filter(in_range), vectors[in_range]


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so the Gram matrix also holds the row count and column sums."""
    return np.pad(matrix, ((0, 0), (1, 0)), constant_values=1)


def _compute_exact_gram(width: int, batches: Batches) -> Batches:
    """Yield the upper triangle of a partition's Gram matrix as partial sums keyed by bit shift.

    The caller must left-shift each ``total`` by its ``shift`` before summing across shifts.
    """
    totals = defaultdict(int)
    for _, vectors in _iter_valid_batches(batches, width):
        for row_slice in slices(len(vectors), _EXACT_ROWS):
            limbs = [_prepend_ones_column(vectors[row_slice])]
            while np.abs(limbs[-1]).max() >> _DIGIT_BITS:
                limbs[-1:] = limbs[-1] & 2**_DIGIT_BITS - 1, limbs[-1] >> _DIGIT_BITS
            limbs = [limb.astype(np.float64) for limb in limbs]
            for (i, left), (j, right) in product(enumerate(limbs), repeat=2):
                products = (left.T @ right).astype(np.int64)
                totals[(i + j) * _DIGIT_BITS] += products.astype(object)
    for shift, total in totals.items():
        cells = np.flatnonzero(np.triu(np.ones(total.shape, bool)))
        values = pa.array(total.take(cells).tolist(), pa.decimal128(28, 0))
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "total": values}
        )
