"""Conversions between Arrow batches and NumPy matrices.

Catalyst has no matrix multiplication, so tasks use NumPy to apply weights to whole Arrow batches.
Spark still handles the scans, partitioning, shuffles and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from gradfree.session import ship_package

Batches = Iterator[pa.RecordBatch]

TILE_ROWS = 256


def to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return a read-only matrix view of equal-length vectors, one per row, preserving the dtype."""
    widths = np.diff(vectors.offsets.to_numpy())
    if width is None:
        width = int(widths.max(initial=0))
    values = vectors.flatten()
    if vectors.null_count or values.null_count or (widths != width).any():
        raise ValueError(f"expected vectors of {width} non-null elements")
    return values.to_numpy().reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def one_hot_rows(labels: np.ndarray, n_classes: int) -> np.ndarray:
    """One-hot encode the labels, one row per label."""
    targets = labels[:, None] == np.arange(n_classes)
    if not targets.any(axis=1).all():
        raise ValueError(f"expected labels from 0 to {n_classes - 1}")
    return targets.view(np.uint8)


def slices(n_rows: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` rows."""
    return (slice(start, start + size) for start in range(0, n_rows, size))


def apply_tiled(
    function: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to fixed-size tiles, padding the last tile.

    Tiles fit in the CPU cache. They also ensure that identical rows give bitwise-identical results,
    because the BLAS summation order depends on the matrix shape.
    """
    results = []
    for row_slice in slices(max(len(matrix), 1), TILE_ROWS):
        tile = matrix[row_slice]
        n_padding = TILE_ROWS - len(tile)
        results.append(
            function(np.pad(tile, ((0, n_padding), (0, 0))) if n_padding else tile)
        )
    return np.concatenate(results)[: len(matrix)]


def split_by(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group a batch by the key columns and yield each group's key values and rows."""
    if not batch.num_rows:
        return
    group_ids = np.zeros(batch.num_rows, np.int64)
    for key in keys:
        encoded = pc.dictionary_encode(batch[key], null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1)
    for indices in groups:
        rows = batch if len(groups) == 1 else batch.take(indices)
        yield tuple(rows[key][0].as_py() for key in keys), rows


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``function`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_vectors(
    vector: Column, width: int, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-wise matrix function to an array column.

    The result is null if the vector is null, is not of length ``width`` or has a non-finite value.
    """
    ship_package(SparkSession.active())

    @arrow_udf("array<double>")
    def transform_vectors(vectors: pa.Array) -> pa.Array:
        width_mask = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
        valid_mask = width_mask.to_numpy(zero_copy_only=False, writable=True)
        filtered_vectors = vectors if valid_mask.all() else vectors.filter(width_mask)
        matrix = (
            filtered_vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
        if matrix.dtype.kind == "f":
            finite_mask = np.isfinite(matrix).all(axis=1)
            valid_mask[np.flatnonzero(valid_mask)] = finite_mask
            matrix = matrix[finite_mask]
        results = to_vectors(apply_tiled(function, matrix))
        if valid_mask.all():
            return results
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return transform_vectors(vector)
