"""Samples and their training state, stacked into blocks of a few hundred per DataFrame row.

Training reads and rewrites the state in every sweep. As in MLlib's block solvers, stacking lets a
whole matrix pass between the JVM and Python as one value instead of element by element. The
values are losslessly compressed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from gradfree.functions.batches import Batches, to_vectors
from gradfree.functions.compression import (
    compress,
    decompress,
    compress_doubles,
    decompress_doubles,
)
from gradfree.functions.moments import MomentAccumulator
from gradfree.run import Run

BLOCK_BYTES = 2**20
MIN_BLOCK_ROWS = 512

_INPUT_FIELDS = ("sample_ids", "features", "targets")
_MATRICES = (*_INPUT_FIELDS, "multiplier", "activations", "pre_activations")

# A pass over the samples yields two kinds of rows: a ``block`` with its ``split``, and one of a
# task's partial sums as ``term`` and ``total``. Spark passes a struct between operators as is,
# whereas it would copy top-level binary columns at every step.
ARROW_PASS_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "split": pa.string(),
        "block": pa.struct(dict.fromkeys(_MATRICES, pa.binary())),
        "term": pa.string(),
        "total": pa.list_(pa.float64()),
    }
)
PASS_SCHEMA = from_arrow_schema(ARROW_PASS_SCHEMA)

_EMPTY_ROW = {field.name: pa.nulls(1, field.type) for field in ARROW_PASS_SCHEMA}
_TYPES_BY_SIZE = {1: np.uint8, 4: np.float32, 8: np.float64}


@dataclass(frozen=True)
class Block:
    """A batch of samples from one run and split, stored as matrices with one row per sample.

    Only training samples have state. Between sweeps it consists of the multiplier and the hidden
    activations; pre-activations are derived from those and the weights, and stored only on request.
    Ids, features and targets are immutable, so a deserialized block caches them in ``compressed``.
    """

    run: str
    split: str
    sample_ids: np.ndarray
    features: np.ndarray
    targets: np.ndarray
    multiplier: np.ndarray | None = None
    activations: Sequence[np.ndarray] = ()
    pre_activations: Sequence[np.ndarray] = ()
    compressed: Sequence[pa.Buffer] = ()

    def to_batch(self) -> pa.RecordBatch:
        """Serialize this block as one row of :data:`PASS_SCHEMA`."""
        multiplier = [] if self.multiplier is None else [self.multiplier]
        inputs = self.compressed or map(
            compress, [self.sample_ids, self.features, self.targets]
        )
        state = map(
            _serialize_state, [multiplier, self.activations, self.pre_activations]
        )
        block = pa.StructArray.from_arrays(
            list(map(_as_binary, [*inputs, *state])), _MATRICES
        )
        return _build_pass_row(
            run=_as_string(self.run), split=_as_string(self.split), block=block
        )


def read_blocks(batches: Batches, runs: Mapping[str, Run]) -> Iterator[Block]:
    """Deserialize rows of :data:`PASS_SCHEMA` into blocks backed by views of the Arrow buffers."""
    for batch in batches:
        run_names = batch["run"].to_pylist()
        splits = batch["split"].to_pylist()
        for run_name, split, row in zip(run_names, splits, batch["block"]):
            n_inputs, *hidden, n_outputs = runs[run_name].settings.layers
            compressed = [row[field].as_buffer() for field in _INPUT_FIELDS]
            ids, features, targets = map(decompress, compressed)
            sample_ids = np.frombuffer(ids, np.int64)
            n_rows = len(sample_ids)
            multiplier = _deserialize_state(row["multiplier"], n_rows, [n_outputs])
            yield Block(
                run=run_name,
                split=split,
                sample_ids=sample_ids,
                features=_as_matrices(features, n_rows, [n_inputs])[0],
                targets=_as_matrices(targets, n_rows, [n_outputs])[0],
                multiplier=multiplier[0] if multiplier else None,
                activations=_deserialize_state(row["activations"], n_rows, hidden),
                pre_activations=_deserialize_state(
                    row["pre_activations"], n_rows, [*hidden, n_outputs]
                ),
                compressed=compressed,
            )


def totals_to_batches(run_name: str, totals: MomentAccumulator) -> Batches:
    """Yield a task's partial sums for one run as rows of :data:`PASS_SCHEMA`."""
    for term, total in totals.items():
        yield _build_pass_row(
            run=_as_string(run_name),
            term=_as_string(term),
            total=to_vectors(total[None]),
        )


def sample_bytes(layers: Sequence[int]) -> int:
    """Estimate the memory footprint of one sample during a sweep."""
    return 8 * sum(layers)


def stored_bytes(layers: Sequence[int], has_state: bool = True) -> int:
    """Estimate the uncompressed storage size of one sample between sweeps."""
    return 4 * layers[0] + 8 * sum(layers[1:]) * has_state


def block_rows(layers: Sequence[int]) -> int:
    """Return a block size, in samples, that multiplies efficiently and still fits in cache."""
    return max(BLOCK_BYTES // sample_bytes(layers), MIN_BLOCK_ROWS)


def downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast a matrix of finite values to the smallest dtype that represents them exactly."""
    if not np.isfinite(matrix).all():
        raise ValueError("features and targets must be finite")
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in (np.uint8, np.float32):
            if np.array_equal(downcast := matrix.astype(dtype), matrix):
                return downcast
    return matrix.astype(np.float64)


def _build_pass_row(**values: pa.Array) -> pa.RecordBatch:
    columns = list((_EMPTY_ROW | values).values())
    return pa.RecordBatch.from_arrays(columns, schema=ARROW_PASS_SCHEMA)


@functools.lru_cache
def _as_string(text: str) -> pa.Array:
    return pa.array([text], pa.string())


def _as_binary(content: pa.Buffer | None) -> pa.Array:
    if content is None:
        return pa.nulls(1, pa.binary())
    offsets = np.array([0, content.size], np.int32)
    return pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(offsets), content])


def _serialize_state(matrices: Sequence[np.ndarray]) -> pa.Buffer | None:
    return compress_doubles(matrices) if matrices else None


def _deserialize_state(
    value: pa.BinaryScalar, n_rows: int, widths: Sequence[int]
) -> list[np.ndarray]:
    return (
        _as_matrices(decompress_doubles(value.as_buffer()), n_rows, widths)
        if value.is_valid
        else []
    )


def _as_matrices(
    buffer: pa.Buffer, n_rows: int, widths: Sequence[int]
) -> list[np.ndarray]:
    flat = np.frombuffer(buffer, _TYPES_BY_SIZE[buffer.size // (n_rows * sum(widths))])
    matrices = []
    for width in widths:
        matrices.append(flat[: n_rows * width].reshape(n_rows, width))
        flat = flat[n_rows * width :]
    return matrices
