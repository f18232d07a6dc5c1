"""Small NumPy helpers for runs, ragged ranges and hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` offsets of each run of equal values."""
    return pairwise(run_bounds(values).tolist())


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one, given the run-start mask."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for short integer arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class RaggedArray:
    """Variable-length numeric lists in one contiguous buffer, so Arrow can bulk-copy each list."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self._dtype = values.dtype
        byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(values)),
        ]
        self._lists = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and offsets of the lists at ``indices``."""
        _, byte_offsets, content = self._lists.take(indices).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(indices) + 1)
        offsets = offsets >> self._dtype.itemsize.bit_length() - 1
        return np.frombuffer(content, self._dtype, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    # Shifts and multipliers from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd uint64 constants that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (seed % 2**31 << 32)) | 1


def pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize non-negative integer arrays, downcasting each to the smallest dtype that fits."""
    downcast = [
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
    ]
    header = [
        len(downcast),
        *(n for array in downcast for n in (array.itemsize, len(array))),
    ]
    padded = (array.tobytes() + bytes(-array.nbytes % 8) for array in downcast)
    return b"".join([np.array(header, np.int64).tobytes(), *padded])


def unpack_arrays(content: bytes) -> Iterator[np.ndarray]:
    """Yield read-only views of the arrays serialized by :func:`pack_arrays`."""
    n_arrays = int(np.frombuffer(content, np.int64, 1)[0])
    offset = 8 + 16 * n_arrays
    for itemsize, length in (
        np.frombuffer(content, np.int64, 2 * n_arrays, 8).reshape(-1, 2).tolist()
    ):
        yield np.frombuffer(content, f"u{itemsize}", length, offset)
        offset += itemsize * length + -itemsize * length % 8
