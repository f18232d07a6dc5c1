"""Lossless compression of arrays that are persisted between the passes of a job."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_ZSTD_CODEC = pa.Codec("zstd", compression_level=1)
_HEADER_BYTES = 8

# ``high`` and ``top`` hold the sign, the exponent and four bits of the mantissa.
_DOUBLE_PARTS_DTYPE = np.dtype(
    [("low", "<u4"), ("middle", "<u2"), ("high", "u1"), ("top", "u1")]
)


def compress(values: np.ndarray) -> pa.Buffer:
    """Compress an array with zstd. Suited to repetitive data such as pixels or one-hot targets."""
    content = _ZSTD_CODEC.compress(values.ravel())
    return pa.py_buffer(b"".join([values.nbytes.to_bytes(_HEADER_BYTES), content]))


def decompress(content: pa.Buffer) -> pa.Buffer:
    """Restore the raw array bytes from the output of :func:`compress`."""
    return _ZSTD_CODEC.decompress(
        content[_HEADER_BYTES:], int.from_bytes(content[:_HEADER_BYTES])
    )


def compress_doubles(arrays: Sequence[np.ndarray]) -> pa.Buffer:
    """Concatenate arrays of computed doubles and compress them to about 80% of their size.

    The values do not repeat, and their six low bytes are effectively random. Values of similar
    magnitude share their two high bytes, so only those are compressed, grouped by byte position.
    """
    parts = [
        np.ascontiguousarray(array, "<f8").ravel().view(_DOUBLE_PARTS_DTYPE)
        for array in arrays
    ]

    def concat_fields(*fields: str) -> np.ndarray:
        return np.concatenate([part[field] for field in fields for part in parts])

    low = concat_fields("low")
    middle = concat_fields("middle")
    high_bytes = compress(concat_fields("high", "top"))
    return pa.py_buffer(
        b"".join([len(low).to_bytes(_HEADER_BYTES), low, middle, high_bytes])
    )


def decompress_doubles(content: pa.Buffer) -> pa.Buffer:
    """Restore the raw float64 bytes from the output of :func:`compress_doubles`."""
    doubles = np.empty(int.from_bytes(content[:_HEADER_BYTES]), _DOUBLE_PARTS_DTYPE)
    offset = _HEADER_BYTES
    for field in ("low", "middle"):
        doubles[field] = np.frombuffer(
            content, _DOUBLE_PARTS_DTYPE[field], len(doubles), offset
        )
        offset += doubles[field].nbytes
    high_bytes = np.frombuffer(decompress(content[offset:]), np.uint8)
    doubles["high"], doubles["top"] = high_bytes.reshape(2, len(doubles))
    return pa.py_buffer(doubles.view("<f8"))
