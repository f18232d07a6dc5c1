"""Deterministic random initialization that depends only on a seed and the sample id.

``rand()`` is not reproducible across repartitioning or task retries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gradfree.functions.batches import slices, to_vectors
from gradfree.functions.md5 import md5_prefixes
from gradfree.session import ship_package

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough for the intermediate hash state to fit in the CPU cache.
_DIGEST_BATCH_SIZE = 2**15


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> np.uint64(30))) * _MULTIPLIERS[0]
    bits = (bits ^ (bits >> np.uint64(27))) * _MULTIPLIERS[1]
    return bits ^ (bits >> np.uint64(31))


def uniform_rows(
    sample_ids: np.ndarray, width: int, seed: int, stream: int
) -> np.ndarray:
    """Generate ``width`` uniform values in [0, 1) per id. Different streams are independent."""
    salt = _splitmix64(
        _splitmix64(np.array([seed % 2**64], np.uint64) + _INCREMENT)
        + np.uint64(stream)
    )
    row_seeds = _splitmix64(sample_ids.astype(np.uint64) * _INCREMENT + salt)
    increments = np.arange(1, width + 1, dtype=np.uint64) * _INCREMENT
    return (_splitmix64(row_seeds[:, None] + increments) >> np.uint64(11)) * 2.0**-53


def portable_uniform_vector(
    sample_id: Column, width: int, seed: int, stream: int
) -> Column:
    """Generate a vector like a row of :func:`uniform_rows`, reproducible in any engine with MD5.

    Element ``j`` is the first 32 bits of the digest of ``<seed>:z<stream>:<id>:<j>``, divided by
    2^32.
    """
    ship_package(SparkSession.active())

    @arrow_udf("array<double>")
    def generate_vectors(sample_ids: pa.Array) -> pa.Array:
        return to_vectors(
            _portable_uniform_rows(
                sample_ids.cast(pa.string()), width, f"{seed}:z{stream}"
            )
        )

    return generate_vectors(sample_id.cast("string"))


def _portable_uniform_rows(
    sample_ids: pa.StringArray, width: int, prefix: str
) -> np.ndarray:
    rows = np.empty((len(sample_ids), width))
    suffixes = pa.array(map(str, range(width)))
    row_keys = pc.binary_join_element_wise(
        prefix, sample_ids, ":", null_handling="skip"
    )
    for chunk in slices(len(rows), _DIGEST_BATCH_SIZE // width + 1):
        row_idx, col_idx = np.indices(rows[chunk].shape).reshape(2, -1)
        hash_keys = pc.binary_join_element_wise(
            row_keys[chunk].take(row_idx), suffixes.take(col_idx), ":"
        )
        rows[chunk] = md5_prefixes(hash_keys).reshape(-1, width) / 2.0**32
    return rows
