"""Summary statistics for each input feature and hidden unit over all samples.

Tasks compute column-wise partial aggregates per batch, which Spark then merges. Exploding the
vectors instead would multiply the row count by several hundred.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from gradfree.functions.batches import Batches, map_batches, slices, to_matrix
from gradfree.functions.updates import activate
from gradfree.network import Network
from gradfree.operators.scoring import broadcast_networks

SUMMARY_ROWS = 1024


def pixel_profile(samples: DataFrame, divisor: float) -> DataFrame:
    """Profile the integer ``features``, divided by ``divisor``.

    Returns ``in_idx, n_nonzero, mean, stddev, is_constant``. Sums stay integers until the last
    step, so the sum-of-squares variance formula loses no precision and gives exactly 0 for a
    constant input.
    """

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slices(batch.num_rows, SUMMARY_ROWS):
                values = to_matrix(batch["features"][row_slice]).astype(
                    np.int64, casting="safe"
                )
                yield pa.record_batch(
                    {
                        "in_idx": np.arange(values.shape[1], dtype=np.int32),
                        "n": np.full(values.shape[1], len(values)),
                        "n_nonzero": np.count_nonzero(values, axis=0),
                        "total": values.sum(axis=0),
                        "squares": np.einsum("ij,ij->j", values, values),
                    }
                )

    schema = "in_idx int, n bigint, n_nonzero bigint, total bigint, squares bigint"
    n, total, sum_sq = (
        F.sum(col(c).cast("decimal(28)")) for c in ("n", "total", "squares")
    )
    variance_numerator = n * sum_sq - total * total
    scale = n.cast("double") * divisor
    return (
        map_batches(samples.select("features"), summarise, schema)
        .groupBy("in_idx")
        .agg(
            F.sum("n_nonzero").alias("n_nonzero"),
            (total.cast("double") / scale).alias("mean"),
            (sqrt(variance_numerator) / scale).alias("stddev"),
            (variance_numerator == 0).alias("is_constant"),
        )
    )


def unit_activity(samples: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Compute activation rate and mean and max activation per network, hidden layer and unit."""
    names = list(networks)
    networks_broadcast = broadcast_networks(list(networks.values()))

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slices(batch.num_rows, SUMMARY_ROWS):
                features = to_matrix(batch["features"][row_slice])
                for name, network in zip(names, networks_broadcast.value):
                    yield from _summarize_units(name, network, features)

    schema = (
        "network string, layer int, out_idx int, n bigint, n_active bigint, total double, "
        "peak double"
    )
    return (
        map_batches(samples.select("features"), summarise, schema)
        .groupBy("network", "layer", "out_idx")
        .agg(
            F.sum("n_active").alias("n_active"),
            (F.sum("n_active") / F.sum("n")).alias("active_share"),
            (F.sum("total") / F.sum("n")).alias("mean_activation"),
            F.max("peak").alias("max_activation"),
        )
    )


def _summarize_units(name: str, network: Network, features: np.ndarray) -> Batches:
    for layer, values in enumerate(network.pre_activations(features)[:-1], start=1):
        n_rows, n_units = values.shape
        activations = activate(values, network.activation)
        yield pa.record_batch(
            {
                "network": pa.repeat(name, n_units),
                "layer": np.full(n_units, layer, np.int32),
                "out_idx": np.arange(n_units, dtype=np.int32),
                "n": np.full(n_units, n_rows),
                "n_active": np.count_nonzero(values > 0, axis=0),
                "total": activations.sum(axis=0),
                "peak": activations.max(axis=0),
            }
        )
