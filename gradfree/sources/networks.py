"""Save and load networks as tables with one row per unit: ``<key>, layer, out_idx, weights``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from gradfree.digits import MAX_PIXEL_VALUE
from gradfree.functions.batches import split_by, to_matrix, to_vectors
from gradfree.functions.vectors import all_finite, has_width
from gradfree.network import Network
from gradfree.run import Run
from gradfree.session import check_broadcast_size, collect_small, batch_keys_by_size
from gradfree.settings import DEFAULT_PATIENCE, Settings, activation_name
from gradfree.sources.store import Commit, Snapshot, Store

MAX_NETWORKS = 100_000

WEIGHTS_TABLE = "network_weights"

# Default network name for jobs that save a single network.
MODEL = "model"

Matrices = tuple[np.ndarray, ...]


def load_weights(weight_rows: DataFrame, key: str) -> dict[Any, Matrices]:
    """Collect each key's weight matrices in key order, after checking the broadcast size limit."""
    check_broadcast_size(sum(_sizes(weight_rows, key).values()))
    return _collect_weights(weight_rows, key)


def load_weights_in_batches(
    weight_rows: DataFrame, key: str
) -> Iterator[dict[Any, Matrices]]:
    """Like :func:`load_weights`, but yield batches of keys that each fit the broadcast limit."""
    sizes = _sizes(weight_rows, key)
    for batch_keys in batch_keys_by_size(sizes):
        check_broadcast_size(sum(sizes[name] for name in batch_keys))
        yield _collect_weights(weight_rows.filter(col(key).isin(batch_keys)), key)


def _sizes(weight_rows: DataFrame, key: str) -> dict[Any, int]:
    sizes = weight_rows.groupBy(key).agg(8 * F.sum(size("weights")))
    return dict(sorted(collect_small(sizes, MAX_NETWORKS)))


def _collect_weights(weight_rows: DataFrame, key: str) -> dict[Any, Matrices]:
    sort_columns = [key, "layer", "out_idx"]
    table = weight_rows.select(*sort_columns, "weights").toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in sort_columns]
    ).combine_chunks()
    weights_by_key = {}
    for batch in table.to_batches():
        for (name, layer), units in split_by(batch, [key, "layer"]):
            previous_layers = weights_by_key.get(name, ())
            is_contiguous = np.array_equal(
                units["out_idx"].to_numpy(), np.arange(units.num_rows)
            )
            if layer != len(previous_layers) + 1 or not is_contiguous:
                raise ValueError(
                    f"{key} {name}: a layer or unit is missing or repeated"
                )
            matrix = to_matrix(units["weights"]).astype(np.float64)
            if not np.isfinite(matrix).all():
                raise ValueError(f"{key} {name}: layer {layer} is not finite")
            weights_by_key[name] = (*previous_layers, matrix)
    return weights_by_key


def gather_networks(
    weight_rows: DataFrame, key: str, layers: Sequence[int]
) -> DataFrame:
    """Aggregate weights into ``<key>, status, units``, validating each network against ``layers``.

    The status is the first that applies of ``bad_shape`` (a null row, wrong length or out-of-range
    index), ``incomplete`` and ``not_finite``, otherwise ``ok``. Only rows with a valid shape are
    collected, so a key with many malformed rows does not cause a straggler task.
    """
    has_valid_shape = lit(False)
    for layer, (n_inputs, n_units) in enumerate(pairwise(layers), start=1):
        has_valid_index = (col("layer") == layer) & col("out_idx").between(
            0, n_units - 1
        )
        has_valid_shape |= has_valid_index & has_width(col("weights"), n_inputs)
    unit = struct(
        "layer", "out_idx", col("weights").cast("array<double>").alias("weights")
    )
    status = (
        when(~bool_and(has_valid_shape), "bad_shape")
        .when(count("*") != sum(layers[1:]), "incomplete")
        .when(~bool_and(all_finite(col("weights"))), "not_finite")
        .otherwise("ok")
    )
    units = sort_array(collect_list(when(has_valid_shape, unit)))
    return weight_rows.groupBy(key).agg(status.alias("status"), units.alias("units"))


def load_settings(networks: DataFrame) -> dict[str, Settings]:
    """Load settings from the ``networks`` table, keyed and sorted by network name."""
    return {
        row.network: _settings_from_row(row)
        for row in sorted(collect_small(networks, MAX_NETWORKS))
    }


def load_catalogue(networks: DataFrame, weight_rows: DataFrame) -> dict[str, Run]:
    """Load the runs described in the ``networks`` table, keyed and sorted by network name.

    Raises ``ValueError`` if a network's weights are incomplete or do not match its declared widths.
    """
    metadata = {row.network: row for row in collect_small(networks, MAX_NETWORKS)}
    weights = load_weights(
        weight_rows.filter(col("network").isin(list(metadata))), "network"
    )
    if missing := sorted(metadata.keys() - weights.keys()):
        raise ValueError(f"no weights for {', '.join(missing)}")
    runs = {}
    for name, row in sorted(metadata.items()):
        settings = _settings_from_row(row)
        network = Network(weights[name], settings.activation, settings.input_divisor)
        counters = {"epochs_done": row.epochs_done, "stale_epochs": row.stale_epochs}
        runs[name] = Run(settings, network, row.best_loss, **counters)
    return runs


def _settings_from_row(row: Row) -> Settings:
    return Settings(
        layers=(row.n_inputs, row.n_hidden, row.n_hidden, row.n_outputs),
        activation=activation_name(row.h_function),
        beta=row.beta,
        gamma=row.gamma,
        warmup_sweeps=0,
        patience=DEFAULT_PATIENCE,
        input_divisor=MAX_PIXEL_VALUE if row.input_kind == "pixels" else 1.0,
    )


def unit_rows(network: Network) -> pa.Table:
    """Convert a network's weights to an Arrow table of ``layer, out_idx, weights``."""
    return pa.concat_tables(
        pa.table(
            {
                "layer": np.full(len(matrix), layer, np.int32),
                "out_idx": np.arange(len(matrix), dtype=np.int32),
                "weights": to_vectors(matrix),
            }
        )
        for layer, matrix in enumerate(network.weights, start=1)
    )


def weights_table(spark: SparkSession, runs: Mapping[str, Run]) -> DataFrame:
    """Convert the runs' weights to a DataFrame of ``network, layer, out_idx, weights``."""
    schema = "network string, layer int, out_idx int, weights array<double>"
    tables = []
    for name, run in runs.items():
        units = unit_rows(run.network)
        tables.append(units.add_column(0, "network", pa.repeat(name, units.num_rows)))
    return spark.createDataFrame(
        pa.concat_tables(tables) if tables else [], schema
    ).coalesce(1)


def save_runs(commit: Commit, runs: Mapping[str, Run]) -> DataFrame:
    """Save weights as a table, with settings and counters in the commit metadata."""
    commit.notes["runs"] = {
        name: {
            "settings": asdict(run.settings),
            "best_loss": run.best_loss,
            "warmups_done": run.warmups_done,
            "epochs_done": run.epochs_done,
            "stale_epochs": run.stale_epochs,
            "best_epoch": run.best_epoch,
            "stopped": run.stopped,
        }
        for name, run in runs.items()
    }
    return commit.replace(WEIGHTS_TABLE, weights_table(commit.spark, runs))


def load_runs(snapshot: Snapshot) -> dict[str, Run]:
    """Restore runs exactly as saved by :func:`save_runs`."""
    weights = load_weights(snapshot.read(WEIGHTS_TABLE), "network")
    runs = {}
    for name, metadata in snapshot.notes["runs"].items():
        run_state = dict(metadata)
        settings = Settings(**run_state.pop("settings"))
        network = Network(weights[name], settings.activation, settings.input_divisor)
        runs[name] = replace(Run.start(settings, network), **run_state)
    return runs


def load_model(spark: SparkSession, model_dir: str, name: str | None = None) -> Network:
    """Load a network from a job's output directory. Pass ``name`` if the job saved several."""
    runs = load_runs(Store(spark, model_dir).snapshot())
    if (name or MODEL) not in runs:
        raise ValueError(
            f"no network {name or MODEL} among {sorted(runs)} in {model_dir}"
        )
    return runs[name or MODEL].network
