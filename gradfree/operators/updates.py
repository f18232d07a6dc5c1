"""The per-sample update steps of a sweep, as separate transformations of a training state table.

They use the same formulas as the trainer, for inspecting a run or building a custom schedule.
The ``network`` column identifies each row's run. Every step is row-wise and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, sqrt

from gradfree.functions import updates
from gradfree.functions.batches import (
    TILE_ROWS,
    Batches,
    map_batches,
    slices,
    split_by,
    to_matrix,
    to_vectors,
)
from gradfree.functions.draws import uniform_rows
from gradfree.run import Run
from gradfree.session import broadcast_weights
from gradfree.settings import Settings


def init_state(samples: DataFrame, settings: Settings) -> DataFrame:
    """Return the trainer's random initial state as ``sample_id, z1, z2, ..., multiplier``."""
    widths = {
        f"z{layer}": width for layer, width in enumerate(settings.layers[1:], start=1)
    }

    def init_batches(batches: Batches) -> Batches:
        for batch in batches:
            for tile in slices(batch.num_rows, TILE_ROWS):
                sample_ids = batch["sample_id"][tile].to_numpy()
                pre_activations = {
                    name: to_vectors(
                        uniform_rows(sample_ids, width, settings.seed, stream=layer)
                    )
                    for layer, (name, width) in enumerate(widths.items(), start=1)
                }
                yield pa.record_batch({"sample_id": sample_ids} | pre_activations)

    schema = "sample_id bigint, " + ", ".join(
        f"{name} array<double>" for name in widths
    )
    state = map_batches(
        samples.select(col("sample_id").cast("bigint")), init_batches, schema
    )
    multiplier = array_repeat(
        lit(float(settings.multiplier_start)), settings.layers[-1]
    )
    return state.withColumn("multiplier", multiplier)


def activation_update(states: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Update ``a1, a2`` to best fit the pre-activations of their own layer and the next."""

    def step(run: Run, *layers: np.ndarray) -> Iterator[np.ndarray]:
        beta = run.settings.beta
        gamma = run.settings.gamma
        activation = run.settings.activation
        for weights, z, z_next in zip(run.network.weights[1:], layers, layers[1:]):
            yield updates.ActivationUpdate(weights, beta, gamma, activation)(z, z_next)

    return _apply_update(
        states, runs, step, reads=["z1", "z2", "z3"], writes=["a1", "a2"]
    )


def hidden_update(states: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Update ``z1, z2`` element-wise to the lower-cost candidate, non-negative or non-positive."""

    def step(
        run: Run, features: np.ndarray, *hidden: np.ndarray
    ) -> Iterator[np.ndarray]:
        beta = run.settings.beta
        gamma = run.settings.gamma
        activation = run.settings.activation
        inputs = [run.network.inputs(features), *hidden]
        for weights, a_prev, a in zip(run.network.weights, inputs, hidden):
            yield updates.hidden_update(a, a_prev @ weights.T, beta, gamma, activation)

    return _apply_update(
        states, runs, step, reads=["features", "a1", "a2"], writes=["z1", "z2"]
    )


def output_update(states: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Update ``z3`` from the target, the multiplier and the last layer's projection."""

    def step(
        run: Run, target: np.ndarray, multiplier: np.ndarray, hidden: np.ndarray
    ) -> list:
        projection = hidden @ run.network.weights[-1].T
        return [
            updates.output_update(target, multiplier, projection, run.settings.beta)
        ]

    return _apply_update(
        states, runs, step, reads=["target", "multiplier", "a2"], writes=["z3"]
    )


def multiplier_update(states: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Set ``multiplier`` to the scaled output residual, overwriting the previous value."""

    def step(run: Run, outputs: np.ndarray, hidden: np.ndarray) -> list:
        projection = hidden @ run.network.weights[-1].T
        return [updates.multiplier_step(outputs, projection, run.settings.beta)]

    return _apply_update(states, runs, step, reads=["z3", "a2"], writes=["multiplier"])


def constraint_residuals(states: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Return ``network, term, rms, max_abs, penalty`` for each term of the training objective.

    A run has converged once the coupling terms between its layers are small.
    """
    columns = ["features", "target", "z1", "a1", "z2", "a2", "z3"]

    def summarise(name: str, run: Run, batch: pa.RecordBatch) -> pa.RecordBatch:
        features, target, z1, a1, z2, a2, z3 = (
            to_matrix(batch[column]) for column in columns
        )
        (w1, w2, w3), settings = run.network.weights, run.settings
        terms = {
            "z1": (settings.beta, z1 - run.network.inputs(features) @ w1.T),
            "z2": (settings.beta, z2 - a1 @ w2.T),
            "z3": (settings.beta, z3 - a2 @ w3.T),
            "a1": (settings.gamma, a1 - updates.activate(z1, settings.activation)),
            "a2": (settings.gamma, a2 - updates.activate(z2, settings.activation)),
            "target": (1.0, z3 - target),
        }
        return pa.RecordBatch.from_pylist(
            [
                {
                    "network": name,
                    "term": term,
                    "factor": float(factor),
                    "n": residual.size,
                    "squares": np.square(residual).sum(),
                    "max_abs": np.abs(residual).max(),
                }
                for term, (factor, residual) in terms.items()
            ]
        )

    schema = "network string, term string, factor double, n bigint, squares double, max_abs double"
    return (
        _map_by_run(states.select("network", *columns), runs, summarise, schema)
        .groupBy("network", "term")
        .agg(
            sqrt(F.sum("squares") / F.sum("n")).alias("rms"),
            F.max("max_abs").alias("max_abs"),
            F.sum(col("factor") * col("squares")).alias("penalty"),
        )
    )


def _apply_update(
    states: DataFrame,
    runs: Mapping[str, Run],
    step: Callable,
    reads: Sequence[str],
    writes: Sequence[str],
) -> DataFrame:
    def update_batch(name: str, run: Run, batch: pa.RecordBatch) -> pa.RecordBatch:
        results = step(run, *(to_matrix(batch[column]) for column in reads))
        keys = {"network": batch["network"], "sample_id": batch["sample_id"]}
        return pa.record_batch(
            keys | dict(zip(writes, map(to_vectors, results), strict=True))
        )

    schema = "network string, sample_id bigint, " + ", ".join(
        f"{w} array<double>" for w in writes
    )
    return _map_by_run(
        states.select("network", "sample_id", *reads), runs, update_batch, schema
    )


def _map_by_run(
    states: DataFrame,
    runs: Mapping[str, Run],
    func: Callable[[str, Run, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    n_bytes = sum(run.network.n_bytes for run in runs.values())
    runs_bc = broadcast_weights(states.sparkSession, dict(runs), n_bytes)

    def apply_by_run(batches: Batches) -> Batches:
        for batch in batches:
            for (name,), run_batch in split_by(batch, ["network"]):
                yield func(name, runs_bc.value[name], run_batch)

    return map_batches(
        states.filter(col("network").isin(list(runs))), apply_by_run, schema
    )
