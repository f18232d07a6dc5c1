"""Jobs that run individual steps of the training algorithm on saved per-sample state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from gradfree.digits import TRAIN
from gradfree.functions.vectors import relu, sigmoid
from gradfree.operators import least_squares, updates
from gradfree.plans.inputs import (
    IMAGE_SETTINGS,
    image_samples,
    sample_states,
    stopped_runs,
    stopped_settings,
)
from gradfree.run import Run
from gradfree.settings import DEFAULT_SEED, Settings
from gradfree.sources.networks import WEIGHTS_TABLE
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table
from gradfree.training.saving import STATE_TABLE, save_result, state_trainer

# Maps each layer to its (input, output) columns in the saved state.
_LAYER_COLUMNS = {1: ("features", "z1"), 2: ("a1", "z2"), 3: ("a2", "z3")}


def init_state(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialise each training image with random pre-activations and an all-ones multiplier."""
    ids = image_samples(spark, data_dir, TRAIN).select("sample_id")
    # Each ID expands to kilobytes of state, so sizing by the input would give too few partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = replace(IMAGE_SETTINGS, seed=seed)
    return updates.init_state(
        ids.repartition(num_partitions, xxhash64("sample_id")), settings
    )


def relu_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ReLU to every sample's hidden pre-activations."""
    return _compute_activations(spark, data_dir, relu)


def sigmoid_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a numerically stable sigmoid to every sample's hidden pre-activations."""
    return _compute_activations(spark, data_dir, sigmoid)


def weight_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit every layer of every stopped network by least squares, in one pass over the state."""
    layers = array(
        *(
            struct(
                lit(layer).alias("layer"), col(a_col).alias("a"), col(z_col).alias("z")
            )
            for layer, (a_col, z_col) in _LAYER_COLUMNS.items()
        )
    )
    layer_io_df = sample_states(spark, data_dir).select("network", inline(layers))
    weights_df = least_squares.weight_update(
        layer_io_df, "a", "z", keys=["network", "layer"]
    )
    return least_squares.weight_entries(weights_df)


def activation_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each sample's activations to minimise the penalties of their layer and the next."""
    return _run_state_update(spark, data_dir, updates.activation_update)


def hidden_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each hidden pre-activation to its lower-cost candidate, non-negative or non-positive."""
    return _run_state_update(spark, data_dir, updates.hidden_update)


def output_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each sample's output pre-activations from its target, multiplier and projection."""
    return _run_state_update(spark, data_dir, updates.output_update)


def multiplier_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each sample's Lagrange multiplier from the residual of the output layer."""
    return _run_state_update(spark, data_dir, updates.multiplier_update)


def constraint_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layer constraint residuals for each stopped run."""
    runs = stopped_runs(spark, data_dir)
    return updates.constraint_residuals(sample_states(spark, data_dir), runs)


def train_epoch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each stopped network for one more epoch and return the updated per-sample state.

    The state is saved together with the new weights and their training loss and accuracy.
    """
    runs = {
        name: run.with_settings(max_epochs=run.epochs_done + 1)
        for name, run in stopped_runs(spark, data_dir).items()
    }
    store = _sweep_and_save(sample_states(spark, data_dir), runs, output_dir, sweeps=1)
    return store.read(STATE_TABLE).drop("features", "target")


def warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run warm-up sweeps on each stopped network from zero weights and return the new weights.

    The saved pre-activations are used as initial values, and the multiplier is fixed at 1. The
    resulting state is saved with the weights, ready for training epochs.
    """
    runs = {
        name: Run.start(replace(settings, warmup_sweeps=Settings.warmup_sweeps))
        for name, settings in stopped_settings(spark, data_dir).items()
    }
    initial_multiplier = array_repeat(lit(Settings.multiplier_start), size("target"))
    states = sample_states(spark, data_dir).withColumn("multiplier", initial_multiplier)
    store = _sweep_and_save(states, runs, output_dir, sweeps=Settings.warmup_sweeps)
    return least_squares.weight_entries(store.read(WEIGHTS_TABLE))


def _compute_activations(
    spark: SparkSession, data_dir: str, activation: Callable[[Column], Column]
) -> DataFrame:
    h1 = activation(col("z1")).alias("h1")
    h2 = activation(col("z2")).alias("h2")
    return sample_states(spark, data_dir).select("network", "sample_id", h1, h2)


def _run_state_update(
    spark: SparkSession,
    data_dir: str,
    update: Callable[[DataFrame, Mapping[str, Run]], DataFrame],
) -> DataFrame:
    """Apply ``update`` before deduplicating, since its output rows are narrower than its input."""
    updated_df = update(
        read_table(spark, data_dir, "sample_states"), stopped_runs(spark, data_dir)
    )
    return updated_df.dropDuplicates(["network", "sample_id"])


def _sweep_and_save(
    states: DataFrame, runs: Mapping[str, Run], output_dir: str | None, sweeps: int
) -> Store:
    store = Store(states.sparkSession, output_dir)
    with state_trainer(states, runs, is_spread=True) as trainer:
        for remaining in reversed(range(sweeps)):
            trainer.sweep(keep_state=remaining == 0)
        save_result(store, trainer, with_state=True)
    return store
