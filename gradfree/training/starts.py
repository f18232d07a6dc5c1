"""Initializers for per-sample training state."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

from gradfree.functions.batches import to_matrix
from gradfree.functions.draws import portable_uniform_vector, uniform_rows
from gradfree.run import Run
from gradfree.settings import Settings

# Per-layer pre-activations and the multiplier for a batch of samples.
State = tuple[list[np.ndarray], np.ndarray]
StateInitializer = Callable[[Run, pa.RecordBatch], State]


def random_start(run: Run, rows: pa.RecordBatch) -> State:
    """Draw uniform pre-activations deterministically from the run's seed and each sample ID."""
    settings = run.settings
    sample_ids = rows["sample_id"].to_numpy()
    pre_activations = [
        uniform_rows(sample_ids, width, settings.seed, stream=layer)
        for layer, width in enumerate(settings.layers[1:], start=1)
    ]
    return pre_activations, np.full_like(pre_activations[-1], settings.multiplier_start)


def init_from_forward_pass(run: Run, rows: pa.RecordBatch) -> State:
    """Initialize state from a forward pass. All constraints hold, so the multiplier is 0."""
    pre_activations = run.network.pre_activations(to_matrix(rows["features"]))
    return pre_activations, np.zeros_like(pre_activations[-1])


def stored_start(run: Run, rows: pa.RecordBatch) -> State:
    """Load state from the ``z1``, ``z2``, ... and ``multiplier`` columns, validating widths."""
    widths = run.settings.layers[1:]
    pre_activations = [
        to_matrix(rows[f"z{n}"], width) for n, width in enumerate(widths, start=1)
    ]
    return pre_activations, to_matrix(rows["multiplier"], widths[-1])


def with_portable_state(samples: DataFrame, settings: Settings) -> DataFrame:
    """Add MD5-based random state columns for :func:`stored_start`, reproducible on any engine."""
    state = {
        f"z{layer}": portable_uniform_vector(
            col("sample_id"), width, settings.seed, stream=layer
        )
        for layer, width in enumerate(settings.layers[1:], start=1)
    }
    multiplier = array_repeat(
        lit(float(settings.multiplier_start)), settings.layers[-1]
    )
    return samples.withColumns(state | {"multiplier": multiplier})
