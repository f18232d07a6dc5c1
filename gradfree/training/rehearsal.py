"""Synthetic replay of training samples that are no longer available."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from gradfree.digits import TRAIN
from gradfree.functions.batches import to_vectors
from gradfree.functions.moments import MomentAccumulator
from gradfree.operators.least_squares import moments
from gradfree.operators.samples import append_bias
from gradfree.run import Run
from gradfree.session import collect_small
from gradfree.training.starts import random_start
from gradfree.training.sweep import SamplePass

CLASS_KEYS = ("label", "n_inputs")
SYNTHETIC_SAMPLES_PER_INPUT = 16


def class_moments(samples: DataFrame) -> DataFrame:
    """Compute partial sums by :data:`CLASS_KEYS` encoding per-class count, mean and covariance."""
    inputs = append_bias(col("features")).alias("inputs")
    inputs_df = samples.select(
        "label", inputs, array().cast("array<double>").alias("outputs")
    )
    return moments(inputs_df, "inputs", "outputs", ["label"], "normal").filter(
        "term = 'gram:1'"
    )


class RehearsalMemory:
    """A ``Memory`` that approximates earlier samples from their merged :func:`class_moments`.

    Each class is represented by a fixed number of synthetic samples that match its mean and
    covariance exactly. They are included in every sweep, weighted to the class's real sample count.
    """

    def __init__(self, summaries: DataFrame, run: Run):
        self.sums = MomentAccumulator()
        self._classes = []
        for label, width, _, flat_gram in sorted(
            collect_small(summaries, run.settings.layers[-1])
        ):
            gram = np.reshape(flat_gram, (width, width))
            if gram[-1, -1] > 0:
                rows = _stand_ins(label, gram / gram[-1, -1])
                initial_pass = SamplePass(run)
                blocks = list(
                    initial_pass.enter("rehearsal", TRAIN, rows, random_start)
                )
                weight = gram[-1, -1] / rows.num_rows
                self._classes.append((weight, blocks))
                self.sums = self.sums.merged(initial_pass.totals.weighted(weight))

    def advance(self, run: Run) -> None:
        """Complete the current sweep with the run's weights and refresh ``sums``."""
        new_sums = MomentAccumulator()
        for weight, blocks in self._classes:
            sample_pass = SamplePass(run)
            blocks[:] = map(sample_pass.advance, blocks)
            new_sums = new_sums.merged(sample_pass.totals.weighted(weight))
        self.sums.update(new_sums)


def _stand_ins(label: int, second_moments: np.ndarray) -> pa.RecordBatch:
    mean = second_moments[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        second_moments[:-1, :-1] - np.outer(mean, mean)
    )
    covariance_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(min=0)) @ eigenvectors.T

    # Scaled orthonormal columns stacked on their negation have exactly mean 0 and covariance I.
    n_pairs = SYNTHETIC_SAMPLES_PER_INPUT * len(mean) // 2
    noise = np.linalg.qr(
        np.random.default_rng(label).normal(size=(n_pairs, len(mean)))
    )[0]
    features = mean + np.sqrt(n_pairs) * np.vstack([noise, -noise]) @ covariance_sqrt
    return pa.record_batch(
        {
            "sample_id": -1 - np.arange(len(features)) - label * len(features),
            "features": to_vectors(features),
            "label": np.full(len(features), label),
        }
    )
