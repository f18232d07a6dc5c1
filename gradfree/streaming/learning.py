"""Incremental training on streaming samples, without rereading historical data.

Historical samples are summarized as moments (sums of products), whose size depends only on the
vector dimensions. Moments and weights are published in one commit per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform
from pyspark.sql.streaming import StreamingQuery

from gradfree.digits import TRAIN
from gradfree.operators.least_squares import moments, solve_moments, with_zero_sample
from gradfree.operators.samples import held
from gradfree.operators.totals import merge_totals
from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.sources.networks import MODEL, save_runs
from gradfree.sources.store import Commit, Store
from gradfree.streaming.delivery import Trigger, commit_batches, deduplicate_stream
from gradfree.training.rehearsal import CLASS_KEYS, RehearsalMemory, class_moments
from gradfree.training.saving import HISTORY_TABLE
from gradfree.training.trainer import train

LAYER_TABLE = "layer_weights"

_MOMENTS_TABLE = "moments"
_CLASS_MOMENTS_TABLE = "class_moments"


def track_least_squares(
    samples: DataFrame,
    n_inputs: int,
    n_outputs: int,
    store: Store,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain the exact least-squares fit of ``target`` on ``features`` over all samples seen."""

    def refit(batch_df: DataFrame, commit: Commit) -> None:
        padded_df = with_zero_sample(batch_df, features=n_inputs, target=n_outputs)
        moments_df = moments(padded_df, "features", "target")
        if _MOMENTS_TABLE in commit:
            moments_df = moments_df.unionByName(commit.read(_MOMENTS_TABLE))
        merged_df = commit.replace(
            _MOMENTS_TABLE, merge_totals(moments_df, ["n_inputs"])
        )
        commit.replace(LAYER_TABLE, solve_moments(merged_df))

    deduplicated_df = deduplicate_stream(
        samples.select("sample_id", "features", "target"), "sample_id"
    )
    return commit_batches(deduplicated_df, store, refit, trigger)


def train_online(
    samples: DataFrame,
    settings: Settings,
    store: Store,
    trigger: Trigger = None,
    retention: float = 1.0,
) -> StreamingQuery:
    """Train a network on a stream of labelled samples, publishing weights after every micro-batch.

    Every update, regardless of size, trains on the new samples plus a ``RehearsalMemory`` that
    summarizes earlier samples by per-class count, mean and covariance. These statistics are
    independent of the hidden layers, and each run starts with a warm-up, so a small or imbalanced
    micro-batch can neither cause catastrophic forgetting nor stall training if it arrives first.
    A ``retention`` below 1 decays the weight of earlier samples on each update to adapt to drift.

    The ``history`` table holds per-epoch metrics on each update's own samples, by ``split``.
    """
    if not 0 <= retention <= 1:
        raise ValueError("retention must be between 0 and 1")
    run = Run.start(settings).with_settings(patience=None)
    decayed_total = transform("total", lambda total: total * retention)

    def update_model(batch_df: DataFrame, commit: Commit) -> None:
        with held(batch_df):
            batch_moments = class_moments(batch_df.filter(col("split") == TRAIN))
            has_prior = _CLASS_MOMENTS_TABLE in commit
            prior_moments = (
                commit.read(_CLASS_MOMENTS_TABLE)
                if has_prior
                else batch_moments.limit(0)
            )
            prior_moments = prior_moments.withColumn("total", decayed_total)
            result = train(
                batch_df,
                {MODEL: run},
                memory={MODEL: RehearsalMemory(prior_moments, run)},
            )
            commit.replace(
                _CLASS_MOMENTS_TABLE,
                merge_totals(batch_moments.union(prior_moments), CLASS_KEYS),
            )
        save_runs(commit, result.runs)
        history_df = result.history().withColumn(
            "update", lit(commit.notes["batch_id"] + 1)
        )
        commit.upsert(HISTORY_TABLE, history_df, merge=lambda df: df.coalesce(1))

    labelled_df = samples.select("sample_id", "split", "features", "label")
    return commit_batches(
        deduplicate_stream(labelled_df, "sample_id"), store, update_model, trigger
    )
