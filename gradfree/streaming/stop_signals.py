"""Early-stopping signals computed from the streaming logs of running jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from gradfree.digits import VALIDATION
from gradfree.operators.run_logs import latest_losses
from gradfree.operators.stop_rule import replay_stop_rule
from gradfree.settings import DEFAULT_PATIENCE
from gradfree.sources.store import Commit, Snapshot, Store
from gradfree.streaming.delivery import Trigger, commit_batches, staged
from gradfree.streaming.lookups import filter_by_key_ranges, append_sorted_by_key


def signal_stops(
    logs: DataFrame,
    store: Store,
    trigger: Trigger = None,
    patience: int = DEFAULT_PATIENCE,
) -> StreamingQuery:
    """Maintain the early-stopping status table read by :func:`read_stop_signals`.

    A late or corrected report can change or retract a signal, so every run's losses are retained.
    Each micro-batch replays the stop rule only for the runs that appear in that batch.
    """

    def update_signals(batch_df: DataFrame, commit: Commit) -> None:
        with staged(latest_losses(batch_df), commit) as reports:
            append_sorted_by_key(commit, "losses", reports, "run_id", latest_losses)
            candidate_losses = filter_by_key_ranges(
                commit.read("losses"), reports, "run_id"
            )
            matched_losses = candidate_losses.join(
                reports.select("run_id").distinct(), "run_id", "semi"
            )
            status_df = replay_stop_rule(
                latest_losses(matched_losses).withColumn("patience", lit(patience))
            )
            updates_df = status_df.drop("epochs_saved").withColumn(
                "revision", lit(commit.version)
            )
            commit.upsert("standings", updates_df, _latest_per_run)

    return commit_batches(
        logs.filter(col("split") == VALIDATION), store, update_signals, trigger
    )


def read_stop_signals(snapshot: Snapshot) -> DataFrame:
    """Return ``run_id, stop_epoch, best_epoch, best_loss`` for the runs that should stop."""
    stopped_runs = snapshot.read("standings", _latest_per_run).filter("stopped")
    stop_epoch = col("last_epoch").alias("stop_epoch")
    return stopped_runs.select("run_id", stop_epoch, "best_epoch", "best_loss")


def _latest_per_run(standings: DataFrame) -> DataFrame:
    agg_exprs = (
        max_by(name, "revision").alias(name)
        for name in standings.drop("run_id").columns
    )
    return standings.groupBy("run_id").agg(*agg_exprs)
