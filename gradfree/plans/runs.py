"""Jobs that analyse the logs of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradfree.operators import run_logs, stop_rule
from gradfree.sinks.curves import read_curves, upsert_reports
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table


def merge_epoch_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the epoch logs of all runs, including restarts, into the stored learning curves."""
    store = Store(spark, output_dir)
    with store.commit() as commit:
        upsert_reports(commit, read_table(spark, data_dir, "epoch_logs"))
    return read_curves(store.snapshot())


def replay_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's early stopping rule on its losses to find its last and best epochs."""
    logs, runs = _read_logs_and_runs(spark, data_dir)
    rules = runs.select("run_id", "initial_best_loss", "patience")
    return stop_rule.replay_stop_rule(run_logs.validation_losses(logs), rules=rules)


def patience_tradeoff(
    spark: SparkSession, data_dir: str, max_patience: int = 10
) -> DataFrame:
    """Count the epochs saved and the runs that would miss a better model, per patience value."""
    losses = run_logs.validation_losses(read_table(spark, data_dir, "epoch_logs"))
    return stop_rule.patience_tradeoff(losses, max_patience)


def run_leaderboard(
    spark: SparkSession, data_dir: str, per_study: int = 3
) -> DataFrame:
    """Return each study's top runs by validation loss, with test accuracy at their best epoch."""
    return run_logs.leaderboard(*_read_logs_and_runs(spark, data_dir), per_study)


def curves_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validation curves by width, activation and penalties for hyperparameter tuning."""
    return run_logs.curves_by_settings(*_read_logs_and_runs(spark, data_dir))


def run_outcomes(
    spark: SparkSession, data_dir: str, min_accuracy: float = 0.85
) -> DataFrame:
    """Return each run's outcome and the first epoch with test accuracy >= ``min_accuracy``."""
    return run_logs.summarize_run_outcomes(
        *_read_logs_and_runs(spark, data_dir), min_accuracy
    )


def _read_logs_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "epoch_logs"), read_table(
        spark, data_dir, "training_runs"
    )
