"""Learning curves and summaries of past runs, built from their per-epoch logs.

A restarted run logs some epochs again. Records are deduplicated by run, epoch and split, keeping
the latest even if its values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnan,
    lit,
    max_by,
    struct,
    when,
)

from gradfree.digits import SPLITS, VALIDATION
from gradfree.functions.vectors import is_finite
from gradfree.operators.median import exact_median
from gradfree.operators.metrics import top_k_per_group
from gradfree.settings import DEFAULT_MAX_EPOCHS, RELU_CODE

_REPORT_COLUMNS = ("loss", "accuracy", "logged_at")


def curves(logs: DataFrame) -> DataFrame:
    """Return one row per run and epoch with each split's ``loss, accuracy, logged_at``."""
    return merge_curves(partial_curves(logs))


def partial_curves(logs: DataFrame) -> DataFrame:
    """Map each log record to the :func:`curves` schema, leaving other splits' columns null."""
    split_cols = [
        when(col("split") == split, col(column)).alias(f"{split}_{column}")
        for column in _REPORT_COLUMNS
        for split in SPLITS
    ]
    return logs.select("run_id", "epoch", *split_cols)


def merge_curves(rows: DataFrame) -> DataFrame:
    """Merge :func:`curves` rows by run and epoch, keeping each split's latest values.

    Row order and duplicates do not affect the result.
    """
    return rows.groupBy("run_id", "epoch").agg(
        *(
            max_by(f"{split}_{column}", f"{split}_logged_at").alias(f"{split}_{column}")
            for column in _REPORT_COLUMNS
            for split in SPLITS
        )
    )


def validation_losses(logs: DataFrame) -> DataFrame:
    """Return ``run_id, epoch, loss, logged_at`` of the latest validation log per run and epoch."""
    return latest_losses(logs.filter(col("split") == VALIDATION))


def latest_losses(reports: DataFrame) -> DataFrame:
    """Return the latest loss per run and epoch. ``reports`` must cover a single split."""
    return reports.groupBy("run_id", "epoch").agg(
        max_by("loss", "logged_at").alias("loss"), F.max("logged_at").alias("logged_at")
    )


def has_diverged(loss: Column) -> Column:
    """Check whether a loss is NaN or infinite. A null loss gives false."""
    return loss.isNotNull() & ~is_finite(loss)


def leaderboard(logs: DataFrame, runs: DataFrame, per_study: int) -> DataFrame:
    """Return each study's top runs by lowest validation loss, with that epoch's test accuracy."""
    best = F.min(
        struct(
            col("validation_loss").alias("best_loss"),
            col("epoch").alias("best_epoch"),
            "test_accuracy",
        )
    )
    finite_curves = curves(logs).filter(is_finite(col("validation_loss")))
    per_run = (
        finite_curves.groupBy("run_id")
        .agg(best.alias("best"))
        .select("run_id", "best.*")
    )
    study_runs = per_run.join(runs.filter(col("study_id").isNotNull()), "run_id")
    top = top_k_per_group(
        study_runs, ["study_id"], [asc("best_loss"), asc("run_id")], per_study
    )
    return top.select(
        "study_id", "place", "run_id", "best_epoch", "best_loss", "test_accuracy"
    )


def summarize_run_outcomes(
    logs: DataFrame, runs: DataFrame, target_accuracy: float
) -> DataFrame:
    """Return each known run's outcome and the first epoch its test accuracy reached the target."""
    diverged = greatest(*(has_diverged(col(f"{split}_loss")) for split in SPLITS))
    meets_target = (col("test_accuracy") >= target_accuracy) & ~isnan("test_accuracy")
    run_stats = (
        curves(logs)
        .groupBy("run_id")
        .agg(
            F.max("epoch").alias("last_epoch"),
            F.max(diverged).alias("diverged"),
            F.min(when(meets_target, col("epoch"))).alias("first_good_epoch"),
        )
    )
    planned_epochs = coalesce("max_epochs", lit(DEFAULT_MAX_EPOCHS))
    outcome = (
        when(col("last_epoch").isNull(), "no_logs")
        .when(col("diverged"), "diverged")
        .when(col("last_epoch") < planned_epochs, "unfinished")
        .otherwise("finished")
    )
    return runs.join(run_stats, "run_id", "left").select(
        "run_id", outcome.alias("outcome"), "last_epoch", "first_good_epoch"
    )


def curves_by_settings(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate known runs' validation losses by hidden width, activation, penalties and epoch.

    A null hyperparameter forms its own group. Mean, median and minimum use only finite losses.
    """
    code, loss = col("h_function"), col("loss")
    activation = when(code == RELU_CODE, "relu").when(code.isNotNull(), "sigmoid")
    group_key = struct(
        "n_hidden", activation.alias("activation"), "beta", "gamma", "epoch"
    )
    losses = (
        validation_losses(logs)
        .join(runs, "run_id")
        .select(
            group_key.alias("point"),
            has_diverged(loss).alias("diverged"),
            when(is_finite(loss), loss).alias("loss"),
        )
    )
    summaries = losses.groupBy("point").agg(
        count("*").alias("n_runs"),
        count_if("diverged").alias("n_diverged"),
        avg("loss").alias("mean_loss"),
        F.min("loss").alias("min_loss"),
    )
    medians = exact_median(losses, "point", "loss").withColumnRenamed(
        "median", "median_loss"
    )
    return summaries.join(medians, "point", "left").select(
        "point.*", "n_runs", "n_diverged", "mean_loss", "median_loss", "min_loss"
    )
