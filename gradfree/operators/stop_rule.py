"""The early-stopping rule, applied to logged validation losses of any number of runs.

Losses are rows of ``run_id, epoch, loss``, one per run and epoch. An epoch improves if its loss is
strictly below the best so far. Otherwise it is stale, including for equal, null and NaN losses.
A run stops at the first epoch where the count of consecutive stale epochs exceeds ``patience``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnan,
    least,
    lit,
    row_number,
    struct,
    when,
)

from gradfree.settings import DEFAULT_BEST_LOSS, DEFAULT_PATIENCE

EPOCHS_PER_BUCKET = 2**16


def track_best_epoch(
    losses: DataFrame,
    epochs_per_stretch: int = EPOCHS_PER_BUCKET,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Add each epoch's ``position`` in its run, ``best_epoch``, ``best_loss`` and ``stale_epochs``.

    The best values are null until a loss is below the ``initial_best_loss`` column or its default.
    If given, ``rules`` (one row per ``run_id``) is inner-joined, filtering runs and adding columns.

    To avoid a window over an entire run, epochs are scanned in fixed-size buckets (``stretch``).
    A second scan over per-bucket summaries computes the cumulative count and minimum. Epochs are
    32-bit integers, so at the default bucket size neither window can exceed 65,536 rows.
    """
    bucket_window = Window.partitionBy("run_id", "stretch").orderBy("epoch")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_valid_loss = col("loss").isNotNull() & ~isnan("loss")
    candidate = when(has_valid_loss, struct("loss", "epoch", "position"))
    bucketed = (
        losses.withColumn("stretch", floor(col("epoch") / epochs_per_stretch))
        # Filter null join keys here so that both sides of the join below can reuse one shuffle.
        .filter("run_id IS NOT NULL AND stretch IS NOT NULL")
        # Repartition explicitly, or the window would accept input partitioned by run_id alone.
        .repartition("run_id", "stretch")
        .withColumn("position", row_number().over(bucket_window).cast("bigint"))
        .withColumn("low", F.min(candidate).over(cumulative_window))
    )

    run_window = Window.partitionBy("run_id").orderBy("stretch")
    preceding = run_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce("offset", lit(0))
    local_min = col("low").withField("position", col("low.position") + offset)
    summaries = (
        bucketed.groupBy("run_id", "stretch")
        .agg(count("*").alias("length"), F.min("low").alias("low"))
        .withColumn("offset", F.sum("length").over(preceding))
        .select(
            "run_id",
            "stretch",
            "offset",
            F.min(local_min).over(preceding).alias("earlier_low"),
        )
    )
    columns = losses.columns
    if rules is not None:
        # Join to the summaries: joining to the losses would shuffle an entire run into one task.
        summaries = summaries.join(rules, "run_id")
        columns = columns + rules.drop("run_id").columns
    tracked = bucketed.join(summaries, ["run_id", "stretch"])

    best = least("earlier_low", local_min)
    initial = _column_or_default(tracked, "initial_best_loss", DEFAULT_BEST_LOSS)
    return (
        tracked.withColumn(
            "best", when((best["loss"] < initial) & ~isnan(initial), best)
        )
        .withColumn("position", col("position") + offset)
        .select(
            *columns,
            "position",
            col("best.epoch").alias("best_epoch"),
            col("best.loss").alias("best_loss"),
            (col("position") - coalesce("best.position", lit(0))).alias("stale_epochs"),
        )
    )


def replay_stop_rule(
    losses: DataFrame,
    epochs_per_stretch: int = EPOCHS_PER_BUCKET,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Return ``run_id, stopped, last_epoch, best_epoch, best_loss, epochs_saved`` for each run.

    Optional ``patience`` and ``initial_best_loss`` columns override the defaults per run. Supply
    them in ``losses``, or in ``rules`` as for :func:`track_best_epoch`.
    """
    tracked = track_best_epoch(losses, epochs_per_stretch, rules)
    state = struct("position", "epoch", "best_epoch", "best_loss")
    should_stop = col("stale_epochs") > _column_or_default(
        tracked, "patience", DEFAULT_PATIENCE
    )
    final_state = coalesce("stop", "last")
    return (
        tracked.groupBy("run_id")
        .agg(F.min(when(should_stop, state)).alias("stop"), F.max(state).alias("last"))
        .select(
            "run_id",
            col("stop").isNotNull().alias("stopped"),
            final_state["epoch"].alias("last_epoch"),
            final_state["best_epoch"].alias("best_epoch"),
            final_state["best_loss"].alias("best_loss"),
            (col("last.position") - final_state["position"]).alias("epochs_saved"),
        )
    )


def patience_tradeoff(
    losses: DataFrame, max_patience: int, epochs_per_stretch: int = EPOCHS_PER_BUCKET
) -> DataFrame:
    """Count epochs saved and runs that miss a better loss, for patience 0 to ``max_patience``.

    The stale epoch count is independent of patience, so one scan of the losses covers all values.
    """
    patiences = range(max_patience + 1)
    position = col("position")
    stale = col("stale_epochs")
    per_run = (
        track_best_epoch(losses, epochs_per_stretch)
        .groupBy("run_id")
        .agg(
            F.max(position).alias("length"),
            F.max(position - stale).alias("last_improvement"),
            array(*(F.min(when(stale > p, position)) for p in patiences)).alias(
                "stops"
            ),
        )
    )

    def summarise(patience: int) -> Column:
        stop = col("stops")[patience]
        return struct(
            lit(patience).alias("patience"),
            count("*").alias("n_runs"),
            count(stop).alias("n_stopped"),
            coalesce(F.sum(col("length") - stop), lit(0)).alias("epochs_saved"),
            count_if(col("last_improvement") > stop).alias("n_missed_better"),
        )

    return per_run.agg(array(*map(summarise, patiences)).alias("totals")).select(
        inline("totals")
    )


def _column_or_default(losses: DataFrame, name: str, default: float) -> Column:
    return coalesce(name, lit(default)) if name in losses.columns else lit(default)
