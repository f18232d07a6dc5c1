"""Metrics computed from the output of ``scoring.evaluate_samples`` and ``evaluate_networks``.

All of them use partial aggregation before the shuffle, so skew in split, class or writer does not
overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gradfree.digits import SPLITS
from gradfree.operators.samples import explode_classes

CURVE_COLUMNS = [
    f"{split}_{metric}" for metric in ("loss", "accuracy") for split in SPLITS
]


def accuracy(is_correct: Column | str = "is_right") -> Column:
    """Return the accuracy over a group's labelled samples, or null if it has none."""
    flag = col(is_correct) if isinstance(is_correct, str) else is_correct
    return avg(flag.cast("double")).alias("accuracy")


def evaluate(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n, n_right, loss, accuracy`` per group, averaging loss over samples and outputs."""
    return scored.groupBy(*group_cols).agg(
        count("*").alias("n"),
        count_if("is_right").alias("n_right"),
        avg("loss").alias("loss"),
        accuracy(),
    )


def explode_by_network(results: DataFrame, key: str, names: Sequence) -> DataFrame:
    """Explode the arrays from ``evaluate_networks`` into one row per sample and network."""
    exploded = results.select(
        "*", posexplode("predictions").alias("position", "prediction")
    )
    return exploded.select(
        get(lit(list(names)), col("position")).alias(key),
        "sample_id",
        "split",
        get("losses", col("position")).alias("loss"),
        (col("prediction") == col("label")).alias("is_right"),
    )


def pivot_split_metrics(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot per-split ``loss, accuracy`` rows into one row of :data:`CURVE_COLUMNS` per group."""
    return metrics.groupBy(*group_cols).agg(
        *(
            F.max(when(col("split") == split, col(metric))).alias(f"{split}_{metric}")
            for metric in ("loss", "accuracy")
            for split in SPLITS
        )
    )


def confusion_matrix(scored: DataFrame, n_classes: int) -> DataFrame:
    """Return a dense confusion matrix as ``split, label, prediction, n``; empty cells are 0."""
    cell = col("label") * n_classes + col("prediction")
    counts = scored.groupBy("split", cell.alias("cell")).count()
    cells = map_from_entries(collect_list(struct("cell", "count"))).alias("cells")
    n = coalesce(try_element_at("cells", cell), lit(0))
    return (
        counts.groupBy("split")
        .agg(cells)
        .withColumn("label", explode_classes(n_classes))
        .withColumn("prediction", explode_classes(n_classes))
        .select("split", "label", "prediction", n.alias("n"))
    )


def class_report(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute counts, precision, recall and F1 per split and class. Division by zero gives null."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    counts = scored.groupBy("split", col("label").alias("truth"), "prediction").count()
    is_true = col("truth") == col("label")
    is_predicted = col("prediction") == col("label")
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_right")
    return (
        counts.withColumn("label", explode_classes(n_classes))
        .groupBy("split", "label")
        .agg(
            count_where(is_true).alias("n_true"),
            count_where(is_predicted).alias("n_predicted"),
            count_where(is_true & is_predicted).alias("n_right"),
        )
        .withColumn("precision", try_divide(n_correct, n_predicted))
        .withColumn("recall", try_divide(n_correct, n_true))
        .withColumn("f1", try_divide(2 * n_correct, n_true + n_predicted))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark pushes the filter down as a pre-shuffle limit, so a task sends at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_misclassified_samples(scored: DataFrame, per_class: int) -> DataFrame:
    """Return the misclassified samples with the highest loss for each split and label."""
    order_by = [desc("loss"), asc("sample_id")]
    worst = top_k_per_group(
        scored.filter(~col("is_right")), ["split", "label"], order_by, per_class
    )
    return worst.select("split", "label", "place", "sample_id", "prediction", "loss")


def reject_curve(scored: DataFrame) -> DataFrame:
    """Compute coverage and accuracy per split at minimum margin thresholds of 0, 0.1, ... 0.9."""
    is_accepted = col("margin") >= col("margin_tenths") / 10
    return (
        scored.withColumn("margin_tenths", explode(sequence(lit(0), lit(9))))
        .groupBy("split", "margin_tenths")
        .agg(
            count_if(is_accepted).alias("n_accepted"),
            avg(is_accepted.cast("double")).alias("coverage"),
            accuracy(when(is_accepted, col("is_right"))),
        )
    )


def loss_quantiles(
    scored: DataFrame, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return approximate loss percentiles as ``split, pct, n, loss``.

    Uses a mergeable sketch with a relative rank error of at most ``rank_error``.
    """
    fractions = [percent / 100 for percent in percents]
    aggregated = scored.groupBy("split").agg(
        count("*").alias("n"),
        percentile_approx("loss", fractions, int(1 / rank_error)).alias("losses"),
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "losses")).alias(
        "pct", "loss"
    )
    return aggregated.select("split", "n", quantiles).select(
        "split", "pct", "n", "loss"
    )


def compare_network_pairs(results: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each pair of networks, count samples that both, only one or neither classify correctly.

    Samples are pre-aggregated by label and predictions, so only the counts are exploded by pair.
    """

    def count_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0)).alias(name)

    pairs = lit([list(pair) for pair in combinations(range(len(names)), 2)])
    positions = col("pair")[0], col("pair")[1]
    name_a, name_b = (
        get(lit(list(names)).cast("array<string>"), pos) for pos in positions
    )
    pred_a, pred_b = (get("predictions", pos) for pos in positions)
    correct_a = pred_a == col("label")
    correct_b = pred_b == col("label")
    return (
        results.groupBy("label", "predictions")
        .count()
        .withColumn("pair", explode(pairs.cast("array<array<int>>")))
        .groupBy(name_a.alias("network_a"), name_b.alias("network_b"))
        .agg(
            count_where(correct_a & correct_b, "both_right"),
            count_where(correct_a & ~correct_b, "only_a_right"),
            count_where(~correct_a & correct_b, "only_b_right"),
            count_where(~correct_a & ~correct_b, "both_wrong"),
            count_where(pred_a != pred_b, "n_disagree"),
        )
    )


def prediction_churn(results: DataFrame, epochs: Sequence[int]) -> DataFrame:
    """Count prediction changes from the previous epoch, per split and epoch after the first."""
    exploded = results.select(
        "*", posexplode("predictions").alias("position", "prediction")
    )
    current = col("prediction")
    previous = get("predictions", col("position") - 1)
    is_correct = current == col("label")
    was_correct = previous == col("label")
    return (
        exploded.filter(col("position") > 0)
        .groupBy(get(lit(list(epochs)), col("position")).alias("epoch"), "split")
        .agg(
            count("*").alias("n"),
            count_if(current != previous).alias("n_changed"),
            count_if(is_correct & ~was_correct).alias("n_learned"),
            count_if(was_correct & ~is_correct).alias("n_forgotten"),
        )
    )
