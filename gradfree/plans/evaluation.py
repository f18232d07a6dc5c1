"""Jobs that evaluate saved networks on the labelled images.

Single-network jobs use ``main`` by default. Pass ``network`` to select another from the catalogue,
or ``model_dir`` to load one saved by a training job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from gradfree.digits import N_DIGITS, SPLITS, TEST
from gradfree.network import Network
from gradfree.operators import metrics
from gradfree.operators.samples import uniform_from_key
from gradfree.operators.scoring import evaluate_samples, evaluate_networks
from gradfree.plans.inputs import (
    epoch_networks,
    image_network,
    image_networks,
    image_samples,
    read_raw_labelled_images,
    deduplicate_images,
)
from gradfree.session import collect_small
from gradfree.settings import DEFAULT_SEED
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table


def evaluate_splits(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute loss and accuracy per saved image network and split, in one pass over the images.

    Networks are loaded from ``model_dir`` if given, otherwise from the catalogue.
    """
    networks = image_networks(spark, data_dir, model_dir)
    return _metrics_per_network(
        read_raw_labelled_images(spark, data_dir), "network", networks
    )


def sampled_evaluation(
    spark: SparkSession,
    data_dir: str,
    subset_size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each network's accuracy from about ``subset_size`` random images per split.

    All networks use the same subset. Splits with at most ``subset_size`` images are scored in full.
    """
    counts = image_samples(spark, data_dir).groupBy("split").count()
    sizes = dict(collect_small(counts, max_rows=len(SPLITS)))
    n = coalesce(
        *(when(col("split") == split, sizes.get(split, 0)) for split in SPLITS)
    )
    subset = read_raw_labelled_images(spark, data_dir).filter(
        uniform_from_key(col("sample_id"), seed) * n < subset_size
    )
    metrics_df = _metrics_per_network(
        subset, "network", image_networks(spark, data_dir)
    )
    return metrics_df.select(
        "network",
        "split",
        n.cast("bigint").alias("n"),
        col("n").alias("n_scored"),
        "accuracy",
    )


def learning_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write a run's loss and accuracy curves from its per-epoch weights."""
    images = read_raw_labelled_images(spark, data_dir)
    dfs = [
        _metrics_per_network(images, "epoch", batch)
        for batch in epoch_networks(spark, data_dir)
    ]
    metrics_df = metrics.pivot_split_metrics(reduce(DataFrame.union, dfs), "epoch")
    epochs = read_table(spark, data_dir, "epoch_weights").select("epoch").distinct()
    return Store(spark, output_dir).publish(
        "curves", epochs.join(metrics_df, "epoch", "left")
    )


def prediction_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that change between consecutive saved epochs, to track convergence."""
    images = read_raw_labelled_images(spark, data_dir)
    dfs = []
    previous = {}
    for batch in epoch_networks(spark, data_dir):
        networks = previous | batch
        dfs.append(
            metrics.prediction_churn(
                _evaluate_networks_on_images(images, networks), list(networks)
            )
        )
        previous = {max(batch): batch[max(batch)]}
    return reduce(DataFrame.union, dfs)


def compare_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of the saved networks pairwise on the test images."""
    networks = image_networks(spark, data_dir)
    test_df = read_raw_labelled_images(spark, data_dir).filter(col("split") == TEST)
    return metrics.compare_network_pairs(
        _evaluate_networks_on_images(test_df, networks), list(networks)
    )


def sample_mse_loss(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each labelled image's mean squared error and whether it was classified correctly."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return scored.select("sample_id", "split", "loss", "is_right")


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a network's confusion matrix for each split."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.confusion_matrix(scored, N_DIGITS)


def class_report(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a network's precision, recall and F1 for each split and digit."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.class_report(scored, N_DIGITS)


def accuracy_by_writer(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute loss and accuracy per writer, to find handwriting that a network fails on."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.evaluate(scored, "writer_id")


def worst_samples(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    per_digit: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the misclassified images with the highest loss for each split and digit."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.top_misclassified_samples(scored, per_digit)


def reject_curve(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute accuracy versus coverage as low-confidence images are rejected for manual review."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.reject_curve(scored)


def approx_loss_quantiles(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate p50, p90 and p99 of the per-image loss, since the mean does not show the tail."""
    scored = _evaluate_images(spark, data_dir, network, model_dir)
    return metrics.loss_quantiles(scored, (50, 90, 99), rank_error=2e-4)


def _evaluate_images(
    spark: SparkSession, data_dir: str, network: str | None, model_dir: str | None
) -> DataFrame:
    model = image_network(spark, data_dir, network, model_dir)
    return deduplicate_images(
        evaluate_samples(read_raw_labelled_images(spark, data_dir), model)
    )


def _evaluate_networks_on_images(
    images: DataFrame, networks: Mapping[object, Network]
) -> DataFrame:
    return deduplicate_images(evaluate_networks(images, list(networks.values())))


def _metrics_per_network(
    images: DataFrame, key: str, networks: Mapping[object, Network]
) -> DataFrame:
    scored = metrics.explode_by_network(
        _evaluate_networks_on_images(images, networks), key, list(networks)
    )
    return metrics.evaluate(scored, key, "split").drop("n_right")
