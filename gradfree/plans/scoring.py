"""Batch inference jobs that apply saved networks to labelled and unlabelled images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradfree.digits import IMAGE_PIXELS
from gradfree.operators import scoring
from gradfree.operators.profiles import unit_activity
from gradfree.operators.samples import OK, image_status
from gradfree.plans.inputs import (
    COMPACT_NETWORK,
    distinct_images,
    read_raw_images,
    image_network,
    image_networks,
)
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table, spread


def score_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every image and write the predictions, overwriting any previous output.

    The network is loaded from ``network_weights`` or from a job's output in ``model_dir``. The
    ``predictions`` table is partitioned by ``status``, which quarantines images of the wrong size.
    """
    model = image_network(spark, data_dir, network, model_dir)
    images = spread(read_table(spark, data_dir, "digit_images"))
    scored_df = scoring.feed_forward(
        images.withColumnRenamed("pixels", "features"), model
    )
    status = image_status(col("features"), IMAGE_PIXELS).alias("status")
    predictions = scored_df.select("sample_id", "scores", "prediction", status)
    store = Store(spark, output_dir)
    out_df = store.publish(
        "predictions", predictions.dropDuplicates(["sample_id"]), ["status"]
    )
    return out_df.filter(col("status") == OK).drop("status")


def linear_project(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Multiply every image by the first weight matrix of a saved network."""
    model = image_network(spark, data_dir, network, model_dir)
    projection = scoring.linear_project(
        col("features"), model.weights[0], model.input_divisor
    )
    return distinct_images(spark, data_dir).select(
        "sample_id", projection.alias("projection")
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every image by averaging the outputs of all saved image networks."""
    networks = list(image_networks(spark, data_dir).values())
    out_df = scoring.ensemble(read_raw_images(spark, data_dir), networks)
    return out_df.select("sample_id", "scores", "prediction", "votes").dropDuplicates(
        ["sample_id"]
    )


def export_hidden_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each image's last hidden-layer activations as a compact embedding for other models."""
    model = image_network(spark, data_dir, network, model_dir, default=COMPACT_NETWORK)
    embedding = scoring.hidden_features(col("features"), model)
    vectors = read_raw_images(spark, data_dir).select(
        "sample_id", "split", "label", embedding.alias("features")
    )
    store = Store(spark, output_dir)
    return store.publish("hidden_features", vectors.dropDuplicates(["sample_id"]))


def hidden_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hidden units to find dead or always-active ones, a sign of an oversized network."""
    return unit_activity(
        distinct_images(spark, data_dir), image_networks(spark, data_dir)
    )
