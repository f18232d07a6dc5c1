"""Single-layer least-squares fits on images, and diagnostics for their conditioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradfree.digits import IMAGE_PIXELS, MAX_PIXEL_VALUE, N_DIGITS, TRAIN
from gradfree.functions.vectors import one_hot
from gradfree.network import Network
from gradfree.operators import least_squares, profiles
from gradfree.operators.metrics import evaluate
from gradfree.operators.scoring import hidden_features, evaluate_samples
from gradfree.plans.inputs import (
    COMPACT_NETWORK,
    image_network,
    image_samples,
    read_raw_labelled_images,
    deduplicate_images,
)
from gradfree.session import collect_small
from gradfree.settings import DEFAULT_SEED


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate one least-squares layer from pixels to digits as a baseline for networks."""
    pairs = _training_pairs(image_samples(spark, data_dir, TRAIN), IMAGE_PIXELS)
    weights_df = least_squares.weight_update(
        pairs, "features", "target", solver="normal", input_divisor=MAX_PIXEL_VALUE
    )
    rows = sorted(collect_small(weights_df, max_rows=N_DIGITS))
    model = Network(
        (np.array([row.weights for row in rows]),), input_divisor=MAX_PIXEL_VALUE
    )
    scored = evaluate_samples(read_raw_labelled_images(spark, data_dir), model)
    return evaluate(deduplicate_images(scored), "split").drop("n_right")


def refit_output_layer(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Adapt a saved network to the current training images by refitting only its last layer."""
    model = image_network(spark, data_dir, network, model_dir, default=COMPACT_NETWORK)
    train_df = read_raw_labelled_images(spark, data_dir).filter(col("split") == TRAIN)
    hidden = train_df.withColumn("features", hidden_features(col("features"), model))
    pairs = _training_pairs(hidden.dropDuplicates(["sample_id"]), model.layers[-2])
    return least_squares.weight_entries(
        least_squares.weight_update(pairs, "features", "target")
    )


def approx_weight_update(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the pixels-to-digits layer on a sketch, to within a few percent of the minimum error.

    The matrix products that make an exact fit expensive run on a fixed number of sketch rows,
    regardless of the sample count. The samples are shuffled once, which also deduplicates them.
    Salting provides several shuffle keys per input partition at any table size.
    """
    train_df = read_raw_labelled_images(spark, data_dir).filter(col("split") == TRAIN)
    pairs = train_df.withColumn("target", one_hot(col("label"), N_DIGITS))
    n_salts = least_squares.salts_for_sketch(
        IMAGE_PIXELS, train_df.rdd.getNumPartitions()
    )
    sketch = least_squares.sketched_moments(
        pairs, "features", "target", seed, MAX_PIXEL_VALUE, n_salts
    )
    zero_sample = _training_pairs(train_df.limit(0), IMAGE_PIXELS)
    zero_moments = least_squares.moments(
        zero_sample, "features", "target", solver="normal"
    )
    return least_squares.weight_entries(
        least_squares.solve_moments(sketch.union(zero_moments))
    )


def input_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training images' singular values, to check rank and first-layer conditioning."""
    samples = image_samples(spark, data_dir, TRAIN)
    return least_squares.singular_values(samples, "features", MAX_PIXEL_VALUE)


def pixel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each pixel over the training images, to find constant and rarely active pixels."""
    return profiles.pixel_profile(
        image_samples(spark, data_dir, TRAIN), MAX_PIXEL_VALUE
    )


def _training_pairs(samples: DataFrame, n_inputs: int) -> DataFrame:
    target = one_hot(col("label"), N_DIGITS).alias("target")
    pairs = samples.select("sample_id", "features", target)
    return least_squares.with_zero_sample(pairs, features=n_inputs, target=N_DIGITS)
