"""Structured pruning of a trained network's hidden units."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from gradfree.functions.vectors import one_hot
from gradfree.network import Network
from gradfree.operators.least_squares import weight_update
from gradfree.operators.profiles import unit_activity
from gradfree.operators.scoring import hidden_features
from gradfree.session import collect_small


def prune(
    samples: DataFrame, network: Network, keep_percents: Sequence[int]
) -> list[Network]:
    """Return a pruned and refitted network for each percentage of hidden units to keep.

    Each layer keeps its most important units, ranked by mean activation over the samples times the
    L2 norm of their outgoing weights, so dead units are pruned first. The output layer is then
    refitted to the labels using the remaining units. All variants share two passes over the samples.
    """
    rankings = _rank_units(samples, network)
    pruned_networks = [
        network.keeping(
            [order[: math.ceil(len(order) * percent / 100)] for order in rankings]
        )
        for percent in keep_percents
    ]
    return _refit_outputs(samples, pruned_networks)


def _rank_units(samples: DataFrame, network: Network) -> list[np.ndarray]:
    means = [np.zeros(width) for width in network.layers[1:-1]]
    activity = unit_activity(samples, {"network": network})
    for unit in collect_small(activity, max_rows=sum(map(len, means))):
        means[unit.layer - 1][unit.out_idx] = unit.mean_activation
    return [
        np.argsort(-mean * np.linalg.norm(outgoing_weights, axis=0), kind="stable")
        for mean, outgoing_weights in zip(means, network.weights[1:])
    ]


def _refit_outputs(samples: DataFrame, networks: Sequence[Network]) -> list[Network]:
    n_classes = networks[0].layers[-1]
    hidden = array(*(hidden_features(col("features"), network) for network in networks))
    training_df = samples.withColumn("hidden", hidden).select(
        posexplode("hidden").alias("variant", "hidden"),
        one_hot(col("label"), n_classes).alias("target"),
    )
    fitted = weight_update(
        training_df, "hidden", "target", keys=["variant"], solver="normal"
    )
    output_weights = [np.zeros_like(network.weights[-1]) for network in networks]
    for unit in collect_small(fitted, max_rows=len(networks) * n_classes):
        output_weights[unit.variant][unit.out_idx] = unit.weights
    return [
        replace(network, weights=(*network.weights[:-1], matrix))
        for network, matrix in zip(networks, output_weights)
    ]
