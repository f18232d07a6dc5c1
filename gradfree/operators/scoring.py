"""Scoring samples with networks. Weights are broadcast, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when
from pyspark.sql.types import StructType

from gradfree.functions.batches import (
    Batches,
    apply_tiled,
    map_batches,
    map_vectors,
    one_hot_rows,
    to_matrix,
    to_vectors,
)
from gradfree.functions.updates import activate
from gradfree.functions.vectors import margin, mse_loss, one_hot, predict_class
from gradfree.network import Network
from gradfree.session import broadcast_weights


def broadcast_networks(networks: Sequence[Network]) -> Broadcast:
    """Broadcast networks to the executors, subject to the size limit."""
    n_bytes = sum(network.n_bytes for network in networks)
    return broadcast_weights(SparkSession.active(), list(networks), n_bytes)


def linear_project(
    features: Column, weights: np.ndarray, input_divisor: float = 1.0
) -> Column:
    """Multiply each feature vector by a weight matrix with one row per output."""
    return network_scores(features, Network((weights,), input_divisor=input_divisor))


def network_scores(features: Column, network: Network) -> Column:
    """Return a network's output scores, or null where the features are incompatible with it."""
    return _apply_network(features, network, Network.scores)


def hidden_features(features: Column, network: Network) -> Column:
    """Return the activations of a network's last hidden layer."""

    def activate_last_hidden(network: Network, rows: np.ndarray) -> np.ndarray:
        return activate(network.pre_activations(rows)[-2], network.activation)

    return _apply_network(features, network, activate_last_hidden)


def feed_forward(samples: DataFrame, network: Network) -> DataFrame:
    """Add ``scores`` and ``prediction``, computed from ``features``."""
    scored = samples.withColumn("scores", network_scores(col("features"), network))
    return scored.withColumn("prediction", predict_class(col("scores")))


def evaluate_samples(samples: DataFrame, network: Network) -> DataFrame:
    """Replace ``features`` with ``prediction``, ``margin``, ``loss`` and ``is_right``.

    The last two are null where ``label`` is not one of the network's classes.
    """
    scores = col("scores")
    target = one_hot(col("label"), network.layers[-1])
    metric_columns = {
        "margin": margin(scores),
        "loss": mse_loss(scores, target),
        "is_right": when(target.isNotNull(), col("prediction") == col("label")),
    }
    return (
        feed_forward(samples, network)
        .withColumns(metric_columns)
        .drop("features", "scores")
    )


def evaluate_networks(samples: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Return ``sample_id, split, label, predictions, losses``, with one array element per network.

    All networks are evaluated in a single pass over the samples.
    """
    networks_bc = broadcast_networks(networks)
    base_schema = samples.select("sample_id", "split", "label").schema

    def evaluate_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = to_matrix(batch["features"])
            scores = apply_tiled(
                lambda rows: _stacked_scores(networks_bc.value, rows), features
            )
            targets = one_hot_rows(batch["label"].to_numpy(), scores.shape[2])
            yield pa.record_batch(
                {name: batch[name] for name in base_schema.names}
                | {"predictions": to_vectors(scores.argmax(axis=2).astype(np.int32))}
                | {
                    "losses": to_vectors(
                        np.square(scores - targets[:, None]).mean(axis=2)
                    )
                }
            )

    metrics_schema = StructType.fromDDL("predictions array<int>, losses array<double>")
    scorable = samples.select(*base_schema.names, "features").filter(
        lit(len(networks) > 0)
    )
    return map_batches(
        scorable, evaluate_batches, StructType([*base_schema, *metrics_schema])
    )


def ensemble(samples: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Add the networks' mean ``scores``, the resulting ``prediction`` and its ``votes`` count."""
    if not networks:
        raise ValueError("an ensemble needs at least one network")
    networks_bc = broadcast_networks(networks)
    n_inputs, *_, n_outputs = networks[0].layers

    def score_ensemble(rows: np.ndarray) -> np.ndarray:
        scores = _stacked_scores(networks_bc.value, rows)
        mean = scores.mean(axis=1)
        votes = (scores.argmax(axis=2) == mean.argmax(axis=1)[:, None]).sum(axis=1)
        return np.column_stack([mean, votes])

    return (
        samples.withColumn(
            "combined", map_vectors(col("features"), n_inputs, score_ensemble)
        )
        .withColumn("scores", F.slice("combined", 1, n_outputs))
        .withColumn("prediction", predict_class(col("scores")))
        .withColumn("votes", get("combined", n_outputs).cast("int"))
        .drop("combined")
    )


def _apply_network(
    features: Column,
    network: Network,
    func: Callable[[Network, np.ndarray], np.ndarray],
) -> Column:
    networks_bc = broadcast_networks([network])
    return map_vectors(
        features, network.layers[0], lambda rows: func(networks_bc.value[0], rows)
    )


def _stacked_scores(networks: Sequence[Network], features: np.ndarray) -> np.ndarray:
    """Return scores indexed by sample, network and class, scaling the inputs once per divisor."""
    scalers = {network.input_divisor: network for network in networks}
    inputs = {divisor: network.inputs(features) for divisor, network in scalers.items()}
    scores = [
        network.propagate(inputs[network.input_divisor] @ network.weights[0].T)[-1]
        for network in networks
    ]
    return np.stack(scores, axis=1)
