"""Tests that jobs solving linear systems match the dense reference model."""

import hashlib

import numpy as np
import pytest

from gradfree.plans import linear, steps, streams
from gradfree.sources.networks import load_runs
from gradfree.sources.store import Store
from tests import dense
from tests.dense import column, entries
from tests.support import assert_close, assert_same_rows, collect_rows


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_sample_rows(network, rows, **matrices):
    return [
        {"network": network["network"], "sample_id": row["sample_id"]}
        | {name: matrix[index].tolist() for name, matrix in matrices.items()}
        for index, row in enumerate(rows)
    ]


def test_weight_update(spark, data_dir):
    expected = []
    for network, rows, _ in dense.load_stopped_networks(data_dir):
        for layer, input_col, target_col in [
            (1, "features", "z1"),
            (2, "a1", "z2"),
            (3, "a2", "z3"),
        ]:
            weights = dense.least_squares(
                column(rows, input_col), column(rows, target_col)
            )
            expected += entries(weights, network=network["network"], layer=layer)
    assert_same_rows(steps.weight_update(spark, data_dir), expected)


def test_activation_update(spark, data_dir):
    expected = []
    for network, rows, model in dense.load_stopped_networks(data_dir):
        expected += build_sample_rows(
            network, rows, a1=model.activations(0), a2=model.activations(1)
        )
    assert_same_rows(steps.activation_update(spark, data_dir), expected)


def test_train_epoch_outputs_state_weights_and_metrics(spark, data_dir, tmp_path):
    state_df = steps.train_epoch(spark, data_dir, tmp_path)
    expected = []
    snapshot = Store(spark, tmp_path).snapshot()
    runs = load_runs(snapshot)
    history = {row["run"]: row for row in collect_rows(snapshot.read("history"))}
    for network, rows, model in dense.load_stopped_networks(data_dir):
        model.sweep()
        z1, z2, z3 = model.z
        expected += build_sample_rows(
            network, rows, z1=z1, z2=z2, z3=z3, multiplier=model.multiplier
        )
        for actual, reference in zip(
            runs[network["network"]].network.weights, model.weights
        ):
            assert_close(actual, reference)
        for name, value in model.figures(model.x, model.y).items():
            assert_close(history[network["network"]][name], value)
    assert_same_rows(state_df, expected)


def test_warm_start_outputs_weights_and_state(spark, data_dir, tmp_path):
    expected_weights, expected_state = [], []
    for network, rows, model in dense.load_stopped_networks(data_dir):
        model.weights = [np.zeros_like(matrix) for matrix in model.weights]
        model.multiplier = np.ones_like(model.multiplier)
        for _ in range(10):
            model.sweep(None)
        for layer, matrix in enumerate(model.weights, start=1):
            expected_weights += entries(matrix, network=network["network"], layer=layer)
        expected_state += build_sample_rows(
            network, rows, z2=model.z[1], multiplier=model.multiplier
        )
    assert_same_rows(steps.warm_start(spark, data_dir, tmp_path), expected_weights)
    assert_same_rows(
        Store(spark, tmp_path).read("state").select(*expected_state[0]), expected_state
    )


def test_linear_baseline(spark, data_dir):
    splits = dense.load_image_splits(data_dir)
    model = dense.DenseModel(
        *splits["train"], [], None, [dense.least_squares(*splits["train"])]
    )
    expected = [
        {"split": split} | model.figures(*samples) for split, samples in splits.items()
    ]
    assert_same_rows(linear.linear_baseline(spark, data_dir), expected)


def test_refit_output_layer(spark, data_dir):
    x, y = dense.load_image_splits(data_dir)["train"]
    w1, w2, _ = dense.load_saved_weights(data_dir, "compact")
    hidden = dense.relu(dense.relu(x @ w1.T) @ w2.T)
    expected = entries(dense.least_squares(hidden, y))
    assert_same_rows(linear.refit_output_layer(spark, data_dir), expected)


def test_approx_weight_update_error_is_near_optimal(spark, data_dir):
    x, y = dense.load_image_splits(data_dir)["train"]
    rows = collect_rows(
        linear.approx_weight_update(spark, data_dir).orderBy("out_idx", "in_idx")
    )
    weights = column(rows, "weight").reshape(10, 784)
    optimal_error = np.sum((y - x @ dense.least_squares(x, y).T) ** 2)
    assert np.sum((y - x @ weights.T) ** 2) <= 1.05 * optimal_error + 1e-6
    assert not weights[:, ~x.any(axis=0)].any()


def test_input_spectrum(spark, data_dir):
    x, _ = dense.load_image_splits(data_dir)["train"]
    singular_values = np.linalg.svd(x, compute_uv=False)
    energy_shares = np.cumsum(singular_values**2) / np.sum(x**2)
    expected = [
        {"place": rank, "singular_value": float(value), "energy_share": float(share)}
        for rank, (value, share) in enumerate(
            zip(singular_values, energy_shares), start=1
        )
        if value >= 1e-6 * singular_values[0]
    ]
    assert_same_rows(linear.input_spectrum(spark, data_dir), expected)


def test_stream_weight_update(spark, data_dir):
    rows = [
        row
        for split_rows in dense.load_pen_splits(data_dir).values()
        for row in split_rows
    ]
    expected = entries(dense.least_squares(*dense.get_features_and_targets(rows)))
    assert_same_rows(streams.stream_weight_update(spark, data_dir), expected)
