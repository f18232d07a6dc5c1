"""Tests that evaluation, promotion and serving use each saved model's widths and activations."""

import numpy as np
import pytest

from gradfree.plans import evaluation, scoring, sql, streams
from tests import dense
from tests.support import (
    assert_close,
    read_rows,
    collect_rows,
)


def make_dense_model(weights, activation=dense.relu):
    return dense.DenseModel(None, None, [], None, list(weights), h=activation)


def test_sigmoid_network_is_scored_with_sigmoid_activation(spark, small_tables):
    model = make_dense_model(
        dense.load_saved_weights(small_tables, "smooth"), dense.logistic
    )
    images = dense.distinct(read_rows(small_tables, "digit_images"))
    layer_outputs = {
        row["sample_id"]: model.forward(np.array(row["pixels"]) / 255)
        for row in images
        if len(row["pixels"] or []) == 784
    }
    for job, col_name, expected in [
        (scoring.score_images, "scores", lambda z: z[-1]),
        (scoring.export_hidden_features, "features", lambda z: dense.logistic(z[-2])),
        (streams.stream_score_images, "top_score", lambda z: z[-1].max()),
    ]:
        rows = collect_rows(job(spark, small_tables, network="smooth"))
        assert_close(
            dense.column(rows, col_name),
            [expected(layer_outputs[row["sample_id"]]) for row in rows],
        )

    losses_df = evaluation.sample_mse_loss(spark, small_tables, "smooth").filter(
        "split = 'test'"
    )
    expected = model.figures(*dense.load_image_splits(small_tables)["test"])
    assert_close(dense.column(collect_rows(losses_df), "loss").mean(), expected["loss"])
