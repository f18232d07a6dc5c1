"""Tests that jobs keep a small footprint and identical results when state exceeds memory."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from gradfree.plans import inputs, streams
from gradfree.run import Run
from gradfree.training.trainer import Trainer, train
from tests.support import (
    encode_idx_images,
    encode_idx_labels,
    random_pixels,
    make_upload,
    write_table,
)

PEN_SETTINGS = replace(inputs.PEN_SETTINGS, warmup_sweeps=1, max_epochs=2)
IMAGE_SETTINGS = replace(
    inputs.IMAGE_SETTINGS, layers=(784, 8, 10), warmup_sweeps=1, max_epochs=2
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("samples")
    rng = np.random.default_rng(7)
    vectors = [
        {
            "sample_id": sample_id,
            "writer_id": sample_id % 3,
            "features": features.tolist(),
            "target": np.eye(10)[features[:10].argmax()].tolist(),
        }
        for sample_id, features in enumerate(rng.normal(size=(700, 16)))
    ]
    write_table(data_dir, "pen_vectors", vectors)
    splits = ["train"] * 6 + ["validation", "test"]
    images = [
        {
            "sample_id": n,
            "split": splits[n % 8],
            "pixels": pixels.tolist(),
            "label": n % 10,
        }
        for n, pixels in enumerate(random_pixels(1600, seed=7))
    ]
    write_table(data_dir, "digit_images", images)
    write_table(data_dir, "late_labels", [])
    uploads = [
        make_upload(1, 1, "images", encode_idx_images(random_pixels(1200, seed=8))),
        make_upload(2, 1, "labels", encode_idx_labels([n % 10 for n in range(1200)])),
    ]
    write_table(data_dir, "image_files", uploads)
    write_table(
        data_dir, "pen_deliveries", [row | {"delivery_no": 1} for row in vectors[:50]]
    )
    for name, width in (("narrow", 4), ("wide", 12)):
        write_network(data_dir, name, width, rng)
    return str(data_dir)


def write_network(data_dir, name, width, rng):
    architecture = {
        "input_kind": "pixels",
        "n_inputs": 784,
        "n_hidden": width,
        "n_outputs": 10,
    }
    settings = {"h_function": 1, "beta": 5.0, "gamma": 5.0}
    progress = {"epochs_done": 1, "best_loss": 1.0, "stale_epochs": 0}
    write_table(
        data_dir, "networks", [{"network": name} | architecture | settings | progress]
    )
    weight_rows = [
        {"network": name, "layer": layer, "out_idx": unit, "weights": weights.tolist()}
        for layer, shape in enumerate(
            [(width, 784), (width, width), (10, width)], start=1
        )
        for unit, weights in enumerate(rng.normal(size=shape))
    ]
    write_table(data_dir, "network_weights", weight_rows)


@pytest.fixture
def shuffles_at_first_sweep(spark, monkeypatch):
    """Return a function that stops a job at its first sweep and measures leftover shuffle bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    def measure_shuffle_bytes(job, *args):
        existing_files = list_shuffle_files()

        def interrupt_sweep(trainer):
            # Spark deletes shuffle files asynchronously, so wait for the cleanup.
            deadline = time.monotonic() + 3
            while list_shuffle_files() - existing_files and time.monotonic() < deadline:
                time.sleep(0.1)
            raise InterruptedError(
                sum(
                    path.stat().st_size
                    for path in list_shuffle_files() - existing_files
                )
            )

        monkeypatch.setattr(Trainer, "sweep", interrupt_sweep)
        with pytest.raises(InterruptedError) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    return measure_shuffle_bytes


def test_repartition_shuffle_files_are_cleaned_up(
    spark, tables, shuffles_at_first_sweep
):
    samples = inputs.image_samples(spark, tables)
    runs = {"run": Run.start(IMAGE_SETTINGS)}
    assert shuffles_at_first_sweep(train, samples, runs) == 0
