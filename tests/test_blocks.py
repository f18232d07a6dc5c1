"""Test that block serialisation is compact and lossless."""

import numpy as np

from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.training.blocks import Block, read_blocks

RUNS = {"run": Run.start(Settings((784, 32, 16, 10)))}
N_ROWS = 200


def make_image_block(**state):
    rng = np.random.default_rng(1)
    pixels = rng.integers(256, size=(N_ROWS, 784)) * (rng.random((N_ROWS, 784)) < 0.1)
    targets = np.eye(10, dtype=np.uint8)[rng.integers(10, size=N_ROWS)]
    return Block(
        "run", "train", np.arange(N_ROWS), pixels.astype(np.uint8), targets, **state
    )


def test_sparse_images_are_compressed_losslessly():
    block = make_image_block()
    (restored,) = read_blocks([block.to_batch()], RUNS)
    assert block.to_batch().nbytes < block.features.nbytes / 3
    assert restored.to_batch() == block.to_batch()
    for name in ("sample_ids", "features", "targets"):
        np.testing.assert_array_equal(
            getattr(restored, name), getattr(block, name), strict=True
        )


def test_dense_state_is_compressed_losslessly():
    rng = np.random.default_rng(2)
    activations = [
        1 / (1 + np.exp(rng.normal(size=(N_ROWS, width)))) for width in (32, 16)
    ]
    multiplier = rng.normal(size=(10, N_ROWS)).T
    multiplier[0, :6] = np.nan, np.inf, -np.inf, -0.0, 5e-324, 1.7e308
    state = [multiplier, *activations]
    block = make_image_block()
    batch = make_image_block(multiplier=multiplier, activations=activations).to_batch()
    assert batch.nbytes - block.to_batch().nbytes < 0.87 * sum(
        matrix.nbytes for matrix in state
    )
    (restored,) = read_blocks([batch], RUNS)
    for actual, expected in zip(
        [restored.multiplier, *restored.activations], state, strict=True
    ):
        assert (actual.shape, actual.tobytes()) == (expected.shape, expected.tobytes())
