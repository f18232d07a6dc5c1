"""Tests that operators that partition large groups match a sequential reference implementation."""

import random
import statistics

import pytest

from gradfree.operators.median import exact_median
from gradfree.operators.stop_rule import patience_tradeoff, replay_stop_rule
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture(scope="module")
def curves():
    rng = random.Random(3)

    def generate_curve(length):
        epochs = sorted(rng.sample(range(1, 2 * length + 1), length))
        base_losses = [
            (2 * length - epoch) // 5 + rng.randint(0, 3) + 0.0 for epoch in epochs
        ]
        corrupted_losses = [
            rng.choice([loss] * 12 + [None, NAN, INF]) for loss in base_losses
        ]
        return list(zip(epochs, corrupted_losses))

    return {
        run_id: generate_curve(900 if run_id == 0 else rng.randint(1, 40))
        for run_id in range(60)
    }


@pytest.fixture(scope="module")
def losses(spark, curves):
    rows = [(run_id, *point) for run_id, curve in curves.items() for point in curve]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, loss double")


def replay_early_stopping(curve, patience):
    best_epoch = None
    best_loss = None
    stale_epochs = 0
    for position, (epoch, loss) in enumerate(curve, start=1):
        if loss is not None and loss < (9999 if best_loss is None else best_loss):
            best_epoch = epoch
            best_loss = loss
            stale_epochs = 0
        else:
            stale_epochs += 1
        if stale_epochs > patience or position == len(curve):
            result = {
                "stopped": stale_epochs > patience,
                "last_epoch": epoch,
                "best_epoch": best_epoch,
            }
            return result | {
                "best_loss": best_loss,
                "epochs_saved": len(curve) - position,
            }
    raise ValueError("a curve needs at least one epoch")


@pytest.mark.parametrize("epochs_per_stretch", [1, 7, 2**16])
def test_replay_propagates_best_loss_across_epoch_buckets(
    curves, losses, epochs_per_stretch
):
    expected = [
        {"run_id": run_id} | replay_early_stopping(curve, patience=(20 - run_id) % 21)
        for run_id, curve in curves.items()
    ]
    with_patience_df = losses.selectExpr("*", "pmod(20 - run_id, 21) AS patience")
    assert_same_rows(replay_stop_rule(with_patience_df, epochs_per_stretch), expected)


def test_patience_tradeoff_matches_replay_for_each_patience(curves, losses):
    expected = []
    for patience in range(6):
        results = [replay_early_stopping(curve, patience) for curve in curves.values()]
        full_run_results = [
            replay_early_stopping(curve, patience=INF) for curve in curves.values()
        ]
        missed_best = [
            a["best_epoch"] != b["best_epoch"]
            for a, b in zip(results, full_run_results)
        ]
        expected.append(
            {
                "patience": patience,
                "n_runs": len(curves),
                "n_stopped": sum(result["stopped"] for result in results),
                "epochs_saved": sum(result["epochs_saved"] for result in results),
                "n_missed_better": sum(missed_best),
            }
        )
    assert_same_rows(
        patience_tradeoff(losses, max_patience=5, epochs_per_stretch=7), expected
    )


@pytest.mark.parametrize("partitions", [1, 23])
def test_median_is_exact_regardless_of_partition_boundaries(spark, partitions):
    rng = random.Random(4)
    groups = {
        f"size {n}": [rng.random() for _ in range(n)]
        for n in (*range(1, 30), 1000, 1001)
    }
    groups |= {"constant": [2.0] * 500, "two values": [1.0] * 250 + [4.0] * 250}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("only null", None)], "key string, value double")
    expected = [
        {"key": key, "median": statistics.median(values)}
        for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, "key", "value", partitions), expected)
