from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from gradfree import session
from gradfree.functions.batches import to_vectors
from gradfree.operators.updates import init_state
from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.sources.files import ManagedFolder
from gradfree.training import lineage
from gradfree.training import trainer as trainer_module
from gradfree.training.blocks import totals_to_batches
from gradfree.training.starts import stored_start
from gradfree.training.trainer import Trainer, train
from tests import dense
from tests.support import (
    NAN,
    assert_close,
    count_cached_rdds,
    get_physical_plan,
    collect_rows,
)

SETTINGS = Settings((5, 7, 4, 6, 3), beta=2.0, gamma=3.0, warmup_sweeps=1, max_epochs=3)

FEATURES = np.random.default_rng(4).normal(size=(300, 5))
FEATURES[:, 3], FEATURES[:, 4] = FEATURES[:, 0], 0
LABELS = FEATURES[:, :3].argmax(axis=1)
SPLITS = np.array(["train"] * 240 + ["validation"] * 20 + ["test"] * 40)


@pytest.fixture(scope="module")
def samples(spark):
    columns = {"features": to_vectors(FEATURES), "label": LABELS, "split": SPLITS}
    return spark.createDataFrame(pa.table({"sample_id": np.arange(300)} | columns))


@pytest.fixture
def checkpoints(spark, tmp_path, monkeypatch):
    """Return a per-test directory for the trainer's checkpoints."""
    session.ship_package(spark)
    monkeypatch.setattr(
        "gradfree.sources.files.checkpoint_root", lambda spark: str(tmp_path)
    )
    return Path(tmp_path) / "gradfree"


def train_reference_model(samples, settings):
    state = collect_rows(
        init_state(samples.filter("split = 'train'"), settings).orderBy("sample_id")
    )
    model = dense.DenseModel(
        x=FEATURES[:240],
        y=np.eye(3)[LABELS[:240]],
        z=[
            dense.column(state, f"z{layer}") for layer in range(1, len(settings.layers))
        ],
        multiplier=dense.column(state, "multiplier"),
        beta=settings.beta,
        gamma=settings.gamma,
        h=dense.relu if settings.activation == "relu" else dense.logistic,
    )
    for rule in [None] * settings.warmup_sweeps + [
        settings.multiplier_rule
    ] * settings.max_epochs:
        model.sweep(rule)
    return model


def assert_matches_reference(samples, run):
    for actual, expected in zip(
        run.network.weights, train_reference_model(samples, run.settings).weights
    ):
        assert_close(actual, expected)


def test_two_sweeps_match_hand_computed_values(spark):
    rows = [
        (1, [1.0], [1.0], [1.0], [1.0], [2.0], [1.0]),
        (2, [2.0], [0.0], [1.0], [2.0], [1.0], [1.0]),
    ]
    columns = ["sample_id", "features", "target", "z1", "z2", "z3", "multiplier"]
    initial_state_df = spark.createDataFrame(rows, columns).withColumn(
        "split", lit("train")
    )
    run = Run.start(Settings((1, 1, 1, 1), warmup_sweeps=1, max_epochs=1))
    with Trainer(initial_state_df, {"tiny": run}, start=stored_start) as trainer:
        assert trainer.sweep() == []
        assert_close(
            np.ravel(trainer.runs["tiny"].network.weights), [3 / 5, 3 / 2, 4 / 5]
        )
        with pytest.raises(RuntimeError, match="keep_state"):
            trainer.state()
        (report,) = trainer.sweep(keep_state=True)
        state = collect_rows(trainer.state().orderBy("sample_id"))
    actual = [dense.column(state, name).ravel() for name in columns[3:]]
    expected = [
        [0.711538, 1.173077],
        [1.170913, 1.6915],
        [0.618384, 0.7638],
        [-0.618384, -1.7638],
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert_close(
        np.ravel(trainer.runs["tiny"].network.weights), [0.6, 1.524071, 0.682419]
    )
    assert report.loss == pytest.approx(0.849510, abs=1e-6)


@pytest.mark.parametrize(("partitions", "checkpoint_interval"), [(1, 10), (7, 2)])
def test_concurrent_runs_match_reference(samples, partitions, checkpoint_interval):
    variants = {
        "deep": SETTINGS,
        "shallow": replace(SETTINGS, layers=(5, 4, 3), seed=7, max_epochs=1),
        "sigmoid": replace(SETTINGS, activation="sigmoid", warmup_sweeps=0),
        "qr": replace(SETTINGS, solver="qr"),
        "textbook": replace(
            SETTINGS, multiplier_rule="accumulate", multiplier_start=0.0
        ),
    }
    runs = {name: Run.start(settings) for name, settings in variants.items()}
    result = train(
        samples, runs, partitions=partitions, checkpoint_interval=checkpoint_interval
    )
    for run in result.runs.values():
        assert_matches_reference(samples, run)
    expected = train_reference_model(samples, SETTINGS).figures(
        FEATURES[260:], np.eye(3)[LABELS[260:]]
    )
    report = result.final_reports()["deep"]["test"]
    assert_close([report.n, report.loss, report.accuracy], list(expected.values()))


def test_large_job_code_paths_match_reference(samples, monkeypatch):
    runs = {
        str(seed): Run.start(replace(SETTINGS, seed=seed, solver=solver, max_epochs=1))
        for seed, solver in enumerate(["qr", "normal", "qr"])
    }
    monkeypatch.setattr(lineage, "MAX_UNMERGED_BYTES", 0)
    monkeypatch.setattr(lineage, "FAN_IN", 2)
    monkeypatch.setattr(trainer_module, "MAX_RUNS_IN_EVERY_PARTITION", 1)
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 2 * runs["0"].sums_bytes)
    result = train(samples, runs, partitions=5)
    assert list(result.runs) == list(runs)
    for run in result.runs.values():
        assert_matches_reference(samples, run)


@pytest.fixture
def large_state(monkeypatch):
    """Force all training state to spill to disk, with one file per block."""
    monkeypatch.setattr(lineage, "MAX_MEMORY_SHARE", 0)
    monkeypatch.setattr(lineage, "FILE_BYTES", 1)


def get_directory_size(directory):
    return sum(
        path.stat().st_size for path in directory.rglob("[!.]*") if path.is_file()
    )


def test_spilled_state_is_not_duplicated_on_disk(
    spark, samples, checkpoints, large_state, monkeypatch
):
    run = Run.start(replace(SETTINGS, max_epochs=4))
    sizes = []
    remove_file = ManagedFolder.remove_file

    def measure_and_remove(folder, name):
        sizes.append(get_directory_size(checkpoints))
        remove_file(folder, name)

    with Trainer(samples, {"run": run}, partitions=16) as trainer:
        trainer.sweep()
        trainer.sweep()
        state_size = get_directory_size(checkpoints)
        monkeypatch.setattr(ManagedFolder, "remove_file", measure_and_remove)
        while not trainer.finished:
            trainer.sweep()
            assert count_cached_rdds(spark) == 0
    assert state_size < max(sizes) < 1.4 * state_size
    assert not list(checkpoints.iterdir())
    assert_matches_reference(samples, trainer.runs["run"])


def test_very_large_state_is_rewritten_in_more_slices(spark):
    state = lineage.StateLineage(spark, checkpoint_interval=10, partitions=None)
    state._file_bytes = {f"{i}.arrow": 25 * 2**20 for i in range(1280)}
    slices = list(state._slices())
    assert [name for file_names in slices for name in file_names] == list(
        state._file_bytes
    )
    assert {len(file_names) for file_names in slices} == {1280 // 32}


def test_state_over_per_core_limit_is_not_cached(spark, samples, monkeypatch):
    monkeypatch.setattr(lineage, "MAX_CACHED_BYTES_PER_CORE", 2**10)
    runs = {str(beta): Run.start(replace(SETTINGS, beta=beta)) for beta in (1.0, 5.0)}
    with Trainer(samples, runs) as trainer:
        while not trainer.finished:
            trainer.sweep()
            assert count_cached_rdds(spark) == 0
    for run in trainer.runs.values():
        assert_matches_reference(samples, run)


def test_blocks_are_not_serialized_between_recomputed_and_next_pass(
    samples, large_state
):
    def double_ids(blocks, runs):
        # A matrix of this width would fail to deserialize.
        return (
            replace(block, pre_activations=[2.0 * block.sample_ids]) for block in blocks
        )

    def sum_ids(blocks, runs):
        for block in blocks:
            yield replace(block, pre_activations=())
            yield from totals_to_batches(
                "run", {"ids": block.pre_activations[0].sum()[None]}
            )

    with Trainer(samples, {"run": Run.start(SETTINGS)}) as trainer:
        trainer._lineage.advance(double_ids, double_ids, trainer.runs, keep=True)
        sums = trainer._lineage.advance(sum_ids, sum_ids, trainer.runs, keep=True)
    assert sums["run"]["ids"].tolist() == [2 * sum(range(300))]


def test_cache_eviction_does_not_affect_weights(spark, samples):
    with Trainer(samples, {"run": Run.start(SETTINGS)}, partitions=3) as trainer:
        while not trainer.finished:
            trainer.sweep()
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
    assert_matches_reference(samples, trainer.runs["run"])


def test_held_out_samples_do_not_affect_weights(samples):
    relabeled_df = samples.withColumn("label", expr("if(split = 'train', label, 0)"))
    result = train(relabeled_df.filter("sample_id < 290"), {"run": Run.start(SETTINGS)})
    assert_matches_reference(samples, result.runs["run"])


def test_sweeps_avoid_shuffles_and_keep_lineage_and_storage_bounded(
    spark, samples, checkpoints
):
    run = Run.start(replace(SETTINGS, max_epochs=8))
    plan_depths = []
    with Trainer(samples, {"run": run}, checkpoint_interval=3) as trainer:
        while not trainer.finished:
            trainer.sweep(keep_state=True)
            plan = get_physical_plan(trainer.state())
            plan_depths.append(plan.count("MapInArrow"))
            assert "Exchange" not in plan
            assert count_cached_rdds(spark) <= 1
            assert len(list(checkpoints.iterdir())) == 1
    assert max(plan_depths) == 3
    assert count_cached_rdds(spark) == 0
    assert not list(checkpoints.iterdir())


@pytest.mark.parametrize(
    ("features", "label", "message"),
    [
        ([1.0, NAN, 0.0, 0.0, 0.0], 0, "must be finite"),
        ([1.0], 0, "vectors of 5"),
        (None, 0, "vectors of 5"),
        ([1.0] * 5, 3, "labels from 0 to 2"),
        ([1.0] * 5, None, "labels from 0 to 2"),
    ],
)
def test_invalid_samples_raise_clear_error_and_release_resources(
    spark, samples, checkpoints, features, label, message
):
    invalid_df = spark.createDataFrame(
        [(999, features, label, "train")], samples.schema
    )
    with pytest.raises(PySparkException, match=message):
        train(samples.union(invalid_df), {"run": Run.start(SETTINGS)})
    assert count_cached_rdds(spark) == 0
    assert not list(checkpoints.rglob("*.parquet"))


def test_early_stopping_does_not_affect_other_runs(samples):
    stop_settings = replace(SETTINGS, patience=1, initial_best_loss=0.0, max_epochs=9)
    result = train(
        samples, {"stops": Run.start(stop_settings), "goes on": Run.start(SETTINGS)}
    )
    stopped_run = result.runs["stops"]
    assert (stopped_run.stopped, stopped_run.epochs_done, stopped_run.best_epoch) == (
        True,
        2,
        None,
    )
    assert_matches_reference(samples, stopped_run.with_settings(max_epochs=2))
    assert_matches_reference(samples, result.runs["goes on"])


def test_weights_stay_zero_without_training_samples(samples):
    result = train(samples.filter("split = 'test'"), {"run": Run.start(SETTINGS)})
    assert not any(matrix.any() for matrix in result.runs["run"].network.weights)
    assert result.final_reports()["run"]["test"].loss == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    ("patience", "last_epoch", "best_epoch"), [(5, 11, 5), (1, 4, 2)]
)
def test_equal_loss_does_not_count_as_improvement(patience, last_epoch, best_epoch):
    run = Run.start(
        replace(SETTINGS, warmup_sweeps=0, max_epochs=20, patience=patience)
    )
    losses = iter([0.5, 0.4, 0.4, 0.45, 0.3, 0.31, 0.3, 0.32, 0.33, 0.34, 0.35])
    while run.sweeps_left:
        run = run.after_sweep(next(losses))
    assert (run.epochs_done, run.best_epoch) == (last_epoch, best_epoch)
