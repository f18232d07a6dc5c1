import numpy as np
import pyarrow as pa
import pytest

from gradfree.functions.batches import to_vectors
from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.sources.store import Store
from gradfree.training import per_group
from gradfree.training.per_group import score_by_group, train_per_group
from gradfree.training.trainer import train
from tests.support import assert_close, count_cached_rdds, collect_rows

SETTINGS = Settings((4, 6, 5, 3), warmup_sweeps=1, max_epochs=2)

# Writer 1 is a hot key, 4 has one sample, 5 has no training samples, and some writer IDs are null.
WRITERS = [1] * 200 + [2] * 60 + [3] * 20 + [4] + [5] * 3 + [None] * 6
FEATURES = np.random.default_rng(6).normal(size=(len(WRITERS), 4))


@pytest.fixture(scope="module")
def samples(spark):
    splits = [
        "test" if writer == 5 or n % 9 == 4 else "train"
        for n, writer in enumerate(WRITERS)
    ]
    columns = {
        "sample_id": np.arange(len(WRITERS)),
        "writer_id": WRITERS,
        "split": splits,
        "features": to_vectors(FEATURES),
        "label": FEATURES[:, :3].argmax(axis=1),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def trained_alone(samples):
    runs = {"run": Run.start(SETTINGS)}
    return {
        writer: train(samples.filter(f"writer_id = {writer}"), runs)
        for writer in (1, 2, 3, 4)
    }


@pytest.mark.parametrize(
    ("max_task_rows", "groups_per_wave"),
    [
        pytest.param(1000, 9, id="all in tasks"),
        pytest.param(2, 9, id="large ones distributed"),
        pytest.param(50, 1, id="large ones in waves"),
    ],
)
def test_all_strategies_match_training_each_group_separately(
    spark, samples, trained_alone, tmp_path, monkeypatch, max_task_rows, groups_per_wave
):
    monkeypatch.setattr(per_group, "MAX_GROUPS_PER_WAVE", groups_per_wave)
    with Store(spark, tmp_path).commit() as commit:
        models = collect_rows(
            train_per_group(samples, "writer_id", SETTINGS, commit, max_task_rows)
        )

    assert sorted(model["writer_id"] for model in models) == [1, 2, 3, 4]
    assert count_cached_rdds(spark) == 0
    for model in models:
        reference = trained_alone[model["writer_id"]]
        weights = reference.runs["run"].network.weights
        reports = reference.final_reports()["run"]
        assert len(model["units"]) == sum(SETTINGS.layers[1:])
        for unit in model["units"]:
            assert_close(unit["weights"], weights[unit["layer"] - 1][unit["out_idx"]])
        assert {metrics["split"] for metrics in model["metrics"]} == set(reports)
        for metrics in model["metrics"]:
            report = reports[metrics["split"]]
            assert_close(
                list(metrics.values())[1:], [report.n, report.loss, report.accuracy]
            )


def test_samples_are_scored_with_their_group_model(
    spark, samples, trained_alone, tmp_path
):
    with Store(spark, tmp_path).commit() as commit:
        models_df = train_per_group(samples, "writer_id", SETTINGS, commit)
    scored_rows = collect_rows(
        score_by_group(samples, models_df, "writer_id", SETTINGS, max_task_rows=5)
    )

    assert sorted(row["sample_id"] for row in scored_rows) == list(range(len(WRITERS)))
    for row in scored_rows:
        if row["writer_id"] in trained_alone:
            network = trained_alone[row["writer_id"]].runs["run"].network
            assert_close(row["scores"], network.scores(FEATURES[row["sample_id"]]))
        else:
            assert row["scores"] is None and row["prediction"] is None
