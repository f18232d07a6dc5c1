"""Check reports against hand-computed results on small inputs."""

from gradfree.operators import metrics
from gradfree.plans import runs
from gradfree.session import local_table
from tests.support import NAN, at, write_table


def test_class_report(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]
    df = local_table(spark, rows, "label int, prediction int").selectExpr(
        "*", "'s' AS split"
    )
    assert sorted(metrics.class_report(df, 4).drop("split").collect()) == [
        (0, 3, 2, 2, 1.0, 2 / 3, 0.8),
        (1, 1, 3, 1, 1 / 3, 1.0, 0.5),
        (2, 1, 0, 0, None, 0.0, 0.0),
        (3, 0, 0, 0, None, None, None),
    ]


def test_reject_curve(spark):
    rows = [("s", 0.0, False), ("s", 0.1, True), ("s", 0.25, False), ("s", 0.5, True)]
    df = local_table(spark, rows, "split string, margin double, is_right boolean")
    curve = [row[2:] for row in sorted(metrics.reject_curve(df).collect())]
    assert curve[:3] == [(4, 1.0, 0.5), (3, 0.75, 2 / 3), (2, 0.5, 0.5)]
    assert curve[3:] == [(1, 0.25, 1.0)] * 3 + [(0, 0.0, None)] * 4


def test_prediction_churn(spark):
    rows = [
        ("s", 1, [0, 1, 1]),
        ("s", 1, [1, 1, 2]),
        ("s", 1, [0, 2, 1]),
        ("s", 1, [1, 1, 1]),
    ]
    df = local_table(spark, rows, "split string, label int, predictions array<int>")
    churn_df = metrics.prediction_churn(df, epochs=[1, 2, 5])
    assert sorted(churn_df.collect()) == [(2, "s", 4, 2, 1, 0), (5, "s", 4, 2, 1, 1)]


def test_outcomes_and_leaderboard(spark, tmp_path):
    # Maps each run ID to its (validation loss, test accuracy) per epoch.
    curves = {
        1: [(0.5, 0.80), (0.3, 0.85), (0.3, 0.90)],
        2: [(0.3, 0.70), (0.4, 0.75)],
        3: [(0.2, 0.95), (NAN, NAN), (NAN, NAN)],
        4: [],
        5: [(0.9, 0.10), (0.8, 0.20), (0.7, 0.30)],
    }
    logs = [
        {"run_id": run_id, "epoch": epoch, "logged_at": at(epoch)} | metric
        for run_id, epochs in curves.items()
        for epoch, (loss, acc) in enumerate(epochs, start=1)
        for metric in (
            {"split": "validation", "loss": loss},
            {"split": "test", "accuracy": acc},
        )
    ]
    superseded_log = logs[-2] | {"loss": 0.01, "logged_at": at(0)}
    write_table(tmp_path, "epoch_logs", [*logs, superseded_log])
    training_runs = [
        {"run_id": run_id, "study_id": 7, "max_epochs": 3} for run_id in curves
    ]
    write_table(tmp_path, "training_runs", training_runs)

    assert sorted(runs.run_outcomes(spark, str(tmp_path)).collect()) == [
        (1, "finished", 3, 2),
        (2, "unfinished", 2, None),
        (3, "diverged", 3, 1),
        (4, "no_logs", None, None),
        (5, "finished", 3, None),
    ]
    assert sorted(runs.run_leaderboard(spark, str(tmp_path)).collect()) == [
        (7, 1, 3, 1, 0.2, 0.95),
        (7, 2, 1, 2, 0.3, 0.85),
        (7, 3, 2, 1, 0.3, 0.70),
    ]
