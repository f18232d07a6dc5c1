"""Small synthetic test tables covering the edge cases that the jobs must handle."""

import numpy as np

from gradfree.digits import SPLITS
from tests.support import (
    INF,
    NAN,
    WEIGHT_TABLES,
    at,
    copy_tables,
    read_rows,
    write_table,
)

FORTNIGHT_HOURS = 336
MICROSECOND_IN_HOURS = 1 / 3600e6


def write_edge_case_tables(data_dir, source_dir):
    """Write the edge-case tables, reusing networks and a few valid images from ``source_dir``."""
    copy_tables(source_dir, data_dir, WEIGHT_TABLES)
    write_table(data_dir, "training_runs", _runs())
    tables_to_duplicate = {
        "digit_images": _make_images(source_dir),
        "late_labels": _make_late_labels(),
        "pen_vectors": _make_pen_vectors(),
        "sample_states": _make_states(source_dir),
        "epoch_logs": _make_logs(),
    }
    for name, rows in tables_to_duplicate.items():
        write_table(data_dir, name, rows)
        write_table(data_dir, name, rows[::3] + rows[:1] * len(rows))


def _make_images(source_dir):
    valid_images = [
        row
        for row in read_rows(source_dir, "digit_images")
        if len(row["pixels"] or []) == 784
    ]
    rows = [
        row | {"sample_id": n, "split": SPLITS[n % 3], "captured_at": at(n)}
        for n, row in enumerate(valid_images[:60], start=1)
    ]
    overrides = [
        {"pixels": None},
        {"pixels": []},
        {"pixels": [7] * 783},
        {"pixels": [7] * 785},
        {"pixels": [0] * 784, "label": 0},
        {"pixels": [0] * 784, "label": 3},
        {"pixels": [0] * 784, "label": 3},
        {"pixels": [255] * 784},
        {"label": None, "captured_at": at(2000)},
        {"label": -1},
        {"label": 10},
        {"writer_id": None},
        {"captured_at": None},
        {"captured_at": at(24 - MICROSECOND_IN_HOURS)},
        {"captured_at": at(-500_000)},
    ]
    base_row = rows[2] | {"label": 4}
    return rows + [
        base_row | {"sample_id": 2**40 + n} | override
        for n, override in enumerate(overrides)
    ]


def _make_late_labels():
    labels = [
        (1, 3, 1),
        (1, 4, 1 + FORTNIGHT_HOURS),
        (1, 5, 1 + FORTNIGHT_HOURS + MICROSECOND_IN_HOURS),
        (2, 6, 2 - MICROSECOND_IN_HOURS),
        (3, 1, 50),
        (3, 2, 50),
        (3, None, 60),
        (3, 11, 70),
        (999, 1, 5),
        (2**40, 2, 5),
        (2**40 + 8, 7, 2001),
        (2**40 + 10, 7, 9),
        (2**40 + 11, 4, 9),
        (2**40 + 12, 7, 9),
    ]
    return [
        {
            "label_id": 100 - n,
            "sample_id": sample_id,
            "label": label,
            "labeled_at": at(hours),
        }
        for n, (sample_id, label, hours) in enumerate(labels)
    ]


def _make_pen_vectors():
    base_row = {"writer_id": 1, "features": [0.25] * 16, "target": [0.0] * 9 + [1.0]}
    features = [None, [], [1.0] * 15, [1.0] * 17, [0.0] * 16]
    features += [
        [invalid_value] + [1.0] * 15 for invalid_value in (None, NAN, INF, -INF)
    ]
    targets = [
        None,
        [],
        [1.0],
        [0.0] * 10,
        [0.0] * 10 + [1.0],
        [-3.0, -1.0, -2.0],
        [INF, 1.0, INF],
    ]
    targets += [[first, 1.0] + [0.0] * 8 for first in (None, NAN, 1.0, 0.5, -0.0)]
    overrides = [{}, {"features": None, "target": None}, {"target": [-0.0, 0.0]}]
    overrides += [{"features": vec} for vec in features] + [
        {"target": vec} for vec in targets
    ]
    return [
        base_row | {"sample_id": n} | override
        for n, override in enumerate(overrides, start=1)
    ]


def _make_states(source_dir):
    rng, rows = np.random.default_rng(5), []
    for network in read_rows(source_dir, "networks"):
        if network["input_kind"] != "pen":
            continue
        widths = dict.fromkeys(["z1", "a1", "z2", "a2"], network["n_hidden"])
        widths |= {"features": 16, "z3": 10, "multiplier": 10}
        for sample_id, scale in enumerate([1, 1, 1, 0, 800], start=1):
            row = {
                name: (scale * rng.normal(size=n)).tolist()
                for name, n in widths.items()
            }
            row["target"] = np.eye(10)[sample_id].tolist()
            rows.append(row | {"sample_id": sample_id, "network": network["network"]})
    return rows


def _runs():
    base_row = {
        "study_id": 1,
        "n_hidden": 8,
        "h_function": 1,
        "beta": 5.0,
        "gamma": 5.0,
    }
    overrides = [
        {"patience": 5, "max_epochs": 11},
        {"patience": 1},
        {"patience": 0, "h_function": 7},
        {"initial_best_loss": 0.35, "h_function": None},
        {"study_id": None, "beta": None},
        {"study_id": 2, "beta": None},
        {"study_id": 2, "n_hidden": None},
        {"initial_best_loss": NAN},
        {"study_id": 3},
    ]
    return [
        base_row | {"run_id": n, "started_at": at(0)} | override
        for n, override in enumerate(overrides, start=1)
    ]


def _make_logs():
    plateau = [0.5, 0.4, 0.4, 0.45, 0.3, 0.31, 0.3, 0.32, 0.33, 0.34, 0.35]
    losses = dict.fromkeys([1, 2, 3, 4, 8], plateau) | {
        5: [NAN, None, INF, 9999.0, NAN, NAN, 0.1],
        6: [0.5, None, -INF, -INF, 0.2],
        7: [None, None],
        77: [0.2] * 8 + [0.1],
    }
    rows = [
        {"run_id": run_id, "epoch": epoch, "split": split, "n": 10, "loss": loss}
        | {"accuracy": 0.7 + 0.03 * epoch, "logged_at": at(epoch)}
        for run_id, curve in losses.items()
        for epoch, loss in enumerate(curve, start=1)
        for split in ("train", "validation", "test")
        if (run_id, epoch) != (4, 7) and (run_id, split) != (2, "test")
    ]
    late_updates = [
        (3, 2, "validation", None, None),
        (3, 6, "test", 0.3, NAN),
        (6, 3, "train", 0.4, 0.5),
        (1, 5, "test", 0.3, None),
    ]
    columns = ["run_id", "epoch", "split", "loss", "accuracy"]
    return rows + [
        dict(zip(columns, values)) | {"logged_at": at(100)} for values in late_updates
    ]
