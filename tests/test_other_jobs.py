"""Tests for jobs with approximate or randomized results, and for persisted side outputs."""

import math
from collections import Counter

import numpy as np
import pytest

from gradfree import session
from gradfree.operators.samples import distribute_samples, assign_split
from gradfree.plans import evaluation, inputs, preparation, scoring, sql, steps
from gradfree.sources.store import Store
from tests import dense
from tests.support import (
    assert_same_rows,
    count_cached_rdds,
    copy_tables,
    query_tables,
    read_rows,
    collect_rows,
    write_table,
)


@pytest.fixture(scope="module")
def split_sizes(medium_tables):
    return {
        split: len(x)
        for split, (x, _) in dense.load_image_splits(medium_tables).items()
    }


def test_init_state(spark, medium_tables, split_sizes):
    rows = collect_rows(steps.init_state(spark, medium_tables))
    assert len({row["sample_id"] for row in rows}) == len(rows) == split_sizes["train"]
    assert np.array_equal(dense.column(rows, "multiplier"), np.ones((len(rows), 10)))
    assert len(
        {row[name][0] for row in rows for name in ("z1", "z2", "z3")}
    ) == 3 * len(rows)
    for name, width in {"z1": 256, "z2": 256, "z3": 10}.items():
        values = dense.column(rows, name)
        assert values.shape == (len(rows), width)
        assert abs(values.mean() - 0.5) < 2 / math.sqrt(values.size)


def test_partitioning_is_balanced_and_independent_of_input_order(
    spark, medium_tables, split_sizes, tmp_path
):
    assignments = collect_rows(preparation.distribute_samples(spark, medium_tables))
    assert Counter(row["split"] for row in assignments) == split_sizes
    partition_sizes = Counter(
        (row["split"], row["partition_no"]) for row in assignments
    )
    for (split, partition), n in partition_sizes.items():
        mean = split_sizes[split] / 400
        assert 0 <= partition < 400 and n <= mean + 6 * math.sqrt(mean) + 6

    write_table(
        tmp_path, "digit_images", read_rows(medium_tables, "digit_images")[::-1]
    )
    assert_same_rows(preparation.distribute_samples(spark, str(tmp_path)), assignments)


def test_cached_samples_are_unpersisted_on_failure(spark):
    with pytest.raises(ZeroDivisionError):
        with distribute_samples(
            spark.range(9).toDF("sample_id"), partitions=3
        ) as partitioned_df:
            assert (partitioned_df.count(), count_cached_rdds(spark)) == (9, 1)
            raise ZeroDivisionError
    assert count_cached_rdds(spark) == 0


def test_split_ratios_hold_for_negative_keys(spark):
    keys_df = spark.range(-28, 0)
    counts = dict(keys_df.groupBy(assign_split(keys_df.id)).count().collect())
    assert counts == {"train": 22, "validation": 2, "test": 4}


def test_rejected_images_are_stored_with_pixels_and_reason(
    spark, awkward_tables, tmp_path
):
    preparation.assemble_samples(spark, awkward_tables, tmp_path)
    rejected = Store(spark, tmp_path).read("samples").filter("status <> 'ok'").collect()
    assert {row.status for row in rejected} == {
        "no_pixels",
        "bad_size",
        "no_label",
        "bad_label",
    }
    assert sorted(len(row.pixels) for row in rejected if row.status == "bad_size") == [
        0,
        783,
        785,
    ]
    assert list(tmp_path.glob("samples/*/status=ok/split=train/*.parquet"))


def test_loss_quantiles_are_within_rank_error_bound(spark, medium_tables):
    exact_losses = collect_rows(evaluation.sample_mse_loss(spark, medium_tables))
    rows = evaluation.approx_loss_quantiles(spark, medium_tables).collect()
    assert len(rows) == 9
    for split, percentile, n, loss in rows:
        losses = sorted(row["loss"] for row in exact_losses if row["split"] == split)
        rank = n * percentile / 100
        tolerance = 0.001 * n + 1
        assert n == len(losses)
        min_rank = math.floor(rank - tolerance)
        max_rank = min(math.ceil(rank + tolerance), n)
        assert losses[min_rank - 1] <= loss <= losses[max_rank - 1]


def test_only_large_splits_are_sampled(spark, medium_tables, split_sizes):
    full_metrics = evaluation.evaluate_splits(spark, medium_tables).collect()
    exact_accuracy = {row[:2]: row.accuracy for row in full_metrics}
    rows = evaluation.sampled_evaluation(
        spark, medium_tables, subset_size=1000
    ).collect()
    assert len(rows) == len(exact_accuracy)
    assert len({(row.split, row.n_scored) for row in rows}) == 3
    for row in rows:
        assert row.n == split_sizes[row.split]
        if row.n <= 1000:
            assert (row.n_scored, row.accuracy) == (row.n, exact_accuracy[row[:2]])
        else:
            assert 900 <= row.n_scored <= 1100
            assert row.accuracy == pytest.approx(exact_accuracy[row[:2]], abs=0.04)


def test_epochs_exceeding_broadcast_limit_are_batched(spark, small_tables, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 1_500_000)
    assert len(list(inputs.epoch_networks(spark, small_tables))) > 1
    for job, query in [
        (evaluation.learning_curves, sql.evaluation.LEARNING_CURVES),
        (evaluation.prediction_churn, sql.evaluation.PREDICTION_CHURN),
    ]:
        assert_same_rows(job(spark, small_tables), query_tables(small_tables, query))
    with pytest.raises(ValueError, match="broadcast limit"):
        inputs.image_network(spark, small_tables, "main")


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda rows: rows[1:], "missing or repeated"),
        (
            lambda rows: [row for row in rows if row["layer"] != 2],
            "missing or repeated",
        ),
        (
            lambda rows: [row for row in rows if row["out_idx"] != 31],
            "layer 1 has 31 units",
        ),
        (
            lambda rows: [rows[0] | {"weights": [1.0]}, *rows[1:]],
            "expected vectors of 784",
        ),
        (
            lambda rows: [row for row in rows if row["layer"] != 3],
            "does not map images",
        ),
        (lambda rows: [], "no weights"),
    ],
)
def test_malformed_weights_are_rejected(spark, small_tables, tmp_path, spoil, message):
    saved_weights = read_rows(small_tables, "network_weights")
    rows = [row for row in saved_weights if row["network"] == "compact"]
    rows.sort(key=lambda row: (row["layer"], row["out_idx"]))
    copy_tables(small_tables, tmp_path, ["digit_images", "networks"])
    write_table(tmp_path, "network_weights", spoil(rows))
    with pytest.raises(ValueError, match=message):
        scoring.score_images(spark, str(tmp_path), network="compact")


def test_assemble_samples_limits_images_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(preparation, "IMAGES_PER_TASK", 50, raising=False)
    image = {"split": "train", "label": 3, "pixels": [51] * 784}
    ids = [*range(600), 7, 7, None, None]
    write_table(
        tmp_path,
        "digit_images",
        [image | {"sample_id": sample_id} for sample_id in ids],
    )
    samples_df = preparation.assemble_samples(spark, str(tmp_path), tmp_path / "out")
    rows = samples_df.selectExpr(
        "sample_id", "features", "input_file_name() AS file"
    ).collect()
    assert Counter(row.sample_id for row in rows) == Counter(set(ids))
    assert all(row.features == [0.2] * 784 for row in rows)
    assert max(Counter(row.file for row in rows).values()) <= 75
