"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from gradfree.operators.totals import merge_totals
from gradfree.plans import sql, streams
from gradfree.plans.inputs import PEN_SETTINGS, pen_samples
from gradfree.run import Run
from gradfree.sources import store as store_module
from gradfree.sources.networks import load_model
from gradfree.sources.store import Store
from gradfree.streaming.monitoring import read_predictions
from gradfree.training.rehearsal import CLASS_KEYS, RehearsalMemory, class_moments
from gradfree.training.trainer import train
from tests import dense
from tests.support import (
    WEIGHT_TABLES,
    assert_same_rows,
    at,
    copy_tables,
    query_tables,
    read_rows,
    collect_rows,
    write_table,
)


def deliveries(source_dir, table_names, data_dir, n_batches=3):
    """Append a shuffled batch plus duplicates to each table, yielding ``data_dir`` at each step."""
    copy_tables(source_dir, data_dir, WEIGHT_TABLES)
    tables = {name: read_rows(source_dir, name) for name in table_names}
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    for step in range(n_batches):
        for name, rows in tables.items():
            write_table(data_dir, name, rows[step::n_batches] + rows[:10])
        yield str(data_dir)


def inject_commit_failure(monkeypatch, after_publishing):
    create_file = store_module.create_file

    def failing_create_file(spark, path, content):
        if after_publishing or not path.endswith(".json"):
            create_file(spark, path, content)
        if path.endswith(".json"):
            raise OSError("power cut")

    monkeypatch.setattr(store_module, "create_file", failing_create_file)


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (streams.stream_score_images, ["digit_images"], sql.streams.TOP_SCORES),
        (streams.stream_daily_metrics, ["digit_images"], sql.streams.DAILY_METRICS),
        (
            streams.stream_late_label_accuracy,
            ["digit_images", "late_labels"],
            sql.streams.LATE_LABEL_ACCURACY,
        ),
        (streams.stream_early_stopping, ["epoch_logs"], sql.streams.STOP_SIGNALS),
    ],
    ids=["scores", "daily metrics", "late labels", "stop signals"],
)
def test_output_is_unaffected_by_order_duplicates_and_restarts(
    spark, small_tables, tmp_path, job, tables, statement
):
    for data_dir in deliveries(small_tables, tables, tmp_path / "in"):
        assert_same_rows(
            job(spark, data_dir, tmp_path / "out"), query_tables(data_dir, statement)
        )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_samples_are_counted_exactly_once_after_commit_failure(
    spark, small_tables, tmp_path, after_publishing
):
    for step, data_dir in enumerate(
        deliveries(small_tables, ["pen_vectors"], tmp_path / "in")
    ):
        if step == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_commit_failure(patch, after_publishing)
                streams.stream_weight_update(spark, data_dir, tmp_path / "out")
        all_rows = [
            row for rows in dense.load_pen_splits(data_dir).values() for row in rows
        ]
        expected = dense.entries(
            dense.least_squares(*dense.get_features_and_targets(all_rows))
        )
        assert_same_rows(
            streams.stream_weight_update(spark, data_dir, tmp_path / "out"), expected
        )


def test_invalid_images_are_rejected_exactly_once(spark, awkward_tables, tmp_path):
    streams.stream_score_images(spark, awkward_tables, tmp_path)
    rejected_df = read_predictions(Store(spark, tmp_path)).filter("status <> 'ok'")
    assert dict(rejected_df.groupBy("status").count().collect()) == {
        "no_pixels": 1,
        "bad_size": 3,
    }


def test_stop_signal_is_updated_and_retracted(spark, tmp_path):
    def process_batch(hour, losses):
        base_row = {"run_id": 1, "split": "validation", "logged_at": at(hour)}
        rows = [
            base_row | {"epoch": epoch, "loss": loss} for epoch, loss in losses.items()
        ]
        write_table(tmp_path / "in", "epoch_logs", rows)
        signals_df = streams.stream_early_stopping(
            spark, str(tmp_path / "in"), tmp_path / "out"
        )
        return [(row.stop_epoch, row.best_epoch) for row in signals_df.collect()]

    assert process_batch(5, dict.fromkeys([1, 3, 4, 5, 6, 7, 8], 0.5)) == [(8, 1)]
    assert process_batch(4, {2: 0.5, 3: 0.1}) == [(7, 1)]
    assert process_batch(5, {}) == [(7, 1)]
    assert process_batch(6, {3: 0.1}) == []


def test_label_is_buffered_only_until_its_image_arrives(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    copy_tables(small_tables, tmp_path / "in", WEIGHT_TABLES)
    image = {"split": "test", "pixels": [0] * 784, "captured_at": at(0)}

    def process_batch(sample_id, label_to_sample):
        labels = [
            {"label_id": k, "sample_id": v, "label": 0}
            for k, v in label_to_sample.items()
        ]
        write_table(
            tmp_path / "in",
            "late_labels",
            [row | {"labeled_at": at(1)} for row in labels],
        )
        write_table(tmp_path / "in", "digit_images", [image | {"sample_id": sample_id}])
        daily_df = streams.stream_late_label_accuracy(
            spark, str(tmp_path / "in"), tmp_path / "out"
        )
        return [row.n_checks for row in daily_df.collect()]

    assert process_batch(1, dict.fromkeys(range(3000), 1) | {-1: 2, -2: 3}) == [3000]
    assert process_batch(2, {-3: 2}) == [3002]
    snapshot = Store(spark, tmp_path / "out").snapshot()
    assert snapshot.read("predictions").count() == 2
    assert [row.label_id for row in snapshot.read("waiting_labels").collect()] == [-2]


@pytest.mark.parametrize(("bytes_per_update", "n_updates"), [(None, 1), (1, 2)])
def test_backlog_is_split_into_micro_batches_only_when_byte_limit_is_set(
    spark, small_tables, tmp_path, monkeypatch, bytes_per_update, n_updates
):
    def record_batch_ids(samples_df, *_):
        writer = samples_df.writeStream.foreachBatch(
            lambda _, batch_id: batch_ids.append(batch_id)
        )
        return writer.trigger(availableNow=True).start()

    batch_ids = []
    rows = read_rows(small_tables, "pen_vectors")
    for part in range(2):
        write_table(tmp_path, "pen_vectors", rows[part::2])
    monkeypatch.setattr(streams.learning, "train_online", record_batch_ids)
    streams.stream_online_training(
        spark, str(tmp_path), bytes_per_update=bytes_per_update
    )
    assert len(batch_ids) == n_updates


@pytest.mark.parametrize("n_first", [10, 511, 512])
def test_online_training_recovers_from_single_class_batch(
    spark, medium_tables, tmp_path, n_first
):
    splits = dense.load_pen_splits(medium_tables)
    x, y = dense.get_features_and_targets(splits["test"])

    def train_and_evaluate(rows):
        write_table(tmp_path / "in", "pen_vectors", rows)
        streams.stream_online_training(spark, str(tmp_path / "in"), tmp_path / "out")
        scores = load_model(spark, tmp_path / "out").scores(x)
        return np.mean(scores.argmax(axis=1) == y.argmax(axis=1))

    single_class_rows = [row for row in splits["train"] if row["target"][1] == 1]
    train_and_evaluate(single_class_rows[:n_first])
    assert train_and_evaluate(splits["train"]) >= 0.8
    history = collect_rows(Store(spark, tmp_path / "out").read("history"))
    samples_per_update = {row["update"]: row["n"] for row in history}
    assert samples_per_update == {1: n_first, 2: len(splits["train"]) - n_first}


def test_rehearsal_prevents_forgetting_after_single_class_batch(spark, medium_tables):
    train_df = pen_samples(spark, medium_tables).filter("split = 'train'")
    run = Run.start(PEN_SETTINGS)
    memory = RehearsalMemory(merge_totals(class_moments(train_df), CLASS_KEYS), run)
    result = train(
        train_df.filter("label = 7").limit(50), {"run": run}, memory={"run": memory}
    )
    x, y = dense.get_features_and_targets(dense.load_pen_splits(medium_tables)["test"])
    assert (
        np.mean(result.runs["run"].network.scores(x).argmax(axis=1) == y.argmax(axis=1))
        > 0.8
    )
