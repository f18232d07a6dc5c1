"""Tests for output directories and incrementally loaded tables."""

import pytest

from gradfree.plans import preparation, runs, scoring, sql
from gradfree.sinks.labels import read_rejected_labels, read_samples
from gradfree.sources.files import ManagedFolder, create_file
from gradfree.sources.store import Store
from tests.support import assert_same_rows, at, query_tables, read_rows, write_table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace("whole", spark.range(2))
        commit.append("log", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("whole", spark.range(50))
        commit.append("log", spark.range(50))
        assert len(ids(commit.read("log"))) == 51
        raise KeyboardInterrupt
    assert (ids(store.read("whole")), ids(store.read("log"))) == ([0, 1], [0])

    with store.commit() as commit:
        commit.replace("whole", spark.range(7, 8))
        commit.append("log", spark.range(7, 8))
    assert (ids(store.read("whole")), ids(store.read("log"))) == ([7], [0, 7])


def test_existing_output_files_are_never_overwritten(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("table", spark.range(3))
    (tmp_path / "table" / "notes.txt").write_text("mine")
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    store.publish("table", spark.range(1))
    assert {path: path.read_bytes() for path in original_files} == original_files
    with pytest.raises(FileExistsError):
        create_file(spark, str(tmp_path / "table" / "notes.txt"), b"theirs")


def test_commit_can_discard_only_its_own_superseded_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as first_commit:
        first_commit.replace("table", spark.range(3))
    with pytest.raises(ValueError, match="still in use"):
        first_commit.discard("table")
    store.publish("table", spark.range(1))
    first_commit.discard("table")
    assert [version_dir.name for version_dir in (tmp_path / "table").iterdir()] == [
        "version=2"
    ]
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_snapshot_finds_latest_commit_regardless_of_commit_count(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 19):
        with store.commit() as commit:
            commit.notes["number"] = version
        assert commit.version == store.snapshot().notes["number"] == version


def test_upserts_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gradfree.sources.store.MERGE_FAN_IN", 3)
    store, live_versions = Store(spark, tmp_path), {}
    for version in range(1, 14):
        with store.commit() as commit:
            commit.upsert(
                "table", spark.range(version, version + 1, 1, 1), lambda df: df
            )
        live_versions[version] = store.snapshot().versions("table")
    assert (live_versions[8], live_versions[9], live_versions[13]) == (
        [3, 6, 7, 8],
        [9],
        [9, 12, 13],
    )
    assert ids(store.read("table")) == list(range(1, 14))


def test_empty_table_preserves_columns_and_missing_table_raises(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(
        "table", spark.range(0).selectExpr("'train' AS split", "id"), ["split"]
    )
    assert (store.read("table").columns, store.read("table").count()) == (
        ["split", "id"],
        0,
    )
    with pytest.raises(FileNotFoundError, match="no complete table 'other'"):
        store.read("other")


@pytest.mark.parametrize(("fan_in", "versions_left"), [(64, [1, 2, 3]), (3, [3])])
def test_merge_epoch_logs_handles_duplicate_and_out_of_order_batches(
    spark, awkward_tables, tmp_path, monkeypatch, fan_in, versions_left
):
    monkeypatch.setattr("gradfree.sources.store.MERGE_FAN_IN", fan_in)
    logs = sorted(
        read_rows(awkward_tables, "epoch_logs"), key=lambda row: row["logged_at"]
    )
    write_table(tmp_path / "older", "epoch_logs", logs[:-30])
    write_table(tmp_path / "newer", "epoch_logs", logs[-30:])
    for batch_name in ("newer", "older", "older"):
        curves_df = runs.merge_epoch_logs(
            spark, str(tmp_path / batch_name), tmp_path / "out"
        )
    expected = query_tables(awkward_tables, sql.runs.MERGED_CURVES)
    assert_same_rows(curves_df, expected)
    assert Store(spark, tmp_path / "out").snapshot().versions("curves") == versions_left


def test_merge_late_labels_handles_duplicate_and_out_of_order_batches(
    spark, awkward_tables, tmp_path
):
    labels = sorted(
        read_rows(awkward_tables, "late_labels"), key=lambda row: row["labeled_at"]
    )
    for batch_name, rows in {"older": labels[:-6], "newer": labels[-6:]}.items():
        write_table(tmp_path / batch_name, "late_labels", rows)
        write_table(
            tmp_path / batch_name,
            "digit_images",
            read_rows(awkward_tables, "digit_images"),
        )
    for batch_name in ("newer", "older", "older"):
        merged_df = preparation.merge_late_labels(
            spark, str(tmp_path / batch_name), tmp_path / "out"
        )
    assert_same_rows(
        merged_df, query_tables(awkward_tables, sql.preparation.MERGED_LABELS)
    )

    snapshot = Store(spark, tmp_path / "out").snapshot()
    assert "pixels" in read_samples(snapshot).columns
    statuses = sorted(row.status for row in read_rejected_labels(snapshot).collect())
    assert statuses == ["bad_label", "no_label", "unknown_sample"]


def test_unmatched_label_is_applied_when_sample_arrives(spark, tmp_path):
    label = {"label_id": 1, "sample_id": 5, "label": 3, "labeled_at": at(0)}
    batches = {
        "label": ([], [label]),
        "image": ([{"sample_id": 5, "split": "test"}], []),
    }
    results = []
    for batch_name, (images, labels) in batches.items():
        write_table(tmp_path / batch_name, "digit_images", images)
        write_table(tmp_path / batch_name, "late_labels", labels)
        results.append(
            preparation.merge_late_labels(
                spark, str(tmp_path / batch_name), tmp_path / "out"
            )
        )
    assert [df.collect() for df in results] == [[], [(5, 3, "added")]]


def test_score_images_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = scoring.score_images(spark, awkward_tables, tmp_path)
    assert_same_rows(
        scoring.score_images(spark, awkward_tables, tmp_path), first_run_df
    )
    rejected_df = Store(spark, tmp_path).read("predictions").filter("status <> 'ok'")
    assert dict(rejected_df.groupBy("status").count().collect()) == {
        "no_pixels": 1,
        "bad_size": 3,
    }
