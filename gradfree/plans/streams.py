"""Streaming jobs. By default, each processes all available files and returns its output table.

When restarted with the same output directory, a job resumes and processes only new files. With a
``trigger`` such as ``{"processingTime": "1 minute"}``, it runs indefinitely instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradfree.digits import N_DIGITS, PEN_FEATURES
from gradfree.operators.least_squares import weight_entries
from gradfree.operators.samples import OK, assign_split
from gradfree.plans.inputs import (
    PEN_SETTINGS,
    image_network,
    pen_status,
    valid_pen_vectors,
)
from gradfree.session import local_table
from gradfree.sinks.images import read_images
from gradfree.sources.store import Snapshot, Store
from gradfree.sources.tables import stream_table
from gradfree.streaming import ingestion, learning, monitoring, stop_signals
from gradfree.streaming.delivery import Trigger
from gradfree.training.saving import HISTORY_TABLE
from gradfree.training.trainer import HISTORY_SCHEMA


def stream_ingest_image_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
) -> DataFrame:
    """Ingest new files, pairing late-arriving companion files and replacing re-uploaded shards."""
    store = Store(spark, output_dir)
    files = stream_table(spark, data_dir, "image_files")
    ingestion.ingest_files(files, store, trigger).awaitTermination()
    schema = "shard_id bigint, record_no int, split string, label int, pixels array<smallint>"
    return _read_or_initial(store, read_images, schema)


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score images as they arrive and write one prediction per image."""
    store = Store(spark, output_dir)
    model = image_network(spark, data_dir, network, model_dir)
    images = stream_table(spark, data_dir, "digit_images")
    monitoring.score_images(images, model, store, trigger).awaitTermination()
    return monitoring.read_predictions(store).filter(col("status") == OK).drop("status")


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track a network's daily loss and accuracy, handling late-arriving and duplicate images."""
    store = Store(spark, output_dir)
    model = image_network(spark, data_dir, network, model_dir)
    images = stream_table(spark, data_dir, "digit_images")
    monitoring.track_daily_metrics(images, model, store, trigger).awaitTermination()
    schema = "capture_day date, n_images bigint, n_labelled bigint, loss double, accuracy double"
    return _read_or_initial(store, monitoring.DAILY_METRICS_TABLE, schema)


def stream_late_label_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
    network: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Join predictions with a stream of late-arriving labels and track daily accuracy."""
    store = Store(spark, output_dir)
    model = image_network(spark, data_dir, network, model_dir)
    images = stream_table(spark, data_dir, "digit_images")
    labels = stream_table(spark, data_dir, "late_labels")
    monitoring.track_label_accuracy(
        images, labels, model, store, trigger
    ).awaitTermination()
    schema = "label_day date, n_checks bigint, n_right bigint, accuracy double"
    return _read_or_initial(store, monitoring.LABEL_ACCURACY_TABLE, schema)


def stream_weight_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
) -> DataFrame:
    """Incrementally fit a least-squares layer, matching a batch fit on all pen vectors so far."""
    store = Store(spark, output_dir)
    valid = stream_table(spark, data_dir, "pen_vectors").filter(pen_status() == OK)
    learning.track_least_squares(
        valid, PEN_FEATURES, N_DIGITS, store, trigger
    ).awaitTermination()
    zero_weights = [(digit, [0.0] * PEN_FEATURES) for digit in range(N_DIGITS)]
    schema = "out_idx int, weights array<double>"
    return weight_entries(
        _read_or_initial(store, learning.LAYER_TABLE, schema, zero_weights)
    )


def stream_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
) -> DataFrame:
    """Monitor the epoch logs of active runs and emit early stopping signals."""
    store = Store(spark, output_dir)
    logs = stream_table(spark, data_dir, "epoch_logs")
    stop_signals.signal_stops(logs, store, trigger).awaitTermination()
    schema = "run_id bigint, stop_epoch int, best_epoch int, best_loss double"
    return _read_or_initial(store, stop_signals.read_stop_signals, schema)


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = None,
    files_per_update: int | None = None,
    bytes_per_update: int | None = None,
) -> DataFrame:
    """Train a network online on incoming pen vectors, without reprocessing earlier batches.

    Each micro-batch is one ``update`` that publishes new weights. By default it consumes all
    available input, with no size limit. ``files_per_update`` or ``bytes_per_update`` splits a
    backlog into several updates, which changes the resulting model. Returns the loss and accuracy
    per update and epoch, measured on that micro-batch's train, validation and test samples.
    """
    store = Store(spark, output_dir)
    vectors = stream_table(
        spark, data_dir, "pen_vectors", files_per_update, bytes_per_update
    )
    samples = valid_pen_vectors(vectors).withColumn(
        "split", assign_split(col("sample_id"))
    )
    learning.train_online(samples, PEN_SETTINGS, store, trigger).awaitTermination()
    history = _read_or_initial(store, HISTORY_TABLE, f"{HISTORY_SCHEMA}, `update` int")
    return history.select("update", "epoch", "split", "n", "loss", "accuracy")


def _read_or_initial(
    store: Store,
    table: str | Callable[[Snapshot], DataFrame],
    schema: str,
    initial: Sequence = (),
) -> DataFrame:
    """Read a table by name or reader function, or return ``initial`` rows if the store is empty."""
    snapshot = store.snapshot()
    if not snapshot.tables:
        return local_table(store.spark, initial, schema)
    return snapshot.read(table) if isinstance(table, str) else table(snapshot)
