"""Streaming image scoring and model performance monitoring.

Images are scored map-side, so only ids and a few scalar columns reach a shuffle or the state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gradfree.functions.vectors import has_width, is_class
from gradfree.network import Network
from gradfree.operators.metrics import accuracy
from gradfree.operators.samples import image_status
from gradfree.operators.scoring import feed_forward, evaluate_samples
from gradfree.sources.store import Commit, Store
from gradfree.streaming.delivery import (
    Trigger,
    commit_batches,
    deduplicate_stream,
    staged,
    start,
)
from gradfree.streaming.lookups import filter_by_key_ranges, append_sorted_by_key

DAILY_METRICS_TABLE = "daily_metrics"
LABEL_ACCURACY_TABLE = "label_accuracy"

LABEL_WINDOW = timedelta(days=14)
LABEL_SALTS = 1024

_MICROSECOND = timedelta(microseconds=1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    seconds_per_day = timedelta(days=1).total_seconds()
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / seconds_per_day).cast("int")
    )


def score_images(
    images: DataFrame, network: Network, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Write each image's prediction exactly once, for :func:`read_predictions`.

    The table is partitioned by ``status``, which isolates images of the wrong size.
    """
    scored_df = feed_forward(
        images.withColumnRenamed("pixels", "features"), network
    ).select(
        "sample_id",
        "prediction",
        array_max("scores").alias("top_score"),
        image_status(col("features"), network.layers[0]).alias("status"),
    )
    writer = deduplicate_stream(scored_df, "sample_id").writeStream.format("parquet")
    writer = writer.partitionBy("status").option("path", f"{store.path}/predictions")
    return start(writer, store, trigger)


def read_predictions(store: Store) -> DataFrame:
    """Read the predictions that :func:`score_images` has written so far."""
    schema = "sample_id bigint, prediction int, top_score double, status string"
    return store.spark.read.schema(schema).parquet(f"{store.path}/predictions")


def track_daily_metrics(
    images: DataFrame, network: Network, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain a table of counts, loss and accuracy by capture date."""
    scorable_df = _filter_scorable_images(images, network).withColumn(
        "capture_day", utc_date(col("captured_at"))
    )
    evaluated_df = evaluate_samples(scorable_df, network).select(
        "sample_id", "capture_day", "loss", "is_right"
    )
    daily_metrics = (
        deduplicate_stream(evaluated_df, "sample_id")
        .groupBy("capture_day")
        .agg(
            count("*").alias("n_images"),
            count("loss").alias("n_labelled"),
            avg("loss").alias("loss"),
            accuracy(),
        )
    )

    def write_metrics(metrics_df: DataFrame, commit: Commit) -> None:
        commit.replace(DAILY_METRICS_TABLE, metrics_df)

    return commit_batches(
        daily_metrics, store, write_metrics, trigger, output_mode="complete"
    )


def track_label_accuracy(
    images: DataFrame,
    labels: DataFrame,
    network: Network,
    store: Store,
    trigger: Trigger = None,
    window: timedelta = LABEL_WINDOW,
) -> StreamingQuery:
    """Join the image and label streams to maintain a table of accuracy by label date.

    Each label assigned within ``window`` after its image's capture counts as one check, regardless
    of arrival order. The streaming state holds only ids. Each prediction is stored once, and an
    unmatched label is retained only until the first compaction after its image arrives.
    """
    scored_df = feed_forward(_filter_scorable_images(images, network), network)
    predictions = scored_df.select("sample_id", "captured_at", "prediction")
    valid_labels = labels.filter(is_class(col("label"), network.layers[-1]))

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with staged(batch_df, commit) as staged_df:
            new_predictions = staged_df.filter(col("label_id").isNull()).select(
                predictions.columns
            )
            new_labels = staged_df.filter(col("label_id").isNotNull()).select(
                labels.columns
            )
            append_sorted_by_key(commit, "predictions", new_predictions, "sample_id")
            stored_predictions = commit.read("predictions")

            def look_up_predictions(df: DataFrame) -> DataFrame:
                return _join_predictions(
                    df, filter_by_key_ranges(stored_predictions, df, "sample_id")
                )

            def get_unmatched_labels(df: DataFrame) -> DataFrame:
                return df.filter(col("prediction").isNull()).select(labels.columns)

            joined_df = look_up_predictions(new_labels)
            unmatched_df = get_unmatched_labels(joined_df)
            if "waiting_labels" in commit:
                pending_labels = filter_by_key_ranges(
                    commit.read("waiting_labels"), new_predictions, "sample_id"
                )
                joined_df = joined_df.unionByName(
                    _join_predictions(pending_labels, new_predictions)
                )
            _update_label_accuracy(commit, joined_df, window)
            append_sorted_by_key(
                commit,
                "waiting_labels",
                unmatched_df,
                "sample_id",
                lambda df: get_unmatched_labels(look_up_predictions(df)),
            )

    events_df = deduplicate_stream(predictions, "sample_id").unionByName(
        deduplicate_stream(valid_labels, "label_id"), allowMissingColumns=True
    )
    return commit_batches(events_df, store, process_batch, trigger)


def _join_predictions(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join labels to predictions, using up to ``LABEL_SALTS`` salts per key to avoid skew."""
    salted_labels = labels.withColumn(
        "salt", pmod(F.hash("label_id"), lit(LABEL_SALTS))
    )
    salted_predictions = (
        salted_labels.select("sample_id", "salt")
        .distinct()
        .join(predictions, "sample_id")
    )
    return salted_labels.join(salted_predictions, ["sample_id", "salt"], "left").drop(
        "salt"
    )


def _update_label_accuracy(
    commit: Commit, labels: DataFrame, window: timedelta
) -> None:
    delay = unix_micros("labeled_at") - unix_micros("captured_at")
    checks = labels.filter(delay.between(0, window // _MICROSECOND)).select(
        utc_date(col("labeled_at")).alias("label_day"),
        lit(1).alias("n_checks"),
        (col("label") == col("prediction")).cast("int").alias("n_right"),
    )
    if LABEL_ACCURACY_TABLE in commit:
        checks = checks.unionByName(commit.read(LABEL_ACCURACY_TABLE).drop("accuracy"))
    daily_accuracy = checks.groupBy("label_day").agg(
        F.sum("n_checks").alias("n_checks"),
        F.sum("n_right").alias("n_right"),
        (F.sum("n_right") / F.sum("n_checks")).alias("accuracy"),
    )
    commit.replace(LABEL_ACCURACY_TABLE, daily_accuracy)


def _filter_scorable_images(images: DataFrame, network: Network) -> DataFrame:
    is_scorable = (
        has_width(col("pixels"), network.layers[0]) & col("captured_at").isNotNull()
    )
    return images.filter(is_scorable).withColumnRenamed("pixels", "features")
