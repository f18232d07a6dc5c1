"""Schemas and readers for input tables at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "image_files": (
        "file_id bigint, shard_id bigint, folder string, kind string, file_path string, "
        "content binary, arrived_at timestamp"
    ),
    "digit_images": (
        "sample_id bigint, writer_id bigint, split string, pixels array<smallint>, label int, "
        "captured_at timestamp"
    ),
    "late_labels": "label_id bigint, sample_id bigint, label int, labeled_at timestamp",
    "pen_vectors": (
        "sample_id bigint, writer_id bigint, features array<float>, target array<float>, "
        "captured_at timestamp"
    ),
    "pen_deliveries": (
        "sample_id bigint, delivery_no int, features array<float>, target array<float>"
    ),
    "networks": (
        "network string, input_kind string, n_inputs int, n_hidden int, n_outputs int, "
        "h_function int, beta double, gamma double, epochs_done int, best_loss double, "
        "stale_epochs int"
    ),
    "network_weights": "network string, layer int, out_idx int, weights array<float>",
    "epoch_weights": "epoch int, layer int, out_idx int, weights array<float>",
    "writer_weights": "writer_id bigint, layer int, out_idx int, weights array<float>",
    "sample_states": (
        "sample_id bigint, network string, features array<double>, target array<double>, "
        "z1 array<double>, a1 array<double>, z2 array<double>, a2 array<double>, "
        "z3 array<double>, multiplier array<double>"
    ),
    "training_runs": (
        "run_id bigint, study_id bigint, n_hidden int, h_function int, beta double, gamma double, "
        "warmup_epochs int, max_epochs int, initial_best_loss double, patience int, "
        "started_at timestamp"
    ),
    "epoch_logs": (
        "run_id bigint, epoch int, split string, n bigint, loss double, accuracy double, "
        "logged_at timestamp"
    ),
}

BYTES_PER_TRIGGER = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a file stream using its schema from :data:`SCHEMAS`.

    Micro-batches are limited by ``files_per_trigger`` if set, otherwise by ``bytes_per_trigger``.
    With neither, the backlog is processed in one batch. Batching does not depend on cluster size.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores before expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
