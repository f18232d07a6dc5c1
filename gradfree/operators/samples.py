"""Sample preparation: validation, target encoding, splitting, deduplication and caching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gradfree.digits import TEST, TRAIN, VALIDATION
from gradfree.functions.batches import Batches, map_batches
from gradfree.functions.vectors import (
    all_finite,
    has_width,
    is_class,
    is_one_hot,
    one_hot,
)

OK = "ok"

# Train, validation and test ratios, matching MNIST's 55,000 / 5,000 / 10,000 split.
SPLIT_RATIOS = (11, 1, 2)


def feature_status(
    features: Column, width: int, otherwise: Column | str = OK
) -> Column:
    """Return the first failed feature check: ``no_features``, ``bad_width`` or ``not_finite``."""
    return (
        when(features.isNull(), "no_features")
        .when(~has_width(features, width), "bad_width")
        .when(~all_finite(features), "not_finite")
        .otherwise(otherwise)
    )


def vector_status(
    features: Column, target: Column, width: int, n_classes: int
) -> Column:
    """Return the first failed check for a feature vector and its one-hot target, or ``ok``.

    Any of these failures would silently corrupt a fit: a single NaN propagates to every weight.
    """
    target_status = (
        when(target.isNull(), "no_target")
        .when(~is_one_hot(target, n_classes), "bad_target")
        .otherwise(OK)
    )
    return feature_status(features, width, otherwise=target_status)


def image_status(pixels: Column, width: int, otherwise: Column | str = OK) -> Column:
    """Validate an image for scoring, returning ``no_pixels``, ``bad_size`` or ``otherwise``."""
    return (
        when(pixels.isNull(), "no_pixels")
        .when(~has_width(pixels, width), "bad_size")
        .otherwise(otherwise)
    )


def label_status(label: Column, n_classes: int) -> Column:
    """Validate a label for training, returning ``no_label``, ``bad_label`` or ``ok``."""
    return (
        when(label.isNull(), "no_label")
        .when(~is_class(label, n_classes), "bad_label")
        .otherwise(OK)
    )


def append_bias(features: Column) -> Column:
    """Append a constant 1 to the features, since the network has no bias term of its own."""
    return concat(features, array(lit(1.0).cast("float")))


def assemble_images(
    images: DataFrame,
    width: int,
    n_classes: int,
    divisor: float,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add a ``status`` to each image, plus scaled ``features`` and a ``target`` if it is ``ok``.

    Only rejected images keep their ``pixels``, for debugging. Each partition is sorted by the
    ``order`` columns, if any, while its rows are still a quarter of their final size.
    """
    pixels, label = col("pixels"), col("label")
    is_valid = col("status") == OK
    validated = images.withColumn(
        "status", image_status(pixels, width, otherwise=label_status(label, n_classes))
    )
    return (validated.sortWithinPartitions(*order) if order else validated).withColumns(
        {
            "features": when(
                is_valid, transform(pixels, lambda pixel: pixel / divisor)
            ),
            "target": when(is_valid, one_hot(label, n_classes)),
            "pixels": when(~is_valid, pixels),
        }
    )


def assign_split(key: Column, shares: tuple[int, int, int] = SPLIT_RATIOS) -> Column:
    """Assign ``train``, ``validation`` or ``test`` by an integer key modulo the sum of ``shares``.

    The split depends only on the key, so duplicates share a split and new rows never reassign
    existing ones. Hash the key with ``xxhash64`` first if it is not an integer or is patterned.
    """
    if min(shares) < 0 or not sum(shares):
        raise ValueError("shares must not be negative, and not all zero")
    remainder = pmod(key, lit(sum(shares)))
    return (
        when(remainder < shares[0], TRAIN)
        .when(remainder < shares[0] + shares[1], VALIDATION)
        .when(remainder.isNotNull(), TEST)
    )


def uniform_from_key(key: Column, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1), for deterministic sampling."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53


def class_counts(samples: DataFrame, n_classes: int) -> DataFrame:
    """Return ``split, label, n, share`` for every class, including those missing from a split."""
    counts = samples.groupBy("split", "label").count()
    by_split = counts.groupBy("split").agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(struct("label", "count"))).alias("counts"),
    )
    n = coalesce(try_element_at("counts", col("label")), lit(0))
    return by_split.withColumn("label", explode_classes(n_classes)).select(
        "split", "label", n.alias("n"), (n / col("total")).alias("share")
    )


def explode_classes(n_classes: int) -> Column:
    """Explode each row into one row per class."""
    return explode(sequence(lit(0), lit(n_classes - 1)))


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by an integer key, without shuffling.

    Before a shuffle with no partial aggregation, this prevents skew from a heavily duplicated row.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return map_batches(df, deduplicate_batches, df.schema)


def deduplicate_scan(scan: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Deduplicate a file scan by key, into partitions of up to roughly ``rows_per_task`` rows.

    ``dropDuplicates`` sorts entire input splits when rows contain arrays. This selects rows using
    only their keys, and partitions them by file and row index so that duplicates cause no skew.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * (scan.count() // (cores * rows_per_task) + 1)
    row_id = struct(
        xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    indexed = scan.withColumn("_place", row_id)
    first_row_ids = indexed.groupBy(key).agg(F.min("_place").alias("_place")).drop(key)
    indexed, first_row_ids = (
        df.repartition(n_tasks, "_place") for df in (indexed, first_row_ids)
    )
    return indexed.join(first_row_ids.hint("shuffle_hash"), "_place").drop("_place")


@contextmanager
def held(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table and unpersist it on exit, even on error. No-op if it is already cached."""
    level = table.storageLevel
    if level.useMemory or level.useDisk:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def distribute_samples(samples: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Hash-partition samples by ``sample_id`` and cache them for the duration of the context.

    IDs are unique, so no writer, label or split can skew a partition. Adds ``partition_no``.
    """
    repartitioned = samples.repartition(partitions, "sample_id")
    with held(repartitioned.withColumn("partition_no", spark_partition_id())) as cached:
        yield cached
