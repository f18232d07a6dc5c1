"""Data preparation jobs that validate and transform raw records for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, when

from gradfree.digits import IMAGE_PIXELS, MAX_PIXEL_VALUE, N_DIGITS
from gradfree.functions.vectors import (
    has_valid_scores,
    has_tied_max,
    one_hot,
    predict_class,
)
from gradfree.operators import samples
from gradfree.plans.inputs import image_samples, pen_status
from gradfree.sinks.labels import add_samples, read_samples, upsert_labels
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table

SAMPLE_PARTITIONS = 400

# Size tasks by row count: pixel data compresses so well that tasks sized by file or shuffle bytes
# would each sort gigabytes.
IMAGES_PER_TASK = 2**15


def assemble_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write images as feature vectors scaled to [0, 1], with one-hot targets.

    The ``samples`` table is written in one pass, partitioned by ``status`` and ``split``. Images
    with the wrong size or an invalid label are not padded or imputed; they are quarantined with
    the rejection reason as their status.
    """
    raw_df = read_table(spark, data_dir, "digit_images")
    images = samples.deduplicate_scan(raw_df, "sample_id", IMAGES_PER_TASK)
    df = images.select("sample_id", "split", "label", "pixels")
    part_cols = ["status", "split"]
    out_df = samples.assemble_images(
        df, IMAGE_PIXELS, N_DIGITS, MAX_PIXEL_VALUE, order=part_cols
    )
    published_df = Store(spark, output_dir).publish("samples", out_df, part_cols)
    valid_df = published_df.filter(col("status") == samples.OK)
    return valid_df.select("sample_id", "split", "label", "features", "target")


def validate_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pen vectors and quarantine those that would silently corrupt the weights.

    The ``vectors`` table has one row per sample and is partitioned by ``status``: ``ok`` is ready
    for training, and each other partition holds one type of validation failure.
    """
    validated_df = read_table(spark, data_dir, "pen_vectors").withColumn(
        "status", pen_status()
    )
    agg_exprs = (
        first(name).alias(name) for name in validated_df.drop("sample_id").columns
    )
    deduped_df = validated_df.groupBy("sample_id").agg(
        *agg_exprs, count("*").alias("copies")
    )
    published_df = Store(spark, output_dir).publish("vectors", deduped_df, ["status"])
    return published_df.select("sample_id", "status", "copies")


def one_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each image's label as a length-10 target, or null if the label is invalid."""
    labels = (
        read_table(spark, data_dir, "digit_images")
        .select("sample_id", "label")
        .distinct()
    )
    return labels.withColumn("target", one_hot(col("label"), N_DIGITS))


def decode_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each pen vector's target to a class label by argmax, and flag ties."""
    target = col("target")
    decoded_df = read_table(spark, data_dir, "pen_vectors").select(
        "sample_id",
        when(has_valid_scores(target), predict_class(target)).alias("label"),
        when(has_valid_scores(target), has_tied_max(target)).alias("tied"),
    )
    return decoded_df.distinct()


def split_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pen vectors as disjoint train, validation and test splits (11:1:2 by sample ID)."""
    deduped_df = read_table(spark, data_dir, "pen_vectors").dropDuplicates(
        ["sample_id"]
    )
    split_df = deduped_df.withColumn("split", samples.assign_split(col("sample_id")))
    published_df = Store(spark, output_dir).publish("vectors", split_df, ["split"])
    return published_df.select("sample_id", "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid images per split and digit, to size a run and detect missing classes."""
    return samples.class_counts(image_samples(spark, data_dir), N_DIGITS)


def distribute_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = SAMPLE_PARTITIONS,
) -> DataFrame:
    """Repartition and persist image samples as in training, and write the partition assignments."""
    samples_df = image_samples(spark, data_dir).select(
        "sample_id",
        "split",
        "features",
        one_hot(col("label"), N_DIGITS).alias("target"),
    )
    with samples.distribute_samples(samples_df, partitions) as partitioned_df:
        placement_df = partitioned_df.select("sample_id", "split", "partition_no").hint(
            "rebalance"
        )
        return Store(spark, output_dir).publish("placement", placement_df)


def merge_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving labels and corrections into a stored copy of the images.

    Each sample gets its latest label, regardless of arrival order or duplicate delivery. Labels
    that are invalid or have no matching image are quarantined.
    """
    store = Store(spark, output_dir)
    with store.commit() as commit:
        add_samples(commit, read_table(spark, data_dir, "digit_images"))
        upsert_labels(commit, read_table(spark, data_dir, "late_labels"))
    return read_samples(store.snapshot()).select("sample_id", "label", "outcome")
