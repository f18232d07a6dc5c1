"""Sink for samples and their late-arriving labels and corrections.

Labels are upserted into a separate narrow table and joined to the samples at read time, so a
correction does not rewrite pixel data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gradfree.digits import N_DIGITS
from gradfree.functions.vectors import is_class
from gradfree.operators.samples import OK, label_status
from gradfree.sources.store import Commit, Snapshot


def add_samples(commit: Commit, samples: DataFrame) -> None:
    """Deduplicate samples by ``sample_id`` and append those not already stored."""
    new_samples = samples.dropDuplicates(["sample_id"])
    if "samples" in commit:
        new_samples = new_samples.join(commit.read("samples"), "sample_id", "anti")
    commit.append("samples", new_samples)


def upsert_labels(commit: Commit, labels: DataFrame) -> None:
    """Upsert a batch of ``label_id, sample_id, label, labeled_at`` rows.

    Labels that are not valid digits or match no stored sample go to ``rejected_labels`` with their
    ``status``. An unmatched label still takes effect if its sample is added later.
    """
    known_ids = commit.read("samples").select("sample_id")
    validated = labels.withColumn("status", label_status(col("label"), N_DIGITS))
    valid = validated.filter(col("status") == OK)
    invalid = validated.filter(col("status") != OK)
    commit.upsert("labels", valid, newest_labels)

    orphans = valid.join(known_ids, "sample_id", "anti").withColumn(
        "status", lit("unknown_sample")
    )
    commit.upsert("rejected_labels", invalid.unionByName(orphans), _deduplicate_labels)


def newest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each sample, breaking ties by highest ``label_id``."""
    latest = F.max(struct("labeled_at", "label_id", "label")).alias("newest")
    return labels.groupBy("sample_id").agg(latest).select("sample_id", "newest.*")


def read_samples(snapshot: Snapshot) -> DataFrame:
    """Read the stored samples and apply label updates using :func:`with_late_labels`."""
    return with_late_labels(snapshot.read("samples"), snapshot.read("labels"))


def with_late_labels(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each sample's ``label`` to its latest valid digit label and add an ``outcome`` column.

    The outcome is ``missing``, ``added``, ``corrected`` or ``kept``.
    """
    latest_labels = newest_labels(labels.filter(is_class(col("label"), N_DIGITS)))
    late_labels = latest_labels.select("sample_id", col("label").alias("late"))
    original_label = when(is_class(col("label"), N_DIGITS), col("label"))
    label = coalesce("late", original_label)
    outcome = (
        when(label.isNull(), "missing")
        .when(original_label.isNull(), "added")
        .when(label != original_label, "corrected")
        .otherwise("kept")
    )
    joined = samples.join(late_labels, "sample_id", "left")
    return joined.withColumns({"label": label, "outcome": outcome}).drop("late")


def read_rejected_labels(snapshot: Snapshot) -> DataFrame:
    """Read the labels rejected at ingestion, deduplicated by ``label_id``."""
    return snapshot.read("rejected_labels", _deduplicate_labels)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return labels.dropDuplicates(["label_id"])
