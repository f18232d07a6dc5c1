"""Merge-on-read sink that builds learning curves for all runs from epoch reports.

Each metric is stored with its report timestamp, and reads select the latest value. Upsert cost
therefore scales with the batch size, and stale or duplicate batches do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gradfree.operators.metrics import CURVE_COLUMNS
from gradfree.operators.run_logs import merge_curves, partial_curves
from gradfree.sources.store import Commit, Snapshot


def upsert_reports(commit: Commit, logs: DataFrame) -> None:
    """Upsert a batch of reports with the ``epoch_logs`` schema into the curves table."""
    commit.upsert("curves", partial_curves(logs), merge_curves)


def read_curves(snapshot: Snapshot) -> DataFrame:
    """Return one row per run and epoch, with loss and accuracy columns for all three splits."""
    return snapshot.read("curves", merge_curves).select(
        "run_id", "epoch", *CURVE_COLUMNS
    )
