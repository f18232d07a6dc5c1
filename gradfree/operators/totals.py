"""Merging per-task partial aggregates, stored as rows of ``<keys>, term, total``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from gradfree.functions.batches import to_vectors
from gradfree.functions.moments import MomentAccumulator
from gradfree.session import ship_package

FAN_IN = 256


def read_totals(batches: Iterable[pa.RecordBatch]) -> MomentAccumulator:
    """Merge ``term, total`` rows into an accumulator keyed by term."""
    totals = MomentAccumulator()
    for batch in batches:
        for term, total in zip(batch["term"].to_pylist(), batch["total"]):
            totals.add(term, total.values.to_numpy())
    return totals


def merge_totals(
    partials: DataFrame, keys: Sequence[str], fan_in: int | None = None
) -> DataFrame:
    """Merge totals by key and term, within groups of ``fan_in`` adjacent partitions if it is set.

    Merging adjacent partitions first (tree aggregation) means no task has to read all the partial
    totals of a large table. A task keeps one total in memory at a time, regardless of row count.
    """
    ship_package(partials.sparkSession)
    schema = partials.schema

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        (total,) = read_totals(chain([first_batch], batches)).values()
        row = {name: first_batch[name][:1] for name in schema.names}
        yield pa.record_batch(row | {"total": to_vectors(total[None])})

    if fan_in:
        bucketed = partials.withColumn("lane", floor(spark_partition_id() / fan_in))
        return bucketed.groupBy(*keys, "term", "lane").applyInArrow(merge, schema)
    return partials.groupBy(*keys, "term").applyInArrow(merge, schema)
