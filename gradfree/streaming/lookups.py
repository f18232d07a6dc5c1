"""Key-range pruning for micro-batch lookups against a stream's history.

Lookup tables are stored sorted by key. A batch's keys are covered by a few ranges that exclude the
largest gaps, and the ranges become a predicate that Spark pushes down to Parquet row groups and
pages. A late-arriving record therefore costs about one page read, rather than a scan of everything
stored after its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    from_json,
    lag,
    lit,
    percentile_approx,
)

from gradfree.sources.store import Commit, Merge

MAX_RANGES = 64

_QUANTILE_BUCKETS = 256


def append_sorted_by_key(
    commit: Commit, table: str, df: DataFrame, key: str, merge: Merge | None = None
) -> None:
    """Append rows to a table sorted by ``key``. Compaction preserves the order across files."""

    def compact(appended_df: DataFrame) -> DataFrame:
        merged_df = merge(appended_df) if merge else appended_df
        return merged_df.repartitionByRange(key).sortWithinPartitions(key)

    commit.upsert(table, df.sortWithinPartitions(key), compact, is_merged=True)


def filter_by_key_ranges(
    lookup_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows within a batch's :func:`key_ranges`, a superset of the matching rows."""

    def build_predicate(ranges: Sequence[tuple[int, int]]) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[: len(ranges) // 2]) | build_predicate(
                ranges[len(ranges) // 2 :]
            )
        return col(key).between(*ranges[0]) if ranges else lit(False)

    return lookup_df.filter(build_predicate(key_ranges(batch_df, key)))


def key_ranges(
    batch_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` sorted, inclusive ranges that most tightly cover the integer keys.

    Keys are sorted within quantile buckets. The bucket boundaries are actual keys, so each bucket's
    lower bound is the predecessor of its first key, and no task has to process the whole batch.
    """
    keys_df = batch_df.select(col(key).cast("long").alias("key")).dropna().distinct()
    quantiles = percentile_approx(
        "key",
        [n / _QUANTILE_BUCKETS for n in range(_QUANTILE_BUCKETS)],
        4 * _QUANTILE_BUCKETS,
    )
    min_key, max_key, boundaries = keys_df.agg(
        F.min("key"), F.max("key"), quantiles
    ).first()
    if min_key is None:
        return []
    boundaries = from_json(lit(str(sorted({min_key, *boundaries}))), "array<bigint>")
    lower_bound = array_max(
        F.filter(boundaries, lambda boundary: boundary < col("key"))
    )
    prev_key = coalesce(
        lag("key").over(Window.partitionBy("cut").orderBy("key")), "cut"
    )
    gap = col("key").cast("decimal(20, 0)") - col("before")
    gaps_df = (
        keys_df.withColumn("cut", lower_bound)
        .select(prev_key.alias("before"), "key")
        .filter(gap > 1)
    )
    largest_gaps = gaps_df.orderBy(gap.desc(), "key").limit(max_ranges - 1).collect()
    endpoints = [
        min_key,
        *(endpoint for row in sorted(largest_gaps) for endpoint in row),
        max_key,
    ]
    return list(zip(endpoints[::2], endpoints[1::2], strict=True))
