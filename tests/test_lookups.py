"""Tests that history scans are pruned to the key ranges of a micro-batch."""

import random
from itertools import pairwise

import pytest

from gradfree.session import local_table, sibling_session
from gradfree.sources import store as store_module
from gradfree.sources.store import Store
from gradfree.streaming.lookups import (
    filter_by_key_ranges,
    key_ranges,
    append_sorted_by_key,
)


def create_keys_df(spark, keys):
    return local_table(spark, [(key,) for key in keys], "id bigint")


def count_scanned_rows(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("max_ranges", [1, 7, 5000])
def test_key_ranges_exclude_largest_gaps(spark, max_ranges):
    rng = random.Random(1)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(50),
        *(int(2 ** rng.uniform(1, 60)) for _ in range(2000)),
    ]
    batch_df = create_keys_df(spark, [None, *keys, *[17] * 1000]).repartition(3)
    ranges = key_ranges(batch_df, "id", max_ranges)
    gaps = sorted((a - b, b, a) for a, b in pairwise(sorted(set(keys))) if b - a > 1)
    assert (ranges[0][0], ranges[-1][1]) == (min(keys), max(keys))
    assert [(left[1], right[0]) for left, right in pairwise(ranges)] == sorted(
        (a, b) for _, b, a in gaps[: max_ranges - 1]
    )


@pytest.mark.parametrize(
    ("keys", "ranges"), [([], []), ([None], []), ([5, 5], [(5, 5)])]
)
def test_key_ranges_handle_zero_or_one_distinct_key(spark, keys, ranges):
    assert key_ranges(create_keys_df(spark, keys), "id") == ranges
    assert filter_by_key_ranges(
        spark.range(9), create_keys_df(spark, keys), "id"
    ).count() == len(ranges)


def test_single_old_key_does_not_trigger_full_history_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 4)
    spark = sibling_session(spark, {"parquet.page.row.count.limit": "500"})
    store = Store(spark, tmp_path / "history")
    for start in range(0, 300_000, 50_000):
        with store.commit() as commit:
            batch_df = spark.range(start, start + 50_000).repartition(3, "id")
            append_sorted_by_key(
                commit, "rows", batch_df, "id", lambda df: df.distinct()
            )
    keys = [1234, *range(299_000, 299_100)]
    filtered_df = filter_by_key_ranges(
        store.read("rows"), create_keys_df(spark, keys), "id"
    )
    assert sorted(row.id for row in filtered_df.collect()) == keys
    assert count_scanned_rows(filtered_df) <= 4000
