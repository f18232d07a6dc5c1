"""Streaming ingestion of image and label files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from gradfree.session import checkpoint_table, collect_small
from gradfree.sinks.images import VERDICT_COLUMNS, store_shards
from gradfree.sources.idx import audit_shards, inspect_files
from gradfree.sources.store import Commit, Store
from gradfree.streaming.delivery import Trigger, commit_batches
from gradfree.streaming.lookups import filter_by_key_ranges, append_sorted_by_key


def ingest_files(
    files: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the ``sinks.images`` table to match a batch ingest of all files so far.

    Unpaired files are buffered in the ``uploads`` table rather than in streaming state, because
    they are large and the matching file can arrive arbitrarily late. Each micro-batch validates its
    own files, looks up their shards in the narrow ``verdicts`` table, and reads only the versions
    that contain usable files for those shards.
    """
    return commit_batches(files, store, _ingest_batch, trigger)


def _ingest_batch(files: DataFrame, commit: Commit) -> None:
    new_files = commit.append("uploads", inspect_files(files)).select(VERDICT_COLUMNS)
    verdicts = new_files.withColumn("stored_in", lit(commit.version))
    append_sorted_by_key(
        commit,
        "verdicts",
        _deduplicate_verdicts(verdicts),
        "shard_id",
        _deduplicate_verdicts,
    )

    candidates = filter_by_key_ranges(commit.read("verdicts"), new_files, "shard_id")
    affected = candidates.join(
        new_files.select("shard_id").distinct(), "shard_id", "semi"
    )
    audit = checkpoint_table(audit_shards(_deduplicate_verdicts(affected)))
    versions_df = (
        audit.filter("is_current AND shard_status = 'ok'")
        .select("stored_in")
        .distinct()
    )
    versions = {
        row.stored_in for row in collect_small(versions_df, max_rows=commit.version)
    }
    store_shards(
        commit,
        commit.read_versions("uploads", sorted(versions | {commit.version})),
        audit,
    )


def _deduplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(VERDICT_COLUMNS).agg(F.max("stored_in").alias("stored_in"))
