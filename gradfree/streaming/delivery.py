"""Shared streaming utilities for row deduplication and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradfree.operators.samples import deduplicate_locally
from gradfree.session import session_config
from gradfree.sources.files import scratch_folder
from gradfree.sources.store import Commit, Store

# Keyword arguments for ``DataStreamWriter.trigger``. By default a query processes all available
# data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
Trigger = Mapping[str, Any] | None

MIN_STATE_PARTITIONS = 8

# Rows can arrive arbitrarily late, so no watermark can evict state. Keep it off-heap in RocksDB.
_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per integer key, however late duplicates arrive. State holds only keys."""
    return deduplicate_locally(stream, key).dropDuplicates([key])


@contextmanager
def staged(batch: DataFrame, commit: Commit) -> Iterator[DataFrame]:
    """Materialize a micro-batch as temporary Parquet so Spark knows its size for join planning."""
    with scratch_folder(commit.spark, "batch") as folder:
        batch.write.mode("append").parquet(folder.path)
        yield commit.spark.read.schema(batch.schema).parquet(folder.path)


def start(writer: DataStreamWriter, store: Store, trigger: Trigger) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints to the output directory.

    Adaptive query execution cannot resize state store partitions. If the session does not set
    ``spark.sql.shuffle.partitions``, the first run creates one per core, with a minimum of
    :data:`MIN_STATE_PARTITIONS`.
    """
    n_parts = max(store.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    writer = writer.option("checkpointLocation", f"{store.path}/_stream")
    with session_config(
        store.spark, _STATE_CONFIG | {"spark.sql.shuffle.partitions": str(n_parts)}
    ):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def commit_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` within its own commit.

    Spark replays the last micro-batch after a crash. If it was already committed, it is written to
    the ``noop`` sink instead, which still updates the query's state.
    """

    def write_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get("batch_id", -1):
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            commit.notes["batch_id"] = batch_id
            write_batch(batch, commit)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_once)
    return start(writer, store, trigger)
