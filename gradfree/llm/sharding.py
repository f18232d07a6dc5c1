"""Split a corpus into contiguous shards of roughly equal byte size, using only SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    length,
    lit,
    struct,
)

from gradfree.llm.documents import temp_column_name, utf8
from gradfree.llm.prefix_sums import with_prefix_sums
from gradfree.llm.workspace import materialize

MAX_SHARDS = 2**22


def assign_shards(docs: DataFrame, n_shards: int, size: str | None = None) -> DataFrame:
    """Assign documents, in ``doc_id`` order, to contiguous shards with equal target sizes.

    Each document goes to the shard containing its middle byte, so no shard deviates from its target
    by more than the largest document; a shard can be empty if one document spans it. A document's
    size is the UTF-8 length of its ``text`` (0 if null) plus one separator byte or, if ``size`` is
    given, that column's value, with a minimum of 1. Every row is assigned: null ids sort first, and
    duplicate ids sort by size. Long texts are never split, and empty input returns no rows.

    Returns the input rows with ``size``, ``shard`` and ``slot`` (the zero-based position within the
    shard). Existing columns with these names are overwritten.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    doc_size = col(size) if size else length(utf8(col("text"))) + 1
    sized_docs = docs.withColumn("size", greatest(doc_size, lit(1)).cast("long"))
    sizes = materialize(sized_docs.select("doc_id", "size"), "sizes")
    total_size = sizes.agg(F.sum("size")).first()[0] or 1

    offset_col = temp_column_name("before")
    shard_start_col = temp_column_name("opening")
    twice_midpoint = (2 * col(offset_col) + col("size")).cast("decimal(20, 0)")
    shard = call_function("div", twice_midpoint * n_shards, lit(2 * total_size)).cast(
        "int"
    )
    increments = {offset_col: col("size"), "slot": lit(1)}

    def with_shard(df: DataFrame) -> DataFrame:
        with_offsets = with_prefix_sums(df, increments, sizes.columns, narrow=sizes)
        return with_offsets.withColumn("shard", shard)

    # Safe to broadcast: one small row per shard, and at most MAX_SHARDS shards.
    shard_starts = with_shard(sizes).groupBy("shard").agg(F.min("slot").alias("slot"))
    shard_starts = broadcast(shard_starts.select(struct("*").alias(shard_start_col)))
    return (
        with_shard(sized_docs)
        .join(shard_starts, col("shard").eqNullSafe(col(shard_start_col)["shard"]))
        .withColumn("slot", col("slot") - col(shard_start_col)["slot"])
        .drop(offset_col, shard_start_col)
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents as Parquet to ``<path>/shard=<n>``. The path must not already exist.

    Large shards are written by multiple tasks. Reading a shard's files by name preserves slot order.
    """
    sharded_docs = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_docs.write.partitionBy("shard").parquet(path)
