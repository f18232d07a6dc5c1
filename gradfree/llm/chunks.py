"""Process rows in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gradfree.functions.batches import Batches, map_batches
from gradfree.llm.arrays import lengths_to_offsets, run_start_mask, runs

CHUNK_BYTES = 2**20
_ROW_BYTES = 64

ChunkFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    content_col: str,
    chunk_bytes: int = CHUNK_BYTES,
    group: str | None = None,
) -> Batches:
    """Yield chunks with about ``chunk_bytes`` of string or binary content, keeping groups whole."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[content_col]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        chunk_ids = lengths_to_offsets(sizes)[:-1] // chunk_bytes
        if group:
            chunk_ids = np.maximum.accumulate(
                chunk_ids * run_start_mask(batch[group].to_numpy())
            )
        for start, stop in runs(chunk_ids):
            yield batch.slice(start, stop - start)


def map_chunks(
    df: DataFrame, content_col: str, func: ChunkFunction, schema: StructType | str
) -> DataFrame:
    """Apply a function to chunks of rows, keeping its arrays small regardless of batch size."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, content_col)), schema
    )


def map_groups(
    df: DataFrame, group: str, content_col: str, func: ChunkFunction, schema: str
) -> DataFrame:
    """Like :func:`map_chunks`, but each chunk holds whole groups, sorted by an integer key.

    Many small groups are batched into one call. The caller must ensure that no group is large.
    """

    def apply(batches: Batches) -> Batches:
        return map(
            func,
            iter_chunks(
                _align_batches_to_groups(batches, group), content_col, group=group
            ),
        )

    return map_batches(df.repartition(group).sortWithinPartitions(group), apply, schema)


def _align_batches_to_groups(batches: Batches, group: str) -> Iterator[pa.RecordBatch]:
    buffer, buffer_key = [], None
    for batch in filter(len, batches):
        keys = batch[group].to_numpy()
        if keys[-1] != buffer_key:
            last_start = int(np.searchsorted(keys, keys[-1]))
            yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
            buffer_key = keys[-1]
            batch = batch.slice(last_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
