"""Exact top-k search by inner product in a bit-sliced index (Rinfret et al., SIGMOD 2001).

Each index shard stores one bitmap, a *slice*, for each bit of each attribute, with one bit per row.
A query's weights determine which slices are added at each bit position, and full adders built from
AND and XOR process 64 rows per operation. The top rows are then selected by scanning the slices of
the sum from most to least significant. Rows still tied at the cutoff after the last slice have
exactly equal scores, and ties are broken by id.

Shards are built in the input partitions, and queries are streamed to them in batches. Only each
shard's top-k rows are shuffled. Every query is scored against every row, so the cost is
O(queries * rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import aggregate, col, desc, lit, row_number

from gradfree.functions.batches import (
    Batches,
    map_batches,
    slices,
    to_matrix,
    to_vectors,
)
from gradfree.llm.arrays import ragged_range
from gradfree.llm.documents import deduplicate_by_id
from gradfree.llm.workspace import SharedTable, materialize, workspace

SHARD_VALUES = 2**22

_INDEX_SCHEMA = "ids array<bigint>, minima array<bigint>, n_bits int, slices binary"
# Number of 64-bit words per slice to add at a time, for one query or a small batch of queries.
_STRIP_WORDS = 512


def build_index(df: DataFrame, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Index integer vectors (``vec_id``, ``vector``) into one row per shard, without a shuffle.

    A row is dropped if its id or vector is null, the vector contains a null, or its squared norm is
    large enough that a score could overflow 64 bits. Duplicate rows are kept. Each shard holds
    vectors of one dimension, about ``shard_values`` elements in total. Other columns are ignored.
    """

    def index_partition(batches: Batches) -> Batches:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            n_values += batch.nbytes // 8
            if n_values >= shard_values:
                yield from _build_shards(pa.concat_batches(buffer))
                buffer, n_values = [], 0
        if buffer:
            yield from _build_shards(pa.concat_batches(buffer))

    return map_batches(
        _filter_valid_vectors(df, "vec_id"), index_partition, _INDEX_SCHEMA
    )


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the ``k`` highest-scoring indexed rows for each query (``query_id``, ``vector``).

    The score is the inner product, with the shorter vector zero-padded. Ties are broken by
    ascending id, and rows with the same id as the query are excluded. Invalid queries are dropped
    as in :func:`build_index`; for duplicate ids see ``deduplicate_by_id``. If fewer than ``k`` rows
    are eligible, all of them are returned, so an empty index gives an empty result.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = deduplicate_by_id(
        _filter_valid_vectors(queries, "query_id"), "query_id", "vector"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    with workspace(index.sparkSession, "top-k") as ws:
        search = partial(_search, ws.share(ws.store(queries.hint("rebalance"))), k)
        candidates = map_batches(
            index, search, "query_id bigint, vec_id bigint, score bigint"
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.filter(col("rank") <= k), "neighbours")


@dataclass(frozen=True)
class SlicedShard:
    """A shard sorted by id. ``slices[b, a]`` is bit ``b`` of attribute ``a`` minus its minimum."""

    ids: np.ndarray
    minima: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> SlicedShard:
        """Build a bit-sliced shard from a matrix with one vector per row."""
        order = np.argsort(ids)
        minima = vectors.min(axis=0)
        n_bits = int((vectors.max(axis=0) - minima).max(initial=0)).bit_length()
        bitmaps = np.empty((n_bits, len(minima), -(-len(ids) // 64)), np.uint64)
        for attribute, minimum in enumerate(minima):
            values = vectors[order, attribute] - minimum
            bitmaps[:, attribute] = _pack_bitmaps(
                values & 1 << np.arange(n_bits)[:, None] != 0
            )
        return cls(ids[order], minima, bitmaps)

    def top_rows(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield a matrix per query, stacking its id with the ids and scores of its top-k rows."""
        n_bits, n_dims, n_words = self.slices.shape
        # Subtracting an attribute is equivalent to adding its complement, up to a constant.
        addends = np.hstack([self.slices, ~self.slices]).reshape(-1, n_words)
        addends = np.pad(addends, ((0, 1), (0, 0)))
        strips = [addends[:, words].copy() for words in slices(n_words, _STRIP_WORDS)]
        for chunk in slices(len(weights), max(_STRIP_WORDS // n_words, 1)):
            # Write each weight as positive - negative with the fewest set bits (non-adjacent form).
            chunk_weights, tripled = weights[chunk], 3 * weights[chunk]
            positive = (tripled & ~chunk_weights) >> 1
            negative = (~tripled & chunk_weights) >> 1
            columns = _addends_by_significance(np.hstack([positive, negative]), n_bits)
            sums = np.concatenate(
                [
                    _sum_bit_slices(strip, columns, len(chunk_weights))
                    for strip in strips
                ],
                axis=2,
            )
            score_offsets = chunk_weights @ self.minima - negative.sum(axis=1) * (
                2**n_bits - 1
            )

            selected, tied = _select_top_k(
                sums, _pack_bitmaps(self.ids != query_ids[chunk, None]), k
            )
            for i, query_id in enumerate(query_ids[chunk]):
                row_idx = np.append(
                    _bitmap_to_indices(selected[i]), _bitmap_to_indices(tied[i])
                )[:k]
                bits = sums[:64, i, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
                scores = (1 << np.arange(len(bits))) @ bits + score_offsets[i]
                yield np.stack(
                    [np.full(len(row_idx), query_id), self.ids[row_idx], scores]
                )


def _pack_bitmaps(masks: np.ndarray) -> np.ndarray:
    packed = np.packbits(masks, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _addends_by_significance(factors: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """Return the slice indices that each query adds at each bit of the sum, padded with -1."""
    n_factor_bits = int(factors.max(initial=0)).bit_length()
    query_idx, factor_idx, shifts = np.nonzero(
        factors[:, :, None] >> np.arange(n_factor_bits) & 1
    )
    columns = []
    for significance in range(n_factor_bits + n_bits - 1):
        bits = significance - shifts
        in_range = (bits >= 0) & (bits < n_bits)
        counts = np.bincount(query_idx[in_range], minlength=len(factors))
        column = np.full((counts.max(), len(factors)), -1)
        column[ragged_range(0, counts), query_idx[in_range]] = (
            bits[in_range] * factors.shape[1] + factor_idx[in_range]
        )
        columns.append(column)
    return columns


def _sum_bit_slices(
    addends: np.ndarray, columns: list[np.ndarray], n_queries: int
) -> np.ndarray:
    """Compute each query's bit-sliced sum with a full-adder tree, least significant slice first."""
    zeros = np.zeros((1, n_queries, addends.shape[1]), np.uint64)
    sums, carries = [zeros[:0]], []
    while len(sums) <= len(columns) or carries:
        operands = [
            addends.take(column, axis=0)
            for column in columns[len(sums) - 1 : len(sums)]
        ]
        stack, carries = np.concatenate([*operands, *carries, zeros]), []
        # A full adder turns three bitmaps into a sum and a carry, so an odd count reduces to one.
        stack = stack[: len(stack) - 1 | 1]
        while n_adders := len(stack) // 3:
            first, second, third = (
                stack[i * n_adders : (i + 1) * n_adders] for i in range(3)
            )
            carry = first & second
            first ^= second
            carry |= np.bitwise_and(first, third, out=second)
            third ^= first
            stack = stack[2 * n_adders :]
            carries.append(carry)
        sums.append(stack.copy())
    return np.concatenate(sums)


def _select_top_k(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the rows guaranteed to be in the top ``k`` and those tied at the cutoff."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    return selected, tied


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    df = df.select(col(id_col).cast("long"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + 1.0 * x * x)
    return df.filter(col(id_col).isNotNull() & (squared_norm < 0.99 * 2**63))


def _build_shards(batch: pa.RecordBatch) -> Batches:
    dimensions = batch["vector"].value_lengths().to_numpy()
    for n_dims in np.unique(dimensions):
        shard_rows = batch.filter(dimensions == n_dims)
        shard = SlicedShard.of(
            shard_rows["vec_id"].to_numpy(), to_matrix(shard_rows["vector"])
        )
        list_columns = {
            name: to_vectors(getattr(shard, name)[None]) for name in ("ids", "minima")
        }
        n_bits = pa.array([len(shard.slices)], pa.int32())
        yield pa.record_batch(
            list_columns | {"n_bits": n_bits, "slices": [shard.slices.tobytes()]}
        )


def _search(queries: SharedTable, k: int, index: Batches) -> Batches:
    for row in (row for batch in index for row in batch.to_struct_array()):
        ids = row["ids"].values.to_numpy()
        minima = row["minima"].values.to_numpy()
        shape = row["n_bits"].as_py(), len(minima), -(-len(ids) // 64)
        shard = SlicedShard(
            ids, minima, np.frombuffer(row["slices"].as_py(), "u8").reshape(shape)
        )
        for query_batch in queries.batches(["query_id", "vector"], 1024):
            vectors = query_batch["vector"]
            weights = np.zeros((len(query_batch), len(minima)), np.int64)
            lengths = np.minimum(vectors.value_lengths().to_numpy(), len(minima))
            value_idx = ragged_range(vectors.offsets.to_numpy()[:-1], lengths)
            weights[np.arange(len(minima)) < lengths[:, None]] = (
                vectors.values.to_numpy()[value_idx]
            )
            hits = np.hstack(
                list(shard.top_rows(query_batch["query_id"].to_numpy(), weights, k))
            )
            yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])
