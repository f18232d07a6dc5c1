"""Exact Jaccard similarity between sets of hashes, and a prefix filter with no false negatives.

Elements are ordered globally by ascending frequency. Two similar sets must then share an element
within the first few of each, the *prefix*. For the smaller set, that element falls within an even
shorter prefix, the *lead* (Xiao et al., WWW 2008). Pairs that share only frequent elements, such as
boilerplate, are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from gradfree.llm.arrays import lengths_to_offsets, ragged_range
from gradfree.llm.joins import join_summaries

POSTINGS_SCHEMA = "doc_id bigint, size bigint, element bigint"

# Below this many candidates, direct comparison is faster than prefix filtering.
_PREFIX_FILTER_THRESHOLD = 32


def jaccard(left: np.ndarray, right: np.ndarray, floor: float = 0.0) -> float:
    """Return the Jaccard similarity, or 0 if it is below ``floor``. Two empty sets score 1.

    The intersection is skipped when the size ratio alone puts the pair below ``floor``.
    """
    min_size, max_size = sorted((len(left), len(right)))
    if not max_size:
        return 1.0
    if min_size / max_size < floor:
        return 0.0
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    similarity = overlap / (min_size + max_size - overlap)
    return similarity if similarity >= floor else 0.0


def build_postings(doc_ids: pa.Array, sets: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Return one :data:`POSTINGS_SCHEMA` row per element of each document's set."""
    sizes = np.array([len(elements) for elements in sets])
    columns = (
        doc_ids.to_numpy().repeat(sizes),
        sizes.repeat(sizes),
        np.concatenate(sets),
    )
    return pa.record_batch(
        [col.view(np.int64) for col in columns], ["doc_id", "size", "element"]
    )


def prefixes(postings: DataFrame, threshold: float) -> DataFrame:
    """Return prefix postings shared with another set; ``leads`` flags those in the lead."""
    shared_elements = postings.groupBy("element").count().filter(F.col("count") > 1)
    by_frequency = sort_array(collect_list(struct("count", "element")))[
        "element"
    ].alias("all")
    sets = (
        join_summaries(postings, shared_elements, "element")
        .groupBy("doc_id", "size")
        .agg(by_frequency)
    )
    prefix_length, lead_length = (
        greatest(F.size("all") - ceil(F.col("size") * ratio) + 1, lit(0)).cast("int")
        for ratio in _min_overlap_ratios(threshold)
    )
    prefix_elements = posexplode(F.slice("all", 1, prefix_length)).alias(
        "place", "element"
    )
    exploded = sets.select(
        "doc_id", "size", lead_length.alias("in_lead"), prefix_elements
    )
    return exploded.selectExpr("doc_id", "size", "element", "place < in_lead AS leads")


class SetFamily:
    """Non-empty sets with dictionary-encoded elements for fast one-to-many comparison."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: float):
        self._threshold = threshold
        self._sizes = np.array([len(elements) for elements in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        universe, self._elements = np.unique(np.concatenate(sets), return_inverse=True)
        self._marked = np.zeros(len(universe), bool)

    def possible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and prefix filters for set ``row``."""
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) / np.maximum(size, sizes) >= self._threshold
        ]
        if len(candidates) < _PREFIX_FILTER_THRESHOLD:
            return candidates
        has_overlap, (prefix, lead) = np.zeros(len(self._sizes), bool), self._beginnings
        has_overlap[prefix.holders(lead.of(row))] = has_overlap[
            lead.holders(prefix.of(row))
        ] = True
        return candidates[has_overlap[candidates]]

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to set ``row`` meets the threshold."""
        if not len(candidates):
            return candidates
        query_set = self._elements[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._sizes[candidates]
        self._marked[query_set] = True
        hits = self._marked[
            self._elements[ragged_range(self._bounds[candidates], sizes)]
        ]
        self._marked[query_set] = False
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            overlap / (len(query_set) + sizes - overlap) >= self._threshold
        ]

    @cached_property
    def _beginnings(self) -> list[_PrefixIndex]:
        ranks = np.argsort(np.argsort(np.bincount(self._elements)))
        sizes, starts = self._sizes, self._bounds[:-1]
        sorted_pairs = np.sort(
            np.arange(len(sizes)).repeat(sizes) << 32 | ranks[self._elements]
        )
        min_overlaps = (
            np.ceil(sizes * ratio).astype(int)
            for ratio in _min_overlap_ratios(self._threshold)
        )
        return [_PrefixIndex(sorted_pairs, starts, sizes - n + 1) for n in min_overlaps]


class _PrefixIndex:
    """Inverted index of set prefixes, built from sorted (set, element) pairs of 32-bit values."""

    def __init__(self, pairs: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        set_ids, self._elements = np.divmod(pairs[ragged_range(starts, lengths)], 2**32)
        order = np.argsort(self._elements)
        self._bounds = lengths_to_offsets(lengths)
        self._sorted = self._elements[order]
        self._sets = set_ids[order]

    def of(self, row: int) -> np.ndarray:
        return self._elements[self._bounds[row] : self._bounds[row + 1]]

    def holders(self, elements: np.ndarray) -> np.ndarray:
        starts, stops = np.searchsorted(self._sorted, [elements, elements + 1])
        return self._sets[ragged_range(starts, stops - starts)]


def _min_overlap_ratios(threshold: float) -> tuple[float, float]:
    """Return a set's minimum overlap ratios with any similar set and with one at least as large."""
    # Relax the threshold slightly so rounding error cannot prune a borderline pair.
    relaxed_threshold = threshold * (1 - 1e-9)
    return relaxed_threshold, 2 * relaxed_threshold / (1 + relaxed_threshold)
