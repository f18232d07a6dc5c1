"""Exact top-k BM25 search over a sharded inverted index, one shard at a time.

A query consists of the distinct terms of a seed document. Each shard clusters documents with
similar vocabulary into blocks and tracks each term's maximum weight per block. The sum of those
weights is an upper bound on a query's score in that block. A query starts with the block that has
the highest bound and skips any block whose bound is below its current k-th best score, from this
shard or an earlier one (block-max pruning; Ding and Suel, SIGIR 2011). Block assignment affects
search cost, but never the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from gradfree.functions.batches import slices
from gradfree.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged_range,
    run_bounds,
    mix64,
)
from gradfree.llm.postings import Postings

NO_SCORE = -1

# Bit offsets of the fields of a posting, which is packed into one integer while building blocks.
_COLUMN, _TERM, _BLOCK = 16, 30, 56
BLOCK_DOCUMENTS = 2 ** (_TERM - _COLUMN)
# A top-k entry packs score + 1 above the bit-inverted document position, so lower positions win
# ties. For sorting, the query's index within its tile is packed above both.
_SCORE, _QUERY = 22, 54

# A term found in more than this fraction of a block's documents is stored as a dense row of
# weights, since adding the row is faster than traversing the posting list.
_LONG_LIST_SHARE = 1 / 16
_MOST_SPELLED_OUT = 2**25
# Most queries hit several of the longest lists. These are split into a few groups with every subset
# sum precomputed, so a query adds only one row per group (Method of Four Russians).
_TEAMS, _TEAM_SIZE = 5, 6
# Up to this width, gathering rows and summing them at once is faster than adding them one by one.
_MAX_COPY_WIDTH = 2**12
_HIT_DTYPE = np.dtype([("column", np.uint16), ("weight", np.uint16)])
_TILE_QUERIES = 256
_TILE_TERMS = 2**14
_TILE_CELLS = 2**21
_LISTS_AT_ONCE = 32
_TELLING_TERMS, _SAME_VOCABULARY = 256, 0.7
# A term is foreign to a cluster if its rate in another cluster is higher by more than this factor.
_FOREIGN_FROM, _MOST_FOREIGN = 4, 1
_STRIPES, _FOLDS = 16, 4


@dataclass(frozen=True)
class Queries:
    """Query ``i`` is ``terms[bounds[i]:bounds[i + 1]]``, stored as indices into ``vocabulary``."""

    vocabulary: pd.Index
    terms: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> Queries:
        """Return the queries at the given indices."""
        return Queries(self.vocabulary, *self._lists.take(indices))

    @cached_property
    def _lists(self) -> RaggedArray:
        return RaggedArray(self.terms, self.bounds)


def group_into_blocks(
    segments: Sequence[Postings], block_documents: int = BLOCK_DOCUMENTS
) -> Iterator[Postings]:
    """Regroup weighted segments by vocabulary. Blocks remain valid if documents are removed."""
    if not segments:
        return
    rows = np.concatenate([segment.rows for segment in segments])
    segments, terms = _encode_terms(segments)
    clusters = _cluster_by_vocabulary(segments, len(terms))
    blocks = [
        b for c in clusters for b in np.array_split(c, -(-len(c) // block_documents))
    ]
    if len(blocks) > 2 ** (63 - _BLOCK):
        raise ValueError("too many documents for one shard")
    hashes = _lots(rows)
    blocks = [docs[np.argsort(hashes[docs])] for docs in blocks]
    doc_keys = np.empty_like(rows)
    splits = np.arange(1, len(blocks)) << _BLOCK
    for block_id, docs in enumerate(blocks):
        doc_keys[docs] = block_id << _BLOCK | np.arange(len(docs)) << _COLUMN
    bounds = lengths_to_offsets([len(segment.values) for segment in segments])
    postings = np.empty(bounds[-1], np.int64)
    for segment, packed in zip(segments, np.split(postings, bounds[1:-1]), strict=True):
        packed[:], doc_keys = (
            doc_keys.take(segment.documents),
            doc_keys[len(segment.rows) :],
        )
        packed |= (segment.terms << _TERM).repeat(segment.holders)
        packed |= segment.values
    postings.sort()
    for docs, packed in zip(
        blocks, np.split(postings, postings.searchsorted(splits)), strict=True
    ):
        weights = packed.astype(np.uint16)
        packed >>= _COLUMN
        columns = packed.astype(np.uint16) & BLOCK_DOCUMENTS - 1
        packed >>= _TERM - _COLUMN
        bounds = run_bounds(packed)
        term_ids = packed.take(bounds[:-1]) & 2 ** (_BLOCK - _TERM) - 1
        yield Postings(
            rows[docs], terms.take(term_ids), np.diff(bounds), columns, weights
        )


class Shard:
    """An index merged from weighted segments. A document's position is its index in ``rows``.

    If ``block_documents`` is None, the segments must be blocks from :func:`group_into_blocks`.
    """

    def __init__(
        self,
        segments: Sequence[Postings],
        block_documents: int | None = BLOCK_DOCUMENTS,
    ):
        self._blocks = list(
            group_into_blocks(segments, block_documents)
            if block_documents
            else segments
        )
        self.rows = np.sort(np.concatenate([block.rows for block in self._blocks]))
        self.blocks_skipped = 0

    @staticmethod
    def queries(seeds: Sequence[Postings]) -> Queries:
        """Convert the documents of the seed segments into queries that work with any shard."""
        (seeds, vocabulary), terms, lengths = _encode_terms(seeds), [], []
        for segment in seeds:
            by_document = np.argsort(segment.documents, kind="stable")
            terms.append(
                segment.terms.astype(np.int32).repeat(segment.holders).take(by_document)
            )
            lengths.append(np.bincount(segment.documents, minlength=len(segment.rows)))
        bounds = lengths_to_offsets(np.concatenate(lengths))
        return Queries(pd.Index(vocabulary), np.concatenate(terms), bounds)

    def search(
        self,
        queries: Queries,
        depth: int,
        hashes: np.ndarray,
        sample_factors: np.ndarray,
        least: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of each query's top documents, breaking ties by row id.

        Rankings come in two tiers. The first covers all documents. The second applies only to
        queries whose sample factor n, a power of two, exceeds 1. It covers a 1-in-n sample: the
        documents whose hashed row id has the same low bits as the query's hash. Each ranking
        excludes scores below its ``least`` and is padded to ``depth`` with :data:`NO_SCORE`.
        """
        blocks = [
            _Block(block, self.rows, queries.vocabulary) for block in self._blocks
        ]
        upper_bounds = np.ones((len(blocks), len(queries)), np.int64)
        for tile in np.array_split(
            np.arange(len(queries)), len(queries.terms) // 2**16 + 1
        ):
            tile_queries = queries.take(tile)
            upper_bounds[:, tile] += [block.ceilings(tile_queries) for block in blocks]
        best_blocks = upper_bounds.argmax(axis=0)
        masks = (sample_factors - 1).astype(np.uint64)
        ranges = np.column_stack(
            [_reverse_bits(hashes & masks), _reverse_bits(hashes | ~masks)]
        )
        # Initialise the rankings with sentinels that rank below any document with the same score.
        top_k = np.empty((2, len(queries), depth), np.int64)
        top_k[...] = np.expand_dims(least + 1 << _SCORE, -1)
        for is_first_pass in (True, False):
            for block_id, block in enumerate(blocks):
                in_pass = (best_blocks == block_id) == is_first_pass
                thresholds = np.where(masks, top_k[1, :, 0], top_k[0, :, 0]) >> _SCORE
                competitive = upper_bounds[block_id] >= thresholds
                self.blocks_skipped += np.count_nonzero(in_pass & ~competitive)
                for tile in _tile_queries(
                    in_pass & competitive, queries, len(block.places)
                ):
                    dtype = np.min_scalar_type(
                        max(upper_bounds[block_id, tile].max(), 2**8)
                    )
                    scores = block.scores(queries.take(tile), dtype)
                    _update_top_k(top_k[0], tile, scores, block.places)
                    if (is_sampled := masks[tile] > 0).any():
                        tile = tile[is_sampled]
                        scores = scores[is_sampled]
                        block.keep_shares(scores, ranges[tile])
                        _update_top_k(top_k[1], tile, scores, block.places)
        packed = np.where(top_k & 2**_SCORE - 1, top_k, 0)[..., ::-1]
        return (~packed & 2**_SCORE - 1) * (packed > 0), (packed >> _SCORE) - 1


class _Block:
    """Posting lists for a subset of a shard's ``rows``, looked up by ``vocabulary`` term.

    ``places`` holds the documents' positions in the shard, in order of bit-reversed row hash.
    """

    def __init__(self, postings: Postings, rows: np.ndarray, vocabulary: pd.Index):
        self.places = rows.searchsorted(postings.rows)
        self._lots = _lots(postings.rows)
        self._width = len(self.places) + -len(self.places) % (_STRIPES * _FOLDS)
        self._postings = postings
        term_ids = vocabulary.get_indexer(postings.terms)
        queried = np.flatnonzero(term_ids >= 0)
        # Terms missing from the block all map to a trailing sentinel entry.
        self._entries = np.full(len(vocabulary), len(term_ids), np.int32)
        self._entries[term_ids[queried]] = queried
        maxima = np.maximum.reduceat(
            postings.values, lengths_to_offsets(postings.holders)[:-1]
        )
        self._greatest = np.pad(maxima, (0, 1)).take(self._entries)

        n_rows = max(_MOST_SPELLED_OUT // len(rows), _TEAMS * _TEAM_SIZE)
        dense = queried[postings.holders[queried] > _LONG_LIST_SHARE * len(self.places)]
        self._team_size = min(_TEAM_SIZE, (n_rows // _TEAMS // 2).bit_length() - 1)
        dense = dense[np.argsort(-postings.holders[dense])][
            : n_rows - (_TEAMS << self._team_size)
        ]
        self._long = dense
        self._lines = np.full(len(term_ids) + 1, -1, np.int32)
        self._lines[dense] = np.arange(len(dense))

    @cached_property
    def _lists(self) -> RaggedArray:
        hits = np.rec.fromarrays(
            [self._postings.documents, self._postings.values], _HIT_DTYPE
        )
        return RaggedArray(
            hits.view(np.uint32),
            lengths_to_offsets(np.pad(self._postings.holders, (0, 1))),
        )

    def ceilings(self, queries: Queries) -> np.ndarray:
        """Return an upper bound on each query's score in this block."""
        return np.diff(
            lengths_to_offsets(self._greatest.take(queries.terms))[queries.bounds]
        )

    @cached_property
    def _spelled_out(self) -> np.ndarray:
        """Dense weight table: one row per subset of each term group, then one per long list.

        Rows of the first group include an offset of 1 for every document.
        """
        n_subsets = _TEAMS << self._team_size
        table = np.zeros((n_subsets + len(self._long), self._width), np.uint16)
        groups = table[:n_subsets].reshape(_TEAMS, -1, self._width)
        rows = table[n_subsets:]
        for batch in slices(len(rows), _LISTS_AT_ONCE):
            cells, weights = self._hits(
                self._long[batch], np.arange(len(rows[batch]) + 1)
            )
            rows[batch].reshape(-1)[cells] = weights
        groups[0, 0, : len(self.places)] = 1
        for i, row in enumerate(rows[: _TEAMS * self._team_size]):
            group = groups[i // self._team_size]
            n_filled = 1 << i % self._team_size
            np.add(group[:n_filled], row, out=group[n_filled : 2 * n_filled])
        return table

    def scores(self, queries: Queries, dtype: np.dtype) -> np.ndarray:
        """Return a query-by-document matrix of score + 1, padded with zeros."""
        entries = self._entries.take(queries.terms)
        size = self._team_size
        slots = self._lines.take(entries).astype(np.intp)
        grouped = np.flatnonzero((slots >= 0) & (slots < _TEAMS * size))
        bit_sums = lengths_to_offsets(1 << slots.take(grouped))[
            grouped.searchsorted(queries.bounds)
        ]
        subsets = np.diff(bit_sums)[:, None] >> np.arange(_TEAMS) * size & 2**size - 1
        query_ids, groups = np.nonzero((subsets > 0) | (np.arange(_TEAMS) == 0))
        singles = np.flatnonzero(slots >= _TEAMS * size)
        rows = slots.take(singles) + (_TEAMS << size)
        bounds = singles.searchsorted(queries.bounds)
        rows = np.insert(
            rows, bounds.take(query_ids), subsets[query_ids, groups] + (groups << size)
        )
        bounds += query_ids.searchsorted(np.arange(len(bounds)))

        scores = np.empty((len(queries), self._width), dtype)
        table = self._spelled_out
        for total, (start, stop) in zip(scores, pairwise(bounds.tolist())):
            if self._width <= _MAX_COPY_WIDTH:
                np.add.reduce(table.take(rows[start:stop], 0), 0, dtype, total)
            else:
                total[...] = table[rows[start]]
                for row in rows[start + 1 : stop].tolist():
                    total += table[row]
        sparse = np.flatnonzero(slots < 0)
        cells, weights = self._hits(
            entries[sparse], sparse.searchsorted(queries.bounds)
        )
        np.add.at(scores.reshape(-1), cells, weights.astype(dtype, copy=False))
        return scores

    def keep_shares(self, scores: np.ndarray, ranges: np.ndarray) -> None:
        """Zero each query's scores outside its sample, an inclusive bit-reversed hash range."""
        starts = self._lots.searchsorted(ranges[:, 0]).tolist()
        stops = self._lots.searchsorted(ranges[:, 1], side="right").tolist()
        for row, start, stop in zip(scores, starts, stops):
            row[:start] = row[stop:] = 0

    def _hits(
        self, entries: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat indices and weights of posting lists, grouped into rows by ``bounds``."""
        hits, hit_bounds = self._lists.take(entries)
        hits = hits.view(_HIT_DTYPE)
        n_hits = np.diff(hit_bounds[bounds])
        cells = (np.arange(len(n_hits)) * self._width).repeat(n_hits)
        cells += hits["column"]
        return cells, hits["weight"]


def _encode_terms(segments: Sequence[Postings]) -> tuple[list[Postings], np.ndarray]:
    """Dictionary-encode the terms, returning the encoded segments and their shared vocabulary."""
    terms = np.concatenate([segment.terms for segment in segments])
    codes, terms = pd.factorize(terms, size_hint=len(terms) // 4)
    codes = np.split(
        codes, lengths_to_offsets([len(seg.terms) for seg in segments])[1:-1]
    )
    return [
        replace(seg, terms=ids) for seg, ids in zip(segments, codes, strict=True)
    ], terms


def _lots(rows: np.ndarray) -> np.ndarray:
    return _reverse_bits(mix64(rows.view(np.uint64)))


def _reverse_bits(hashes: np.ndarray) -> np.ndarray:
    """Reverse the bits of each hash, so hashes with the same low bits form a contiguous range."""
    bits = np.unpackbits(hashes.byteswap().view(np.uint8))
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _cluster_by_vocabulary(
    segments: Sequence[Postings], n_terms: int
) -> list[np.ndarray]:
    """Cluster documents by their use of the most common terms and return each cluster's indices.

    Clusters are bisected with 2-means while the two centroids have low cosine similarity. Documents
    with terms from another cluster would inflate the score bounds, so they form a final cluster.
    """
    doc_freqs = np.zeros(n_terms, np.int32)
    columns = np.full(n_terms, -1, np.int16)
    for segment in segments:
        doc_freqs[segment.terms] += segment.holders
    top_terms = np.argsort(-doc_freqs)[:_TELLING_TERMS]
    columns[top_terms] = np.arange(len(top_terms))
    offsets = lengths_to_offsets([len(segment.rows) for segment in segments])
    features = np.zeros((offsets[-1], _TELLING_TERMS), np.float32)
    for offset, segment in zip(offsets, segments):
        common = np.flatnonzero(columns[segment.terms] >= 0)
        postings = ragged_range(
            lengths_to_offsets(segment.holders)[common], segment.holders[common]
        )
        terms = columns[segment.terms[common]].repeat(segment.holders[common])
        features[offset:][segment.documents[postings], terms] = 1

    def bisect(cluster: np.ndarray, n_levels: int) -> list[np.ndarray]:
        total = cluster @ features
        half = cluster & (features[:, np.abs(total - cluster.sum() / 2).argmin()] > 0)
        for _ in range(4):
            centroids = np.array([half_total := half @ features, total - half_total])
            centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
            half = cluster & (features @ (centroids[0] - centroids[1]) > 0)
        halves = half, cluster & ~half
        is_unbalanced = min(map(np.count_nonzero, halves)) <= len(cluster) / 32
        if (
            not n_levels
            or is_unbalanced
            or centroids[0] @ centroids[1] > _SAME_VOCABULARY
        ):
            return [cluster]
        return [part for half in halves for part in bisect(half, n_levels - 1)]

    clusters = np.array(bisect(np.ones(len(features), bool), n_levels=4))
    rates = clusters @ features / clusters.sum(axis=1, keepdims=True)
    n_foreign = (_FOREIGN_FROM * rates < rates.max(axis=0)) @ features.T
    is_mixed = (clusters & (n_foreign > _MOST_FOREIGN)).any(axis=0)
    return [
        np.flatnonzero(mask) for mask in (*clusters & ~is_mixed, is_mixed) if mask.any()
    ]


def _tile_queries(
    selected: np.ndarray, queries: Queries, width: int
) -> list[np.ndarray]:
    """Split the selected query indices into tiles with bounded query, term and score counts."""
    query_ids = np.flatnonzero(selected)
    height = min(_TILE_QUERIES, _TILE_CELLS // width)
    costs = np.maximum(np.diff(queries.bounds)[query_ids], _TILE_TERMS // height)
    return np.split(
        query_ids, run_bounds(lengths_to_offsets(costs)[:-1] // _TILE_TERMS)[1:]
    )[:-1]


def _update_top_k(
    top_k: np.ndarray, tile: np.ndarray, scores: np.ndarray, positions: np.ndarray
) -> None:
    """Merge a block's scores in place into the ascending top-k entries of a tile's queries."""
    (height, width), current, depth = (
        scores.shape,
        top_k.take(tile, axis=0),
        top_k.shape[1],
    )
    cutoffs = np.clip(current[:, 0] >> _SCORE, 1, np.iinfo(scores.dtype).max).astype(
        scores.dtype
    )
    maxima = scores.reshape(height, _STRIPES, -1).max(axis=1)
    if width >= _STRIPES * depth and not current[:, 0].all():
        # The k-th largest maximum over disjoint groups is a lower bound on the k-th highest score.
        n_folds = _FOLDS if width >= _STRIPES * _FOLDS**2 * depth else 1
        fold_maxima = maxima.reshape(height, n_folds, -1).max(axis=1).astype(np.uint32)
        cutoffs = np.maximum(
            cutoffs, np.sort(fold_maxima)[:, -depth].astype(scores.dtype)
        )
    rows, groups = np.divmod(
        np.flatnonzero(maxima >= cutoffs[:, None]), width // _STRIPES
    )
    cells = (rows * width + groups)[:, None] + np.arange(0, width, width // _STRIPES)
    cells = cells.take(
        np.flatnonzero(scores.take(cells) >= cutoffs.take(rows)[:, None])
    )
    rows, columns = np.divmod(cells, width)
    hits = (
        scores.take(cells).astype(np.int64) << _SCORE
        | ~positions.take(columns) & 2**_SCORE - 1
    )
    packed = np.append(
        np.arange(height)[:, None] << _QUERY | current, rows << _QUERY | hits
    )
    packed.sort()
    stops = packed.searchsorted(np.arange(1, height + 1) << _QUERY)
    top_k[tile] = packed.take(stops[:, None] + np.arange(-depth, 0)) & 2**_QUERY - 1
