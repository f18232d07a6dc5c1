"""Segmented inverted index with BM25 weights.

A term is the 64-bit hash of a whole word. Document frequencies are computed once over the corpus,
and each posting then stores the term's contribution to its document's score. Weights are quantized
to integers, so scores do not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gradfree.functions.batches import Batches, map_batches
from gradfree.llm.arrays import (
    lengths_to_offsets,
    pack_arrays,
    run_bounds,
    unpack_arrays,
)
from gradfree.llm.chunks import map_groups

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
STEPS_PER_POINT = 64

_TERMS_PER_BUCKET = 2**19
_ENTRY_DTYPE = np.dtype([("term", np.uint64), ("holders", np.uint32), ("asked", bool)])


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide totals across all segments."""

    n_documents: int
    n_words: int
    n_segments: int


@dataclass(frozen=True)
class Postings:
    """Posting lists for a segment (with ``terms`` sorted ascending) or a block.

    ``holders`` is the number of postings per term. For each posting, ``documents`` stores an index
    into ``rows``, and ``values`` stores the term frequency or, after weighting, the BM25 weight.
    """

    rows: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    documents: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        first_row: int,
        term_indices: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
    ) -> Postings:
        """Build postings from document ``lengths`` and the index of each word in ``terms``."""
        shift = len(lengths).bit_length()
        dtype = np.uint32 if len(terms) + 1 << shift <= 2**32 else np.int64
        pairs = term_indices.astype(dtype) << shift
        pairs |= np.arange(len(lengths), dtype=dtype).repeat(lengths)
        pairs.sort()
        bounds = run_bounds(pairs)
        pairs = pairs.take(bounds[:-1])
        rows = first_row + np.arange(len(lengths))
        documents = (pairs & 2**shift - 1).astype(np.uint32, copy=False)
        return cls(
            rows, terms, np.diff(run_bounds(pairs >> shift)), documents, np.diff(bounds)
        )

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> Postings:
        """Deserialize a segment produced by :meth:`to_bytes`."""
        rows, terms, doc_freqs, documents, values = unpack_arrays(data)
        rows = rows.astype(np.int64)
        doc_freqs = doc_freqs.astype(np.int64)
        return cls(rows, terms.astype(np.uint64), doc_freqs, documents, values)

    def to_bytes(self) -> bytes:
        """Serialize the segment for storage in a binary column."""
        return pack_arrays(
            [self.rows, self.terms, self.holders, self.documents, self.values]
        )

    def lengths(self) -> np.ndarray:
        """Return each document's word count. Only valid before BM25 weighting."""
        return np.bincount(self.documents, self.values, len(self.rows))

    def weighed(self, global_doc_freqs: np.ndarray, stats: CorpusStats) -> Postings:
        """Convert term frequencies to BM25 weights using corpus-wide document frequencies.

        Terms with a document frequency below 2 are dropped, since they cannot match another document.
        """
        length_norm = K1 * (
            1 - B + B * self.lengths() * stats.n_documents / max(stats.n_words, 1)
        )
        is_shared = global_doc_freqs > 1
        posting_mask = is_shared.repeat(self.holders)
        doc_freqs = self.holders[is_shared]
        documents = self.documents[posting_mask]
        term_freqs = self.values[posting_mask]
        idf = np.log((stats.n_documents + 1) / (global_doc_freqs[is_shared] + 0.5))
        weights = term_freqs / (term_freqs + length_norm.take(documents))
        weights *= (idf * (K1 + 1) * STEPS_PER_POINT).repeat(doc_freqs)
        weights = np.rint(weights, out=weights).astype(np.uint16)
        return Postings(self.rows, self.terms[is_shared], doc_freqs, documents, weights)

    def renamed(self, old_ids: np.ndarray, new_ids: np.ndarray) -> Postings:
        """Remap ``old_ids`` to ``new_ids`` and all other row ids to -1. Requires sorted ``rows``."""
        rows = np.full(len(self.rows), -1)
        rows[np.searchsorted(self.rows, old_ids)] = new_ids
        return replace(self, rows=rows)

    def holders_among(self, mask: np.ndarray) -> np.ndarray:
        """Count the postings selected by ``mask`` for each term."""
        return np.diff(
            np.cumsum(mask, dtype=np.int32).take(self.holders.cumsum() - 1), prepend=0
        )

    def only(self, row_ids: np.ndarray) -> Postings:
        """Filter the postings to the given row ids."""
        row_mask = np.isin(self.rows, row_ids)
        if row_mask.all():
            return self
        indices = np.flatnonzero(
            row_mask.take(self.documents) if row_mask.any() else []
        )
        doc_freqs = np.diff(indices.searchsorted(lengths_to_offsets(self.holders)))
        documents = (
            lengths_to_offsets(row_mask)
            .astype(self.documents.dtype)
            .take(self.documents.take(indices))
        )
        terms = self.terms[doc_freqs > 0]
        doc_freqs = doc_freqs[doc_freqs > 0]
        return Postings(
            self.rows[row_mask], terms, doc_freqs, documents, self.values.take(indices)
        )


def compute_document_frequencies(
    segments: DataFrame, n_entries: int, longest_query: int
) -> DataFrame:
    """Compute corpus-wide document frequencies for the terms in each ``segment`` of ``postings``.

    Use :func:`merge_document_frequencies` to decode a segment's output rows. Terms that occur in no
    document with at most ``longest_query`` terms are never queried and get a frequency of 0.
    ``n_entries`` is the sum of the per-segment term counts. Terms are bucketed by hash and shuffled
    as arrays, and even the most frequent term appears only once per segment.
    """
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(-(-n_entries // _TERMS_PER_BUCKET), parallelism)

    def bucket_terms(batches: Batches) -> Batches:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            postings = Postings.from_bytes(segment["postings"])
            buckets = ((postings.terms >> 32) * n_buckets >> 32).view(np.int64)
            bounds = run_bounds(buckets)
            is_query_doc = np.bincount(postings.documents) <= longest_query
            is_query_term = (
                postings.holders_among(is_query_doc.take(postings.documents)) > 0
            )
            entries = np.rec.fromarrays(
                [postings.terms, postings.holders, is_query_term], _ENTRY_DTYPE
            )
            parts = [part.tobytes() for part in np.split(entries, bounds[1:])[:-1]]
            yield pa.record_batch(
                {
                    "bucket": buckets[bounds[:-1]],
                    "segment": np.full(len(parts), segment["segment"]),
                    "entries": pa.array(parts, pa.binary()),
                }
            )

    def sum_frequencies(chunk: pa.RecordBatch) -> pa.RecordBatch:
        parts = chunk["entries"].to_pylist()
        entries = np.frombuffer(b"".join(parts), _ENTRY_DTYPE)
        term_indices, _ = pd.factorize(entries["term"].copy())
        doc_freqs = np.bincount(term_indices, entries["holders"])
        doc_freqs *= np.bincount(term_indices, entries["asked"]) > 0
        bounds = lengths_to_offsets(
            [len(part) // _ENTRY_DTYPE.itemsize for part in parts]
        )
        freqs_by_part = np.split(
            doc_freqs.astype(np.int64).take(term_indices), bounds[1:-1]
        )
        # Pack high and low bits separately so a few large counts don't force a wider dtype on the rest.
        packed = [
            pack_arrays([freqs >> 16, freqs & 2**16 - 1]) for freqs in freqs_by_part
        ]
        return chunk.set_column(2, "entries", pa.array(packed))

    schema = "bucket bigint, segment bigint, entries binary"
    bucketed = map_batches(segments.select("segment", "postings"), bucket_terms, schema)
    return map_groups(bucketed, "bucket", "entries", sum_frequencies, schema).toDF(
        "part", "segment", "counts"
    )


def merge_document_frequencies(rows: pa.Table) -> np.ndarray:
    """Merge a segment's rows from :func:`compute_document_frequencies` into one count per term."""
    parts = rows.sort_by("part")["counts"].to_pylist() if len(rows) else []
    counts = (
        high.astype(np.int64) << 16 | low for high, low in map(unpack_arrays, parts)
    )
    return np.concatenate([np.zeros(0, np.int64), *counts])
